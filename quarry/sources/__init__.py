"""Readers and writers for the formats the jobs consume and produce."""

from quarry.sources.tables import read_table

__all__ = ["read_table"]
