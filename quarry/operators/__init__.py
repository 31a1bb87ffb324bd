"""Reusable DataFrame -> DataFrame operators."""

from quarry.operators.ranking import top_k, top_k_per_group
from quarry.operators.summaries import merge_summaries, summarize

__all__ = ["merge_summaries", "summarize", "top_k", "top_k_per_group"]
