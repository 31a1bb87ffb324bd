"""Scalar column functions shared by the jobs.

Each helper returns a Column made of built-in Spark expressions, so it stays
JVM-side inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only: no spaces, decimals or units.
_SIGNED_DIGITS = "^[+-]?[0-9]+$"

# Feed snapshot files are named <kind>_yyyyMMddHHmmss.pb, the time in UTC.
_SNAPSHOT_NAME = r"^(.*)_([0-9]{14})\.pb$"


def split_outside_quotes(line: Column | str, sep: str = ";") -> Column:
    """Split a delimited line into its raw fields, ignoring separators inside quotes.

    Trailing empty fields are kept, so a line of n separators always gives
    n + 1 fields. After a quote that is never closed, the rest of the line is one
    field. Fields keep their quotes; see :func:`unquote`.
    """
    line = F.col(line) if isinstance(line, str) else line
    # Between quotes, text is by turns outside and inside of them, from the left.
    # Outside, separators become line feeds, which a line can't hold.
    parts = F.transform(F.split(line, '"', -1), lambda part, n: F.when(n % 2 == 0, F.translate(part, sep, "\n")).otherwise(part))
    return F.when(F.instr(line, '"') == 0, F.split(line, re.escape(sep), -1)).otherwise(F.split(F.array_join(parts, '"'), "\n", -1))


def unquote(value: Column) -> Column:
    """Standard CSV unquoting: strip surrounding quotes and turn "" into "."""
    quoted = value.startswith('"') & value.endswith('"') & (F.length(value) >= 2)
    inner = value.substr(F.lit(2), F.length(value) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(value)


def field(fields: Column, index: int) -> Column:
    """Zero-based field ``index`` of a split line, unquoted; NULL when absent."""
    return unquote(F.get(fields, index))


def strict_int(value: Column) -> Column:
    """A 32-bit integer written as an optional sign and ASCII digits, else NULL.

    ``try_cast`` alone would accept padded text such as ' 12'; the pattern
    rejects it, and the cast rejects values outside the 32-bit range.
    """
    return F.when(value.rlike(_SIGNED_DIGITS), value.try_cast("int"))


def half_up(total: str, count: str, scale: int = 2) -> Column:
    """Exact ``total / count`` rounded half away from zero to ``scale`` decimals.

    Works on the integer sum and count with decimal arithmetic, so no binary
    floating-point error can move a value across a rounding boundary.
    ``total`` and ``count`` are column names.
    """
    factor = 10**scale
    return F.expr(
        f"signum(`{total}`) * ((abs(cast(`{total}` as decimal(38,0))) * {2 * factor} + `{count}`)"
        f" div (2 * `{count}`)) / {factor}"
    )


def normalize_route_id(route_id: Column | str) -> Column:
    """The leading ASCII digits of a feed route id, else the id unchanged ('16A' -> '16')."""
    route_id = F.col(route_id) if isinstance(route_id, str) else route_id
    digits = F.regexp_extract(route_id, "^([0-9]+)", 1)
    return F.coalesce(F.nullif(digits, F.lit("")), route_id)


def vehicle_type(short_name: Column | str) -> Column:
    """'tram' when a route name is a signed integer below 100, otherwise 'bus'."""
    short_name = F.col(short_name) if isinstance(short_name, str) else short_name
    numeric = short_name.rlike(_SIGNED_DIGITS) & (short_name.try_cast("double") < 100)
    return F.when(numeric, F.lit("tram")).otherwise(F.lit("bus"))


def snapshot_time(file_name: Column | str) -> Column:
    """Snapshot time parsed from a ``<kind>_yyyyMMddHHmmss.pb`` name, in UTC.

    Built with an explicit UTC zone, so the session time zone does not matter.
    Names that do not follow the pattern give NULL.
    """
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    stamp = F.regexp_extract(file_name, _SNAPSHOT_NAME, 2)

    def part(start: int, length: int) -> Column:
        return F.when(stamp != "", F.substring(stamp, start, length).cast("int"))

    return F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2), F.lit("UTC")
    )


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the day (0-23) of ``ts`` in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def snapshot_kind(file_name: Column | str) -> Column:
    """The feed kind of a snapshot file name ('trip_updates', 'vehicle_positions')."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(file_name, _SNAPSHOT_NAME, 1), F.lit(""))


def strip_tabs(value: Column | str) -> Column:
    """The text with every tab removed (as left by key<TAB>value text writers)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.translate(value, "\t", "")


def year_bucket(year: Column | str, width: int = 5) -> Column:
    """Start of the ``width``-year period holding ``year`` (1999 -> 1995 for width 5)."""
    year = F.col(year) if isinstance(year, str) else year
    return (F.floor(year / F.lit(width)) * F.lit(width)).cast("int")
