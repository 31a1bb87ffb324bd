"""Column -> Column helpers built from Spark's own expressions."""

from quarry.functions.columns import (
    field,
    half_up,
    normalize_route_id,
    snapshot_kind,
    snapshot_time,
    split_outside_quotes,
    strict_int,
    strip_tabs,
    unquote,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
    vehicle_type,
    year_bucket,
)

__all__ = [
    "field",
    "half_up",
    "normalize_route_id",
    "snapshot_kind",
    "snapshot_time",
    "split_outside_quotes",
    "strict_int",
    "strip_tabs",
    "unquote",
    "utc_date",
    "utc_hour_of_day",
    "utc_hour_start",
    "vehicle_type",
    "year_bucket",
]
