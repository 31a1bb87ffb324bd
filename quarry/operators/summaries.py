"""Mergeable aggregate summaries.

A summary row holds sums and counts, never means, so summaries of any split
of the input (per file, per batch, per day) add up to the summary of the
whole input without rescanning it. Means are derived at the very end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], count_col: str = "count") -> DataFrame:
    """Per key: ``sum_<col>`` (BIGINT) for each value column and a row count."""
    aggs = [F.sum(F.col(c).cast("long")).alias(f"sum_{c}") for c in value_cols]
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias(count_col))


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], value_cols: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Add up summary rows per key and derive unrounded means ``avg_<col>``."""
    merged = summaries.groupBy(*keys).agg(
        *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in value_cols],
        F.sum(count_col).alias(count_col),
    )
    return merged.select(
        *keys,
        *[f"sum_{c}" for c in value_cols],
        count_col,
        *[F.try_divide(F.col(f"sum_{c}"), F.col(count_col)).alias(f"avg_{c}") for c in value_cols],
    )
