"""Top-k selection, overall and per group.

Per-group top-k is ``row_number`` over a window followed by a rank filter;
Catalyst turns that pair into a ``WindowGroupLimit`` that keeps only k rows
per group *before* the shuffle, so even a group holding a third of all rows
sends at most k rows per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k in ``order_by`` order.

    ``order_by`` should end in a unique tie-breaker so the result is
    deterministic. A NULL partition key forms its own group.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows in ``order_by`` order, numbered 1..k.

    Sort + limit plans as ``TakeOrderedAndProject``: each task keeps its own
    k best rows and only those reach the final merge.
    """
    best = df.orderBy(*order_by).limit(k)
    window = Window.orderBy(*order_by)
    # The window runs over at most k rows, so a single partition is fine here.
    return best.withColumn(rank_col, F.row_number().over(window))
