"""Dashboard figures over the route-delay history table.

History rows: ``route_short_name``, ``avg_delay`` (seconds, nullable),
``vehicle_type`` and the run ``timestamp``. Means here are plain,
unweighted means of the stored per-route means; re-run rows count again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import top_k_per_group
from quarry.session import checkpointed
from quarry.sources import read_table

DEFAULT_AS_OF = dt.datetime(2026, 3, 9, 0, 0, 0, tzinfo=dt.timezone.utc)


def delay_by_vehicle_type(history: DataFrame) -> DataFrame:
    """Mean stored delay per vehicle type over the whole history, by type."""
    return history.groupBy("vehicle_type").agg(F.avg("avg_delay").alias("avg_delay")).orderBy("vehicle_type")


def delay_report(history: DataFrame) -> DataFrame:
    """Per vehicle type: runs in the history and the unweighted mean of their stored delays, in seconds."""
    return history.groupBy("vehicle_type").agg(
        F.count_distinct("timestamp").alias("snapshots"), F.avg("avg_delay").alias("avg_delay")
    )


def delay_over_time(history: DataFrame) -> DataFrame:
    """Mean stored delay per run and vehicle type: one time series per type."""
    return history.groupBy("timestamp", "vehicle_type").agg(F.avg("avg_delay").alias("avg_delay"))


def history_as_of(history: DataFrame, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per route, the stored row of its latest run at or before ``at``.

    The latest run per route is a hash aggregate over a timestamp; only the
    rows of that run are kept (one small row per route on the other side of
    the join), and the few rows left compete by greatest ``avg_delay``
    (NULL last), then vehicle type.
    """
    eligible = history.where(F.col("timestamp") <= F.lit(at).cast("timestamp"))
    latest = eligible.groupBy("route_short_name").agg(F.max("timestamp").alias("timestamp"))
    rows = eligible.join(latest, ["route_short_name", "timestamp"], "left_semi")
    best = F.max(
        F.struct(
            F.col("avg_delay").isNotNull().alias("has_delay"),
            F.col("avg_delay").alias("delay"),
            F.col("vehicle_type").alias("vt"),
        )
    )
    return rows.groupBy("route_short_name", "timestamp").agg(best.alias("b")).select(
        "route_short_name",
        F.col("timestamp").alias("as_of"),
        F.col("b.delay").alias("avg_delay"),
        F.col("b.vt").alias("vehicle_type"),
    )


def worst_routes_per_vehicle_type(history: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` routes with the highest mean stored delay per vehicle type."""
    means = (
        history.groupBy("vehicle_type", "route_short_name")
        .agg(F.avg("avg_delay").alias("mean_delay"))
        .where(F.col("mean_delay").isNotNull())
    )
    ranked = top_k_per_group(
        means, ["vehicle_type"], [F.col("mean_delay").desc(), F.col("route_short_name").asc()], k
    )
    return ranked.select("vehicle_type", F.col("rank").cast("int"), "route_short_name", "mean_delay")


def route_delay_trend(history: DataFrame) -> DataFrame:
    """Per route and run: its stored delay, the previous run's, and the change.

    Rows of one route and run are averaged first. The previous run is the
    route's latest earlier run. Every run holds each route at most about
    once, so a route's rows grow with the number of runs, evenly across
    routes: the window per route never meets a hot key.
    """
    per_run = history.groupBy("route_short_name", "timestamp").agg(F.avg("avg_delay").alias("avg_delay"))
    previous = Window.partitionBy("route_short_name").orderBy("timestamp")
    return per_run.select(
        "route_short_name",
        "timestamp",
        "avg_delay",
        F.lag("timestamp").over(previous).alias("previous_timestamp"),
        F.lag("avg_delay").over(previous).alias("previous_avg_delay"),
    ).withColumn("change", F.col("avg_delay") - F.col("previous_avg_delay"))


def without_reruns(history: DataFrame) -> DataFrame:
    """The history's distinct rows, without runs that only repeat an earlier one.

    A run is all rows of one timestamp; it is a rerun if an earlier run has the same
    set of routes, delays and vehicle types. Runs are first matched by a fingerprint
    that doesn't depend on the order of rows, then compared row by row with the
    earliest that has it. The sets themselves are never gathered in one place.
    """
    values = ["route_short_name", "avg_delay", "vehicle_type"]
    rows = history.select(*values, "timestamp").distinct()
    mark = F.struct(F.count(F.lit(1)).alias("n"), *(F.bit_xor(F.xxhash64(F.lit(k), *values)).alias(f"h{k}") for k in range(2)))
    waiting = checkpointed(rows.groupBy("timestamp").agg(mark.alias("mark")))
    repeated = waiting.select("timestamp").where(F.lit(False))
    while True:
        earliest = waiting.groupBy("mark").agg(F.min("timestamp").alias("first"), F.count(F.lit(1)).alias("runs")).where(F.col("runs") > 1)
        later = checkpointed(waiting.join(earliest.drop("runs"), "mark").where(F.col("timestamp") > F.col("first")))
        if later.isEmpty():
            return rows.join(repeated, "timestamp", "left_anti").select(*values, "timestamp")
        # As structs, rows match where both hold NULL too.
        own = rows.join(later, "timestamp").select("timestamp", "mark.n", "first", F.struct(*values).alias("values"))
        other = rows.select(F.col("timestamp").alias("first"), F.struct(*values).alias("values"))
        same = own.join(other, ["first", "values"]).groupBy("timestamp", "n").count().where(F.col("count") == F.col("n"))
        same = checkpointed(same.select("timestamp"))
        repeated = repeated.union(same)
        # Different sets with one fingerprint, if there are any, are compared among themselves.
        waiting = checkpointed(later.join(same, "timestamp", "left_anti").select("timestamp", "mark"))


# Entry points over stored tables: each takes (spark, base folder).


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "delay_history")


def delay_by_vehicle_type_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return delay_by_vehicle_type(_history(spark, base))


def delay_over_time_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return delay_over_time(_history(spark, base))


def history_as_of_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return history_as_of(_history(spark, base))


def worst_routes_per_vehicle_type_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return worst_routes_per_vehicle_type(_history(spark, base))


def route_delay_trend_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return route_delay_trend(_history(spark, base))


# Reference SQL (DuckDB).
DELAY_BY_VEHICLE_TYPE_SQL = """
SELECT vehicle_type, avg(avg_delay) AS avg_delay FROM delay_history GROUP BY vehicle_type ORDER BY vehicle_type
"""

DELAY_OVER_TIME_SQL = """
SELECT timestamp, vehicle_type, avg(avg_delay) AS avg_delay FROM delay_history GROUP BY timestamp, vehicle_type
"""

HISTORY_AS_OF_SQL = """
SELECT route_short_name, timestamp AS as_of, avg_delay, vehicle_type FROM (
  SELECT *, row_number() OVER (PARTITION BY route_short_name
                               ORDER BY timestamp DESC, avg_delay DESC NULLS LAST, vehicle_type DESC) AS rn
  FROM delay_history WHERE timestamp <= TIMESTAMPTZ '2026-03-09 00:00:00+00') WHERE rn = 1
"""

WORST_ROUTES_PER_VEHICLE_TYPE_SQL = """
SELECT vehicle_type, CAST(rn AS INTEGER) AS rank, route_short_name, mean_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_type ORDER BY mean_delay DESC, route_short_name) AS rn
  FROM (SELECT vehicle_type, route_short_name, avg(avg_delay) AS mean_delay FROM delay_history
        GROUP BY ALL HAVING avg(avg_delay) IS NOT NULL)) WHERE rn <= 5
"""

ROUTE_DELAY_TREND_SQL = """
SELECT route_short_name, timestamp, avg_delay,
       lag(timestamp) OVER w AS previous_timestamp, lag(avg_delay) OVER w AS previous_avg_delay,
       avg_delay - lag(avg_delay) OVER w AS change
FROM (SELECT route_short_name, timestamp, avg(avg_delay) AS avg_delay FROM delay_history GROUP BY ALL)
WINDOW w AS (PARTITION BY route_short_name ORDER BY timestamp)
"""
