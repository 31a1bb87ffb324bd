"""Delay sums of snapshots whose rows may arrive over several batches.

Each batch adds one row per entity to a table kept by day and batch. What a job
reports about a snapshot is always worked out from all its stored entities, so
neither the layout of the input files nor a replay changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions import utc_date
from quarry.plans import transit
from quarry.session import checkpointed

SUMS_SCHEMA = (
    "file_name string, snapshot_time timestamp, entity long, route_id string, n long, s long, c long, "
    "day date, batch_id long"
)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that ``df`` has rows of."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def entity_delay_sums(feed: DataFrame) -> DataFrame:
    """Per entity with stop updates: their number ``n``, delay sum ``s`` and non-NULL delays ``c``.

    ``entity`` is a hash of all that the jobs read of it, equal for copies only.
    """
    known = F.filter("delays", lambda delay: delay.isNotNull())
    content = F.to_json(F.struct("entity_id", "trip_id", "raw_route_id", "schedule_relationship", "delays"))
    return transit.trip_update_entities(feed).where(F.size("delays") > 0).select(
        "file_name",
        "snapshot_time",
        F.xxhash64(content).alias("entity"),
        "route_id",
        F.size("delays").cast("long").alias("n"),
        F.aggregate(known, F.lit(0).cast("long"), lambda total, delay: total + delay).alias("s"),
        F.size(known).cast("long").alias("c"),
    )


def add_delay_sums(batch: DataFrame, batch_id: int, path: str) -> tuple[DataFrame, DataFrame] | None:
    """Store the batch's entities; return them and all distinct ones stored for the days they touch.

    None when the batch has no delays. A replayed batch replaces its own rows.
    """
    schema = StructType.fromDDL(SUMS_SCHEMA)
    fresh = checkpointed(
        entity_delay_sums(batch).select(
            "*", utc_date("snapshot_time").alias("day"), F.lit(batch_id).cast("long").alias("batch_id")
        )
    )
    if fresh.isEmpty():
        return None
    overwrite_partitions(fresh, path, ["day", "batch_id"])
    # As literals, the days reach the scan, which then opens no other day's folder.
    days = [row.day for row in fresh.select("day").distinct().collect()]
    touched = F.col("day").isin([day for day in days if day is not None])
    stored = batch.sparkSession.read.schema(schema).parquet(path)
    stored = stored.where(touched | F.col("day").isNull() if None in days else touched)
    return fresh, stored.dropDuplicates(["file_name", "entity"])
