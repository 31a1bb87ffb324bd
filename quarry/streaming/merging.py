"""Streaming jobs that merge each batch into a keyed table.

No transactional table format is needed. The hourly delays are kept by day: a
batch recomputes the days it touches from their stored inputs and overwrites
just those. The trips' newest reports are kept in the stream's own state, and
each batch only adds what it changed. Replaying a batch writes the same rows to
the same folders, so the result does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions import utc_hour_start
from quarry.plans import transit
from quarry.session import checkpointed, scratch_path
from quarry.sources.tables import read_table
from quarry.streaming.runner import run_to_completion, table_stream
from quarry.streaming.snapshots import add_delay_sums, overwrite_partitions

# ---------------------------------------------------------------- hourly delays


def start_hourly_route_delay(
    feed_stream: DataFrame, summary_path: str, output_path: str, checkpoint: str, available_now: bool = True
):
    """Hourly mean arrival delay per feed route by snapshot time, late files included.

    Per batch: delay sums per entity are stored by day and batch; then every
    day the batch touches is recomputed from all stored entities of that day,
    each counted once even if its file landed twice or in several pieces.
    Day partitions keep the number of folders small while a late file still
    rewrites only its own day.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sums = add_delay_sums(batch, batch_id, summary_path)
        if sums is None:
            return
        hourly = (
            sums[1].withColumn("window_start", utc_hour_start("snapshot_time"))
            .groupBy("day", "window_start", "route_id")
            .agg(F.sum("n").alias("observations"), F.sum("s").alias("s"), F.sum("c").alias("c"))
            .select(
                "window_start",
                "route_id",
                "observations",
                F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("avg_delay"),
                "day",
            )
        )
        overwrite_partitions(checkpointed(hourly), output_path, ["day"])

    writer = feed_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


HOURLY_SCHEMA = "window_start timestamp, route_id string, observations long, avg_delay double, day date"


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(HOURLY_SCHEMA)).parquet(path).select(
        "window_start", "route_id", "observations", "avg_delay"
    )


def hourly_route_delay_from_tables(spark: SparkSession, base: str) -> DataFrame:
    schema = read_table(spark, base, "feed_entities").schema
    out = scratch_path(spark, "hourly")
    run_to_completion(
        start_hourly_route_delay(
            table_stream(spark, base, "feed_entities.parquet", schema),
            scratch_path(spark, "hourly-summaries"),
            out,
            scratch_path(spark, "hourly-checkpoint"),
        )
    )
    return read_hourly(spark, out)


# ---------------------------------------------------------------- trip status

STATUS_COLUMNS = [
    "trip_id", "snapshot_time", "entity_id", "route_id", "schedule_relationship", "stop_updates", "last_delay"
]
STATUS_SCHEMA = (
    "trip_id string, snapshot_time timestamp, entity_id string, route_id string, "
    "schedule_relationship int, stop_updates int, last_delay int, batch_id long"
)


def latest_reports(entities: DataFrame) -> DataFrame:
    """Per trip, the report from the newest snapshot (greatest entity id among equals)."""
    report = F.struct(
        F.col("snapshot_time"),
        F.col("entity_id"),
        F.col("route_id"),
        F.col("schedule_relationship"),
        F.col("stop_updates"),
        F.col("last_delay"),
    )
    newest = entities.groupBy("trip_id").agg(F.max(report).alias("r"))
    return newest.select("trip_id", "r.*")


def trip_reports(feed: DataFrame) -> DataFrame:
    """One report per row of a trip-update entity with a trip id."""
    entities = transit.trip_update_entities(feed, distinct=False).where(F.col("trip_id").isNotNull())
    n = F.size(F.coalesce("delays", F.array())).cast("int")
    return entities.select(
        "trip_id",
        "snapshot_time",
        "entity_id",
        "route_id",
        "schedule_relationship",
        n.alias("stop_updates"),
        F.when(n > 0, F.element_at("delays", -1)).cast("int").alias("last_delay"),
    )


def start_trip_status(feed_stream: DataFrame, status_path: str, checkpoint: str, available_now: bool = True):
    """Keep each trip's newest report in the query's state; write down those a batch changes.

    The state holds one report per trip, so a late file never replaces a newer
    report. Each batch adds the trips it touches to the status table, in a folder of
    its own: nothing stored is read or rewritten, so the cost of a batch depends on
    the batch alone, and one that is cut short and repeated replaces only its own
    rows. For many trips, keep the state on disk: set
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), status_path, ["batch_id"])

    newest = latest_reports(trip_reports(feed_stream))
    writer = newest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_trip_status(spark: SparkSession, path: str) -> DataFrame:
    """Each trip's newest report of all that :func:`start_trip_status` has written."""
    return latest_reports(spark.read.schema(StructType.fromDDL(STATUS_SCHEMA)).parquet(path)).select(*STATUS_COLUMNS)


def latest_trip_status_from_tables(spark: SparkSession, base: str) -> DataFrame:
    schema = read_table(spark, base, "feed_entities").schema
    out = scratch_path(spark, "trip-status")
    run_to_completion(
        start_trip_status(
            table_stream(spark, base, "feed_entities.parquet", schema), out, scratch_path(spark, "status-checkpoint")
        )
    )
    return read_trip_status(spark, out)


# Reference SQL (DuckDB) for the final trip-status table.
LATEST_TRIP_STATUS_SQL = transit._FLAT + """
SELECT trip_id, snapshot_time, entity_id, route_id, schedule_relationship, stop_updates, last_delay FROM (
  SELECT trip_id, snapshot_time, entity_id, route_id, schedule_relationship,
         CAST(coalesce(len(stu), 0) AS INTEGER) AS stop_updates,
         CASE WHEN len(stu) > 0 THEN
           CASE WHEN stu[len(stu)].arrival IS NULL THEN NULL ELSE coalesce(stu[len(stu)].arrival.delay, 0) END
         END AS last_delay,
         row_number() OVER (PARTITION BY trip_id ORDER BY snapshot_time DESC, entity_id DESC) AS rn
  FROM flat WHERE trip_id IS NOT NULL) WHERE rn = 1
"""
