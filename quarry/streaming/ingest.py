"""Incremental route-delay history: one partition per trip-updates snapshot.

A snapshot's rows may arrive in one batch or in several. Every batch stores the
delay sums of its entities, then recomputes the snapshots it touches from all
their stored entities and overwrites their history partitions. So:

* a restart resumes from the checkpoint and skips processed files;
* a replayed batch rewrites the same partitions with the same rows;
* a file landed twice, or late, recomputes its own snapshot only;
* partitions of other snapshots are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import transit
from quarry.sources.history import overwrite_history_partitions, read_history, replace_history
from quarry.sources.tables import read_table
from quarry.session import checkpointed, scratch_path
from quarry.streaming.runner import run_to_completion, table_stream
from quarry.streaming.snapshots import add_delay_sums


def start_snapshot_ingest(
    feed_stream: DataFrame,
    routes: DataFrame,
    trips: DataFrame,
    agency: DataFrame,
    history_path: str,
    checkpoint: str,
    agency_id: str = transit.CITY_AGENCY,
    available_now: bool = True,
):
    """Start the ingest query; returns the running ``StreamingQuery``.

    The timetable is reduced to one weight per route once, when the query
    starts, and checkpointed; batches join that small table instead of
    rescanning the trips. Restart the query to pick up a new timetable. The
    stored delay sums live and go with the query's progress, in ``checkpoint``.
    """
    weights = checkpointed(transit.route_weights(routes, trips, agency, agency_id))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sums = add_delay_sums(batch, batch_id, f"{checkpoint}/delay-sums")
        if sums is None:
            return
        fresh, stored = sums
        touched = fresh.select(F.col("snapshot_time").alias("touched")).distinct()
        whole = stored.join(touched, F.col("snapshot_time").eqNullSafe(F.col("touched")), "left_semi")
        per_route = whole.groupBy("snapshot_time", "route_id").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
        overwrite_history_partitions(transit.snapshot_delays(weights, per_route), history_path)

    writer = feed_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def backfill_history(
    routes: DataFrame, trips: DataFrame, agency: DataFrame, feed: DataFrame, history_path: str,
    agency_id: str = transit.CITY_AGENCY,
) -> None:
    """Rebuild the whole history in one batch job, one partition per snapshot."""
    replace_history(transit.route_delay_history(routes, trips, agency, feed, agency_id), history_path)


def _timetable(spark: SparkSession, base: str):
    return [read_table(spark, base, n) for n in ("routes", "trips", "agency")]


def ingest_snapshots_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Stream the stored feed into a fresh history table and return the table."""
    routes, trips, agency = _timetable(spark, base)
    schema = read_table(spark, base, "feed_entities").schema
    history_path = scratch_path(spark, "history")
    query = start_snapshot_ingest(
        table_stream(spark, base, "feed_entities.parquet", schema),
        routes, trips, agency, history_path, scratch_path(spark, "history-checkpoint"),
    )
    run_to_completion(query)
    return read_history(spark, history_path)


def backfill_history_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the history from the stored feed into a fresh table and return the table."""
    routes, trips, agency = _timetable(spark, base)
    history_path = scratch_path(spark, "history-backfill")
    backfill_history(routes, trips, agency, read_table(spark, base, "feed_entities"), history_path)
    return read_history(spark, history_path)
