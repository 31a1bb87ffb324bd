"""Jobs over landed transit files: check them, and run the whole delay report.

Files arrive damaged now and then. Neither job stops at one: it is counted and
left out, and all other files' rows stay as they would be without it. Both jobs can
run again over the same files without changing what they stored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.plans import transit
from quarry.plans.dashboard import delay_report
from quarry.session import stored_table
from quarry.sources.archive import read_timetable
from quarry.sources.feed import check_snapshots, decode_snapshots
from quarry.sources.history import overwrite_history_partitions, read_history


class FileAudit(NamedTuple):
    """What :func:`audit_snapshot_files` found."""

    files: DataFrame  # file_name, readable, entities
    quarantine: DataFrame  # path, file_name, error
    damaged: int


def audit_snapshot_files(spark: SparkSession, snapshot_dir: str, audit_path: str) -> FileAudit:
    """Decode every landed snapshot file once; list what each holds and which are damaged.

    The list is stored at ``audit_path``, split by whether files are readable: the
    damaged ones, with their paths and errors, are the quarantine list that later
    jobs can leave out. They are counted while the list is written.
    """
    seen = Observation("snapshot files")
    checked = check_snapshots(spark, snapshot_dir).observe(seen, F.count_if(~F.col("readable")).alias("damaged"))
    checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("readable").parquet(audit_path)
    stored = spark.read.schema(checked.schema).parquet(audit_path)
    quarantine = stored.where(~F.col("readable")).select("path", "file_name", "error")
    return FileAudit(stored.select("file_name", "readable", "entities"), quarantine, seen.get["damaged"])


class DelayReport(NamedTuple):
    """What :func:`run_delay_report` found."""

    report: DataFrame  # vehicle_type, snapshots, avg_delay
    damaged: int
    common_trips: int


def run_delay_report(
    spark: SparkSession, timetable_path: str, snapshot_dir: str, history_path: str, agency_id: str = transit.CITY_AGENCY
) -> DelayReport:
    """From a timetable archive and binary snapshots to the mean delay per vehicle type.

    Every trip-updates snapshot below ``snapshot_dir`` is decoded once. Its route
    delays become the history's partition of the snapshot's time, replacing those of
    an earlier run, and the report reads the stored history. Also returned: how many
    files did not decode, and how many trips of the newest snapshot that did are in
    the timetable.
    """
    timetable = read_timetable(spark, timetable_path, keep_empty=True)
    seen = Observation("decoded files")
    decoded = decode_snapshots(spark, snapshot_dir)
    updates = transit.trip_update_rows(decoded).observe(seen, F.count_if(F.col("error").isNotNull()).alias("damaged"))
    # Stored once, so that no later step decodes the files again.
    pruned = updates.where(F.col("error").isNull()).select("file_name", "entity_id", "trip", "stop_time_update")
    feed = stored_table(pruned, "decoded-snapshots")

    delays = transit.route_delay_history(timetable["routes"], timetable["trips"], timetable["agency"], feed, agency_id)
    overwrite_history_partitions(delays, history_path)
    common = transit.trip_overlap(timetable["trips"], feed).first().common_trips
    return DelayReport(delay_report(read_history(spark, history_path)), seen.get["damaged"], common)
