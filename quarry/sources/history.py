"""The route-delay history: a Parquet table partitioned by run ``timestamp``.

Readers use a declared schema, so the partition column comes back as a
timestamp rather than as the inferred text of its folder name. Folder names
are in UTC, so every session reads the same instants, whatever its time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

HISTORY_SCHEMA = StructType(
    [
        StructField("route_short_name", StringType()),
        StructField("avg_delay", DoubleType()),
        StructField("vehicle_type", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)


def _by_partition(df: DataFrame) -> DataFrameWriter:
    # One write task per run timestamp: rows of a run land in one file.
    rows = df.select(*HISTORY_SCHEMA.fieldNames()).repartition("timestamp")
    return rows.write.option("timeZone", "UTC").partitionBy("timestamp")


def append_history(df: DataFrame, path: str) -> None:
    """Append runs to the history, creating the table on first use."""
    _by_partition(df).mode("append").parquet(path)


def overwrite_history_partitions(df: DataFrame, path: str) -> None:
    """Replace only the runs present in ``df``; all other partitions stay intact."""
    _by_partition(df).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_history(df: DataFrame, path: str) -> None:
    """Replace the whole history with ``df``."""
    _by_partition(df).mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All runs of the history: ``table`` is a catalog table name or the table's folder."""
    if "/" not in table and spark.catalog.tableExists(table):
        return spark.table(table).select(*HISTORY_SCHEMA.fieldNames())
    return spark.read.schema(HISTORY_SCHEMA).option("timeZone", "UTC").parquet(table)
