"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, folder: str, file_glob: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """What matches ``file_glob`` under ``folder``, Parquet files or folders of them, as a stream, oldest file first.

    A name without wildcards may be a single file or a folder. It is passed on as a
    pattern that only it matches, as Spark streams a plain path only if it is a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{file_glob.replace('.', '[.]')}")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
