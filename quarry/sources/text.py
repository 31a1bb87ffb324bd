"""Plain text files as a line table: file, byte offset of the line, line.

Spark's text reader splits big files into blocks and reads them in
parallel, but it does not report where a line starts. The offset is rebuilt
exactly, without a shuffle of the lines:

1. Inside each block, lines arrive in file order; a vectorised pass over the
   Arrow batches numbers their bytes relative to the block's first line.
2. Each block's total bytes come from a JVM aggregate (one row per block);
   a running sum over a file's blocks gives where each block's first line
   starts. Only blocks after a file's first need an entry, and there is at
   most one per input split: a bound the driver already holds to schedule
   the scan. So the table is broadcast and the lines are never shuffled.

Lines are split on ``\\n``; a ``\\r`` before it (Windows line ends) counts
toward the offsets and is removed from the returned line, so offsets are
exact for both conventions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RELATIVE_SCHEMA = "file_path string, block_start long, rel_offset long, line string"


def _relative_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte offset of every line from the first line of its block (carries across batches)."""
    running: dict[tuple[str, int], int] = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        paths = batch.column("file_path").to_numpy(zero_copy_only=False)
        starts = batch.column("block_start").to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(batch.column("line")).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        rel = np.empty(batch.num_rows, dtype=np.int64)
        # Lines of one block are contiguous; process each run of equal keys.
        change = np.ones(batch.num_rows, dtype=bool)
        change[1:] = (paths[1:] != paths[:-1]) | (starts[1:] != starts[:-1])
        bounds = list(np.flatnonzero(change)) + [batch.num_rows]
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            key = (paths[lo], int(starts[lo]))
            base = running.get(key, 0)
            run = np.cumsum(sizes[lo:hi])
            rel[lo:hi] = base + run - sizes[lo:hi]
            running[key] = base + int(run[-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("file_path"), batch.column("block_start"), pa.array(rel), batch.column("line")],
            names=["file_path", "block_start", "rel_offset", "line"],
        )


def read_data_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the text files at ``path`` but the first of each: ``file_name``, ``line``.

    For jobs that need no byte offsets. Spark's own reader passes over each file's
    header, so the text is read once and never leaves the JVM. Blank lines are left out.
    """
    # No text holds the separator or the quote, so a line is one field.
    whole = {"header": True, "sep": "\x01", "quote": "\x00", "escape": "\x00", "maxCharsPerColumn": -1,
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    lines = spark.read.options(**whole).schema("line string").csv(path)
    return lines.select(F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file_name"), "line")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of the text files at ``path``: ``file_name``, ``byte_offset``, ``line``.

    ``file_name`` is the file's base name; ``byte_offset`` is where the line
    starts in its file (0 for the first line).
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
    relative = raw.mapInArrow(_relative_offsets, _RELATIVE_SCHEMA)
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.sum(F.octet_length("line") + 1).alias("block_bytes")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    block_first = blocks.select(
        "file_path", "block_start", F.sum("block_bytes").over(before).alias("first_line")
    ).where(F.col("block_start") > 0)
    return relative.join(F.broadcast(block_first), ["file_path", "block_start"], "left").select(
        F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
        (F.coalesce("first_line", F.lit(0)) + F.col("rel_offset")).alias("byte_offset"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )
