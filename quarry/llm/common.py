"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpointed, scratch_path

#: The characters that count as white space: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> list[Column]:
    """What tells rows of documents apart: the id and a 64-bit hash of the text.

    Ids may be null or repeat, so results are joined back to their rows on both
    columns. Rows equal in both are copies and share one result.
    """
    return [F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("key_text")]


def same_key(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``row_key`` that also matches null ids."""
    return left.key_id.eqNullSafe(right.key_id) & (left.key_text == right.key_text)


def keep_rows(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``documents``, in full, for each row key in ``kept``.

    ``kept`` has columns key_id, key_text (each pair once) and ``copies``, the
    number of rows that have this key. Only the rare repeated rows are grouped,
    so texts move through one shuffle.
    """
    rows = documents.select(F.struct("*").alias("row"), *row_key())
    found = rows.join(kept.select(F.col("key_id").alias("id"), F.col("key_text").alias("sum"), "copies"),
                      F.col("key_id").eqNullSafe(F.col("id")) & (F.col("key_text") == F.col("sum")))
    once = found.where("copies = 1").select("row.*")
    repeated = found.where("copies > 1").dropDuplicates(["key_id", "key_text"]).select("row.*")
    return once.unionByName(repeated)


def broadcast_if_small(small: DataFrame, rows: int = 200_000) -> DataFrame:
    """``small``, stored, and marked for broadcasting if it has no more than ``rows`` rows.

    Saves the other side of a join its shuffle; beyond that size Spark plans the join.
    """
    stored = checkpointed(small)
    return F.broadcast(stored) if stored.count() <= rows else stored


def stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written to the shared folder and read again, and where it lies."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_stored(spark: SparkSession, path: str) -> None:
    """Deletes what ``stored`` wrote to ``path`` in this run, once nothing needs it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers as compressed bytes; signed integers lose the bytes that none of them needs."""
    out = [bytes([len(arrays)])]
    for a in arrays:
        a = np.asarray(a)
        if a.dtype.kind in "bi":
            a = a.astype(np.int64)
            low, high = (int(a.min()), int(a.max())) if len(a) else (0, 0)
            a = a.astype(np.int64 if low < 0 or high >> 32 else np.min_scalar_type(high))
        # The numbers' first bytes, then their second ones, and so on: like stands by like.
        body = zstandard.compress(np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).tobytes(), 3)
        out += [a.dtype.str.encode().ljust(4), len(body).to_bytes(8, "little"), body]
    return b"".join(out)


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays that ``pack`` was given; all but unsigned ones of 64 bits come back as int64 or as floats."""
    found, at = [], 1
    for _ in range(data[0]):
        kind, size = np.dtype(data[at : at + 4].decode().strip()), int.from_bytes(data[at + 4 : at + 12], "little")
        body = np.frombuffer(zstandard.decompress(data[at + 12 : at + 12 + size]), np.uint8)
        a = np.ascontiguousarray(body.reshape(kind.itemsize, len(body) // kind.itemsize).T).view(kind).ravel()
        found.append(a.astype(np.int64) if kind.kind in "iu" and kind != np.uint64 else a)
        at += 12 + size
    return found
