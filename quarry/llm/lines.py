"""Removes lines that many documents share: licences, menus, footers.

Line hashes are range-partitioned together with their document, so that a line
found in a third of all documents spreads over many partitions, and sorted by
document and position within each. A pass over that order marks the first
occurrence in every document; counting those gives the number of documents of
each line. What goes back to the documents is a bitmap of the lines to drop, 64
lines to a word, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import SPACES, row_key, table, text_of

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _keys(text: Column) -> Column:
    """Per line its key: stripped at both ends, A-Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.transform(_lines(lower), lambda line: F.btrim(line, F.lit(SPACES)))


def shared_line_bitmaps(documents: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Which lines of each document are shared by at least ``min_documents`` documents.

    Returns key_id, key_text (see ``row_key``) and ``dropped``, an array of
    64-bit words in which bit ``i % 64`` of word ``i div 64`` stands for line
    ``i``. Documents that lose nothing have no row. Keys shorter than
    ``min_chars`` code points are never shared. Rows that repeat both id and
    text count as one document.
    """
    hashes = F.transform(_keys(text_of()), lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key)))
    lines = documents.select(*row_key(), F.posexplode(hashes).alias("pos", "line")).where("line IS NOT NULL")
    placed = lines.repartitionByRange("line", "key_id", "key_text").sortWithinPartitions("line", "key_id", "key_text", "pos")
    in_document = Window.partitionBy("line", "key_id", "key_text").orderBy("pos")
    seen = placed.withColumn("occurrence", F.row_number().over(in_document))
    shared = seen.where("occurrence = 1").groupBy("line").count().where(F.col("count") >= min_documents)
    return (
        seen.join(shared, "line", "left_semi")
        .groupBy("key_id", "key_text", F.expr("pos div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
        .groupBy("key_id", "key_text")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words"))
        .select(
            "key_id",
            "key_text",
            F.transform(
                F.sequence(F.lit(0).cast("long"), F.array_max(F.map_keys("words"))),
                lambda word: F.coalesce(F.element_at("words", word), F.lit(0).cast("long")),
            ).alias("dropped"),
        )
    )


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``documents`` without the lines that at least ``min_documents`` documents share.

    Returns all columns in a struct ``document`` (its text as it was), ``kept``
    (the text of the lines that stay, joined by line feeds), ``n_lines`` and
    ``n_dropped``. A null or empty text is one empty line, which stays. An empty
    table gives an empty result.
    """
    bitmaps = shared_line_bitmaps(documents, min_documents, min_chars).select(
        F.col("key_id").alias("id"), F.col("key_text").alias("sum"), "dropped"
    )
    rows = documents.select(F.struct("*").alias("document"), *row_key())
    joined = rows.join(bitmaps, F.col("key_id").eqNullSafe(F.col("id")) & (F.col("key_text") == F.col("sum")), "left")
    text = F.coalesce(F.col("document.text"), F.lit(""))

    def stays(_: Column, position: Column) -> Column:
        word = F.coalesce(F.get("dropped", F.floor(position / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(word, position % 64) == 0

    kept = F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(F.filter(_lines(text), stays), "\n"))
    n_dropped = F.coalesce(F.aggregate("dropped", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word)), F.lit(0).cast("long"))
    return joined.select("document", kept.alias("kept"), F.size(_lines(text)).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))


def shared_lines_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its lines, those dropped as shared by 10 documents, and a digest of what stays."""
    return drop_shared_lines(table(spark, base, "documents")).select(
        F.col("document.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
