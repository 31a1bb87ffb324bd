"""Finds documents whose texts are equal apart from white space.

Each text, without its white space, is cut into chunks where its content says so,
and a chunk is known by a 64-bit identifier. Every distinct chunk is moved once,
to verify that no identifier stands for two chunks. From then on documents are
compared by their recipes, the ordered lists of identifiers: a long document
takes part in the grouping and joining with 8 bytes for each 500 characters or more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep_rows, row_key, table, text_of
from quarry.session import checkpointed

#: A chunk ends at the first sentence mark after 512 characters, at the latest after 4,096.
CHUNK = r"(?s).{512,4095}?[.!?;:|]|.{1,4096}"


def _squeezed() -> Column:
    return F.regexp_replace(text_of(), r"[\x20\x09-\x0D]+", "")


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _short_id(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _long_id(chunk: Column) -> Column:
    return F.sha2(chunk, 256)


def _stays() -> Column:
    return F.col("key_id").eqNullSafe(F.col("keep_id")) & (F.col("key_text") == F.col("keep_text"))


def _verified(documents: DataFrame, identify: Callable[[Column], Column]) -> bool:
    """Whether ``identify`` gives every distinct chunk of ``documents`` an identifier of its own."""
    chunks = documents.select(F.explode(_chunks(_squeezed())).alias("chunk")).distinct()
    return chunks.groupBy(identify(F.col("chunk")).alias("id")).count().where("count > 1").isEmpty()


def chunk_recipes(documents: DataFrame) -> DataFrame:
    """Per row its key, length in code points, digest of the squeezed text, and recipe.

    Chunks are identified by 64-bit hashes or, should two chunks of this table
    share one, by 256-bit digests.
    """
    identify = _short_id if _verified(documents, _short_id) else _long_id
    return documents.select(*row_key(), F.length(text_of()).alias("length"), _squeezed().alias("squeezed")).select(
        "key_id", "key_text", "length", F.sha2("squeezed", 256).alias("text_sha256"),
        F.transform(_chunks(F.col("squeezed")), identify).alias("recipe"),
    )


def copy_groups(documents: DataFrame) -> DataFrame:
    """Each row's group of equal texts and the row of it that stays.

    Texts are equal when they are the same after removing white space; null
    counts as empty. The longest original text stays, then the smallest id (null
    before all). Returns key_id, key_text, text_sha256, keep_id, keep_text (the
    key of the row that stays) and group_size, one row for each input row.
    """
    recipes = checkpointed(chunk_recipes(documents))
    groups = recipes.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct((-F.col("length")).alias("shorter"), "key_id", "key_text")).alias("keep")
    )
    return recipes.join(groups, "recipe").select(
        "key_id", "key_text", "text_sha256", F.col("keep.key_id").alias("keep_id"), F.col("keep.key_text").alias("keep_text"), "group_size"
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, in its own columns.

    Null and empty texts form one group like any other. Rows that repeat in id
    and text are copies too, and one of them stays.
    """
    stay = copy_groups(documents).where(_stays())
    return keep_rows(documents, stay.groupBy("key_id", "key_text").agg(F.count(F.lit(1)).alias("copies")))


def exact_copies_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the document that stays of its group of equal texts, and the group's size."""
    return copy_groups(table(spark, base, "documents")).select(
        F.col("key_id").alias("doc_id"), "keep_id", "group_size", _stays().alias("kept"), "text_sha256"
    )
