"""CSV and JSON Lines inputs with declared output types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

# Output types of the review export, in column order.
REVIEW_TYPES = [
    ("review_id", "bigint"),
    ("score_phrase", "string"),
    ("title", "string"),
    ("url", "string"),
    ("platform", "string"),
    ("score", "double"),
    ("genre", "string"),
    ("editors_choice", "string"),
    ("release_year", "int"),
    ("release_month", "int"),
    ("release_day", "int"),
]

CENSUS_TYPE = ArrayType(StructType([StructField("year", LongType()), StructField("value", LongType())]))


def read_reviews_csv(spark: SparkSession, path: str, cache: bool = True, multi_line: bool = False) -> DataFrame:
    """The review export from comma-separated files with a header, types inferred.

    Standard CSV quoting (a quote inside a quoted field is doubled). After
    inference every column is cast to its declared type, so the result has
    the same schema whatever inference chose. Inference reads the input
    once more; the loaded table is cached for repeated queries.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    typed = raw.select(*[F.col(name).cast(kind).alias(name) for name, kind in REVIEW_TYPES])
    return typed.cache() if cache else typed


def read_countries_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Country records from JSON Lines, census arrays as ``struct(year, value)``.

    With ``schema`` nothing is inferred. Without it, inference may order the
    census keys alphabetically; the elements are rebuilt in (year, value)
    order either way, and element order within an array is kept.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    raw = reader.json(path)
    census = F.transform(
        F.col("population"),
        lambda e: F.struct(e["year"].cast("bigint").alias("year"), e["value"].cast("bigint").alias("value")),
    )
    return raw.select(
        F.col("code").cast("string"),
        F.col("name").cast("string"),
        F.col("area").cast("double"),
        F.col("capital").cast("string"),
        F.col("government").cast("string"),
        census.cast(CENSUS_TYPE).alias("population"),
    )
