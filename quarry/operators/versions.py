"""Every version of a table whose whole content is delivered anew from time to time.

Versions that have ended are kept by the day that ended them; those still valid by the
day of the delivery that confirmed them. A delivery reads only the valid ones of the
delivery before it, and writes its own two folders: applying it again replaces these
with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType


def _stored(spark: SparkSession, table: str, part: str, schema: StructType) -> DataFrame:
    """Rows of one part of the table, with the day of their delivery; none if no delivery has been applied."""
    try:
        return spark.read.schema(schema).parquet(f"{table}/{part}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _schema(columns: StructType) -> StructType:
    return StructType([*columns, StructField("valid_from", DateType()), StructField("delivered", DateType())])


def _last_valid(valid: DataFrame, ended: DataFrame) -> DataFrame:
    """The versions that the last delivery left valid: none if it was empty and only ended some."""
    last = valid.select("delivered").union(ended.select("delivered")).agg(F.max("delivered")).first()[0]
    return valid.where(F.col("delivered") == F.lit(last) if last else F.lit(False))


def apply_delivery(delivery: DataFrame, table: str, key: str, day: dt.date) -> None:
    """Bring the table of versions up to ``delivery``, the whole content as of ``day``.

    A version is a ``key`` whose other columns stay the same, NULL equal to NULL.
    Deliveries are applied in order of their days; only the last may be repeated.
    """
    spark, schema = delivery.sparkSession, _schema(delivery.schema)
    columns = delivery.columns
    earlier = (_stored(spark, table, part, schema).where(F.col("delivered") < F.lit(day)) for part in ("valid", "ended"))
    before = _last_valid(*earlier).select(F.struct(*columns).alias("row"), "valid_from")
    now = delivery.distinct().select(F.struct(*columns).alias("row"))
    # Structs are equal where both hold NULL too.
    both = now.select("row", F.lit(True).alias("delivered")).join(before, "row", "full")
    for part, rows in (
        ("valid", both.where("delivered").select("row.*", F.coalesce("valid_from", F.lit(day)).alias("valid_from"))),
        ("ended", both.where("delivered IS NULL").select("row.*", "valid_from")),
    ):
        rows = rows.withColumn("delivered", F.lit(day)).repartition(key)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivered").parquet(f"{table}/{part}")


def read_versions(spark: SparkSession, table: str, columns: StructType) -> DataFrame:
    """All versions: ``columns``, valid_from, and valid_to, NULL for those still valid."""
    valid, ended = (_stored(spark, table, part, _schema(columns)) for part in ("valid", "ended"))
    current = _last_valid(valid, ended).withColumn("delivered", F.lit(None).cast("date"))
    return current.unionByName(ended).withColumnRenamed("delivered", "valid_to")


def valid_on(versions: DataFrame, day: dt.date) -> DataFrame:
    """The versions valid on ``day``: the content of the latest delivery up to then."""
    return versions.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
