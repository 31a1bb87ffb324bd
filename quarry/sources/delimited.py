"""Delimited text tables: declare a typed table over headerless text, and write text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.functions import strip_tabs


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _typed_fields(schema: StructType, null_value: str) -> str:
    """SQL for the typed columns of a line split into the array ``fields``."""
    columns = []
    for k, field in enumerate(schema):
        raw = f"nullif(get(fields, {k}), {_literal(null_value)})"
        if field.dataType.simpleString() != "string":
            # A cast alone would accept surrounding spaces.
            raw = f"CASE WHEN {raw} = trim({raw}) THEN try_cast({raw} AS {field.dataType.simpleString()}) END"
        columns.append(f"{raw} AS `{field.name}`")
    return ", ".join(columns)


def declare_delimited_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    location: str,
    sep: str = ";",
    null_value: str = "\\N",
) -> DataFrame:
    """Declare, if absent, a typed view over headerless, unquoted text; return it.

    Fields keep their spaces and quote characters, and an empty field is empty text,
    not NULL. ``null_value`` and values that do not parse as their declared type read
    as NULL; extra fields are ignored and missing trailing fields read as NULL. Blank
    lines are skipped. The lines themselves are the table ``<name>_lines``.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not spark.catalog.tableExists(name):
        if not spark.catalog.tableExists(f"{name}_lines"):
            spark.catalog.createTable(f"{name}_lines", path=location, source="text", schema=StructType.fromDDL("value string"))
        fields = f"SELECT split(value, {_literal(re.escape(sep))}, -1) AS fields FROM {name}_lines WHERE trim(value) <> ''"
        spark.sql(f"CREATE VIEW {name} AS SELECT {_typed_fields(schema, null_value)} FROM ({fields})")
    return spark.table(name)


def write_text_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with the one string column of ``lines``, one value per line.

    ``single_file`` merges the output into one file; use it only for small,
    bounded results such as a report.
    """
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("overwrite").text(path)


def strip_tabs_from_text(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite text files without tabs, e.g. ``league<TAB>;wage;age;count`` lines of a
    key/value writer, so a ``;``-delimited table can be declared over them."""
    lines = spark.read.text(source)
    write_text_lines(lines.select(strip_tabs("value").alias("value")), target)
