"""CSV members of ZIP archives, unzipped on the executors.

Each archive is read whole by one task (a ZIP cannot be split); parallelism
comes from the number of archives. Only the requested member is inflated.
Values are strings; columns are picked by header name, and an empty field
reads as NULL unless the caller keeps empty text.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Rows per Arrow batch handed back to Spark, so a large member is never held whole.
ROWS_PER_BATCH = 50_000


def _member_rows(member: str, columns: Sequence[str], rows_per_batch: int, keep_empty: bool):
    names = list(columns)
    schema = pa.schema([(n, pa.string()) for n in ["archive", *names]])

    def emit(out: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(out, schema=schema)

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 31)
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    if member not in archive.namelist():
                        continue
                    with archive.open(member) as raw:
                        reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))
                        header = next(reader, None) or []
                        position = {h: i for i, h in enumerate(header)}
                        out = {n: [] for n in ["archive", *names]}
                        for record in reader:
                            out["archive"].append(path)
                            for n in names:
                                i = position.get(n)
                                value = record[i] if i is not None and i < len(record) else None
                                out[n].append(value if value != "" or keep_empty else None)
                            if len(out["archive"]) >= rows_per_batch:
                                yield emit(out)
                                out = {n: [] for n in ["archive", *names]}
                        if out["archive"]:
                            yield emit(out)

    return unzip


def read_zip_csv(
    spark: SparkSession, path: str, member: str, columns: Sequence[str], rows_per_batch: int = ROWS_PER_BATCH,
    keep_empty: bool = False,
) -> DataFrame:
    """Rows of CSV ``member`` of every ZIP at ``path``, with ``columns`` as strings.

    An empty field is NULL, or '' with ``keep_empty``.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path", "content")
    schema = ", ".join(f"`{c}` string" for c in ["archive", *columns])
    return archives.mapInArrow(_member_rows(member, columns, rows_per_batch, keep_empty), schema).drop("archive")


def read_timetable(spark: SparkSession, path: str, keep_empty: bool = False) -> dict[str, DataFrame]:
    """The ``routes``, ``trips`` and ``agency`` members of GTFS archives, all ids as strings."""
    members = {"routes": ["route_id", "agency_id", "route_short_name"], "trips": ["route_id", "trip_id"], "agency": ["agency_id"]}
    return {name: read_zip_csv(spark, path, f"{name}.txt", columns, keep_empty=keep_empty) for name, columns in members.items()}


def join_timetable(routes: DataFrame, trips: DataFrame, agency: DataFrame) -> DataFrame:
    """Trips with their route and operator: routes ⋈ trips on route, ⋈ agency on operator."""
    return (
        trips.select("route_id", "trip_id")
        .join(routes.select("route_id", "agency_id", "route_short_name"), "route_id")
        .join(agency.select("agency_id"), "agency_id")
        .select("route_id", "trip_id", "agency_id", F.col("route_short_name"))
    )
