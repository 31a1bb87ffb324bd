"""GTFS-Realtime feed snapshots: list, pick and decode ``.pb`` files on the executors.

Snapshot files are named ``<kind>_yyyyMMddHHmmss.pb``. Listing reads only
file metadata; ``content`` is read only for the files a job decodes. Each
file is decoded whole by one task with the protobuf runtime; the message
classes are built from a descriptor declared here, holding just the fields
the jobs read (field numbers as in the public GTFS-Realtime specification).
Unset strings decode as '' and an unset schedule relationship as 0; an
absent arrival stays NULL, distinct from an arrival whose delay is unset.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quarry.functions import snapshot_kind, snapshot_time

# Field layout of the GTFS-Realtime messages read here: (name, number, type, label, message type).
_STRING, _INT32, _INT64, _UINT32, _UINT64, _MESSAGE, _ENUM = 9, 5, 3, 13, 4, 11, 14
_OPTIONAL, _REPEATED = 1, 3
_MESSAGES = {
    "FeedMessage": [("header", 1, _MESSAGE, _OPTIONAL, "FeedHeader"), ("entity", 2, _MESSAGE, _REPEATED, "FeedEntity")],
    "FeedHeader": [("gtfs_realtime_version", 1, _STRING, _OPTIONAL, None), ("timestamp", 3, _UINT64, _OPTIONAL, None)],
    "FeedEntity": [
        ("id", 1, _STRING, _OPTIONAL, None),
        ("trip_update", 3, _MESSAGE, _OPTIONAL, "TripUpdate"),
        ("vehicle", 4, _MESSAGE, _OPTIONAL, "VehiclePosition"),
    ],
    "TripUpdate": [
        ("trip", 1, _MESSAGE, _OPTIONAL, "TripDescriptor"),
        ("stop_time_update", 2, _MESSAGE, _REPEATED, "StopTimeUpdate"),
        ("vehicle", 3, _MESSAGE, _OPTIONAL, "VehicleDescriptor"),
    ],
    "TripDescriptor": [
        ("trip_id", 1, _STRING, _OPTIONAL, None),
        ("start_time", 2, _STRING, _OPTIONAL, None),
        ("start_date", 3, _STRING, _OPTIONAL, None),
        ("schedule_relationship", 4, _ENUM, _OPTIONAL, "ScheduleRelationship"),
        ("route_id", 5, _STRING, _OPTIONAL, None),
    ],
    "StopTimeUpdate": [
        ("stop_sequence", 1, _UINT32, _OPTIONAL, None),
        ("arrival", 2, _MESSAGE, _OPTIONAL, "StopTimeEvent"),
        ("departure", 3, _MESSAGE, _OPTIONAL, "StopTimeEvent"),
        ("stop_id", 4, _STRING, _OPTIONAL, None),
    ],
    "StopTimeEvent": [("delay", 1, _INT32, _OPTIONAL, None), ("time", 2, _INT64, _OPTIONAL, None)],
    "VehicleDescriptor": [("id", 1, _STRING, _OPTIONAL, None), ("label", 2, _STRING, _OPTIONAL, None)],
    "VehiclePosition": [
        ("trip", 1, _MESSAGE, _OPTIONAL, "TripDescriptor"),
        ("vehicle", 8, _MESSAGE, _OPTIONAL, "VehicleDescriptor"),
    ],
}
# Trip schedule relationships of the specification, by number.
_SCHEDULE_RELATIONSHIP = [("SCHEDULED", 0), ("ADDED", 1), ("UNSCHEDULED", 2), ("CANCELED", 3),
                          ("REPLACEMENT", 5), ("DUPLICATED", 6), ("DELETED", 7)]
_PACKAGE = "quarry.gtfsrt"

# Decoded entities have the shape of the stored feed table, plus an error column.
# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

_EVENT = StructType([StructField("delay", IntegerType()), StructField("time", LongType())])
ENTITY_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("file_modified", TimestampType()),
        StructField("entity_id", StringType()),
        StructField(
            "trip",
            StructType(
                [
                    StructField("trip_id", StringType()),
                    StructField("route_id", StringType()),
                    StructField("start_time", StringType()),
                    StructField("start_date", StringType()),
                    StructField("schedule_relationship", IntegerType()),
                ]
            ),
        ),
        StructField(
            "stop_time_update",
            ArrayType(
                StructType(
                    [
                        StructField("stop_sequence", IntegerType()),
                        StructField("stop_id", StringType()),
                        StructField("arrival", _EVENT),
                        StructField("departure", _EVENT),
                    ]
                )
            ),
        ),
        StructField("vehicle", StructType([StructField("id", StringType()), StructField("label", StringType())])),
        StructField("error", StringType()),
    ]
)


@lru_cache(maxsize=1)
def feed_message_class():
    """The ``FeedMessage`` class, built once per Python worker from the declared descriptor."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    proto = descriptor_pb2.FileDescriptorProto(name="quarry_gtfsrt.proto", package=_PACKAGE, syntax="proto2")
    for name, fields in _MESSAGES.items():
        message = proto.message_type.add(name=name)
        if name == "TripDescriptor":
            enum = message.enum_type.add(name="ScheduleRelationship")
            for value_name, number in _SCHEDULE_RELATIONSHIP:
                enum.value.add(name=value_name, number=number)
        for field_name, number, kind, label, type_name in fields:
            f = message.field.add(name=field_name, number=number, type=kind, label=label)
            if kind == _MESSAGE:
                f.type_name = f".{_PACKAGE}.{type_name}"
            elif kind == _ENUM:
                f.type_name = f".{_PACKAGE}.TripDescriptor.{type_name}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(proto)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.FeedMessage"))


def _event(update, name):
    if not update.HasField(name):
        return None
    event = getattr(update, name)
    return {
        "delay": event.delay if event.HasField("delay") else None,
        "time": event.time if event.HasField("time") else None,
    }


def _entity_row(file_name, modified, entity) -> dict:
    update = entity.trip_update
    trip = update.trip if entity.HasField("trip_update") else entity.vehicle.trip
    vehicle = None
    if entity.HasField("vehicle"):
        vehicle = {"id": entity.vehicle.vehicle.id, "label": entity.vehicle.vehicle.label}
    stops = None
    if entity.HasField("trip_update"):
        stops = [
            {
                "stop_sequence": u.stop_sequence if u.HasField("stop_sequence") else None,
                "stop_id": u.stop_id if u.HasField("stop_id") else None,
                "arrival": _event(u, "arrival"),
                "departure": _event(u, "departure"),
            }
            for u in update.stop_time_update
        ]
    return {
        "file_name": file_name,
        "file_modified": modified,
        "entity_id": entity.id,
        "trip": {
            "trip_id": trip.trip_id,
            "route_id": trip.route_id,
            "start_time": trip.start_time,
            "start_date": trip.start_date,
            "schedule_relationship": int(trip.schedule_relationship),
        },
        "stop_time_update": stops,
        "vehicle": vehicle,
        "error": None,
    }


# Decoded entities and stop updates per Arrow batch handed back to Spark, so many
# or large snapshot files are never held whole as Python objects.
PARTS_PER_BATCH = 20_000


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode every snapshot file of each batch into entity rows; a bad file gives one error row."""
    from google.protobuf.message import DecodeError
    from pyspark.sql.pandas.types import to_arrow_schema

    message_class = feed_message_class()
    arrow_schema = to_arrow_schema(ENTITY_SCHEMA)
    rows: list[dict] = []
    parts = 0
    for batch in batches:
        for path, modified, content in zip(
            batch.column("path").to_pylist(),
            batch.column("modificationTime").to_pylist(),
            (content.as_py() for content in batch.column("content")),
        ):
            file_name = path.rsplit("/", 1)[-1]
            feed = message_class()
            try:
                feed.ParseFromString(content)
            except DecodeError as exc:
                rows.append({"file_name": file_name, "file_modified": modified, "error": f"{path}: {exc}"})
                continue
            for entity in feed.entity:
                rows.append(_entity_row(file_name, modified, entity))
                parts += 1 + len(entity.trip_update.stop_time_update)
                if parts >= PARTS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
                    rows, parts = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)


def list_snapshots(spark: SparkSession, directory: str, kind: str | None = None) -> DataFrame:
    """Snapshot files under ``directory`` (metadata only): path, name, kind, time, landing time, size."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pb").load(directory)
    listed = files.select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("file_modified"),
        "length",
    ).select("*", snapshot_kind("file_name").alias("kind"), snapshot_time("file_name").alias("snapshot_time"))
    return listed if kind is None else listed.where(F.col("kind") == kind)


def newest_snapshot_path(snapshots: DataFrame) -> DataFrame:
    """One row (``path``) of the newest snapshot: by the name's time, else by landing time."""
    order = F.struct(
        F.col("snapshot_time").isNotNull(), "snapshot_time", "file_modified", "path"
    )
    return snapshots.agg(F.max_by("path", order).alias("path")).where(F.col("path").isNotNull())


def select_snapshots(
    spark: SparkSession, directory: str, kind: str, since: dt.datetime | None = None, until: dt.datetime | None = None
) -> DataFrame:
    """Decoded entities of the snapshots of one kind taken from ``since`` up to, not including, ``until``.

    The files are chosen by their names, so no other is opened.
    """
    listed = list_snapshots(spark, directory, kind)
    for bound, keep in ((since, lambda t, b: t >= b), (until, lambda t, b: t < b)):
        if bound is not None:
            listed = listed.where(keep(F.col("snapshot_time"), F.lit(bound).cast("timestamp")))
    return decode_snapshots(spark, [row.path for row in listed.select("path").collect()])


def decode_snapshots(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Decode snapshot files into one row per entity, on the executors.

    ``paths`` is a folder (every ``*.pb`` below it) or a list of files, e.g.
    the newest one from :func:`newest_snapshot_path`. Files that fail to
    decode give a single row with ``error`` set and no entity; see
    :func:`decode_errors`.
    """
    if isinstance(paths, list) and not paths:
        return spark.createDataFrame([], ENTITY_SCHEMA)
    reader = spark.read.format("binaryFile")
    files = reader.option("pathGlobFilter", "*.pb").load(paths) if isinstance(paths, str) else reader.load(paths)
    return files.select("path", "modificationTime", "content").mapInArrow(_decode_batches, ENTITY_SCHEMA)


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode every file; keep how many entities it holds, or why it can't be read."""
    from google.protobuf.message import DecodeError

    message_class = feed_message_class()
    for batch in batches:
        entities, errors = [], []
        for content in (content.as_py() for content in batch.column("content")):
            feed = message_class()
            try:
                feed.ParseFromString(content)
                entities.append(len(feed.entity))
                errors.append(None)
            except DecodeError as exc:
                entities.append(None)
                errors.append(str(exc))
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), pa.array(entities, pa.int64()), pa.array(errors, pa.string())], ["path", "entities", "error"]
        )


def check_snapshots(spark: SparkSession, directory: str) -> DataFrame:
    """One row per ``*.pb`` file below ``directory``: path, file_name, readable, entities, error.

    A file is readable if all of it decodes. Otherwise ``entities`` is NULL, even
    if its first entities could still be read, and ``error`` says why.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pb").load(directory).select("path", "content")
    checked = files.mapInArrow(_check_batches, "path string, entities long, error string")
    return checked.select(
        "path", F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("error").isNull().alias("readable"), "entities", "error"
    )


def decoded_entities(decoded: DataFrame) -> DataFrame:
    """Decoded entity rows only (files that failed to decode are skipped)."""
    return decoded.where(F.col("error").isNull()).drop("error")


def decode_errors(decoded: DataFrame) -> DataFrame:
    """One row per file that failed to decode, with the error."""
    return decoded.where(F.col("error").isNotNull()).select("file_name", "error")


def snapshot_file_stream(spark: SparkSession, directory: str, kind: str = "trip_updates",
                         max_files: int | None = None) -> DataFrame:
    """Snapshot files landing in ``directory`` as a stream of decoded entity rows.

    Each micro-batch holds whole files (decoded on the executors); files are
    picked up in landing order and never twice, per the query's checkpoint.
    Files that fail to decode are dropped from the stream.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", f"{kind}_*.pb")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(directory).select("path", "modificationTime", "content")
    return decoded_entities(files.mapInArrow(_decode_batches, ENTITY_SCHEMA))
