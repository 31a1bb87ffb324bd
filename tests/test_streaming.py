"""Streaming jobs: files land in pieces, the job stops and restarts, a run is
replayed and a file lands again late; the final tables equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.plans import dashboard, leagues, transit
from quarry.sources.history import read_history
from quarry.streaming import aggregates, ingest, merging
from quarry.streaming.runner import run_to_completion, table_stream
from tests.helpers import rows


def _land(df, folder, key, pieces, whole=None):
    """Write ``df`` as ``pieces`` parquet files in ``key`` order.

    With ``whole``, rows sharing that column (a snapshot file) stay in one piece.
    """
    if whole is None:
        ordered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(key)))
    else:
        groups = df.groupBy(whole).agg(F.min(key).alias("_k"))
        groups = groups.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("_k", whole))).drop("_k")
        ordered = df.join(groups, whole)
    for i in range(1, pieces + 1):
        part = ordered.where(F.col("_piece") == i).drop("_piece")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"piece_{i:03d}"))
    return [os.path.join(folder, f"piece_{i:03d}") for i in range(1, pieces + 1)]


def _stream(spark, landing, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(landing)


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "feed_entities.parquet"))


def _copy_pieces(src_dirs, landing, upto):
    import shutil

    for d in src_dirs[:upto]:
        target = os.path.join(landing, os.path.basename(d))
        if not os.path.exists(target):
            shutil.copytree(d, target)


def test_ingest_survives_restart_replay_and_relanding(spark, sf001, feed, workdir):
    routes, trips, agency = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("routes", "trips", "agency"))
    staged = _land(feed, os.path.join(workdir, "staged"), "file_modified", 4, whole="file_name")
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    hist, ckpt = os.path.join(workdir, "history"), os.path.join(workdir, "ckpt")

    def run():
        q = ingest.start_snapshot_ingest(_stream(spark, landing, feed.schema), routes, trips, agency, hist, ckpt)
        run_to_completion(q)

    _copy_pieces(staged, landing, 2)
    run()
    _copy_pieces(staged, landing, 4)
    run()
    run()  # nothing new: a no-op restart
    # A snapshot file lands again, late, in its own piece.
    again = transit.trip_update_rows(feed).where(
        F.col("file_name") == feed.agg(F.min("file_name")).first()[0]
    )
    again.coalesce(1).write.parquet(os.path.join(landing, "piece_999"))
    run()
    want = transit.route_delay_history(routes, trips, agency, feed)
    assert rows(read_history(spark, hist).toPandas()) == rows(want.toPandas())


def test_snapshots_spread_over_batches_lose_nothing(spark, sf0001, workdir):
    """Every snapshot's rows land in three pieces, one batch each; the last piece lands twice."""
    import shutil

    feed, routes, trips, agency = (
        spark.read.parquet(os.path.join(sf0001, f"{n}.parquet")) for n in ("feed_entities", "routes", "trips", "agency")
    )
    staged = _land(feed, os.path.join(workdir, "staged"), "entity_id", 3)
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    hist, hourly = os.path.join(workdir, "history"), os.path.join(workdir, "hourly")
    for i, piece in enumerate([*staged, staged[2]]):
        shutil.copytree(piece, os.path.join(landing, f"land_{i}"))
        if i == 1:
            continue  # two pieces wait for the next start
        stream = _stream(spark, landing, feed.schema)
        run_to_completion(ingest.start_snapshot_ingest(stream, routes, trips, agency, hist, os.path.join(workdir, "c1")))
        run_to_completion(merging.start_hourly_route_delay(stream, os.path.join(workdir, "sums"), hourly, os.path.join(workdir, "c2")))
    want = transit.route_delay_history(routes, trips, agency, feed)
    assert rows(read_history(spark, hist).toPandas()) == rows(want.toPandas())
    want = transit.hourly_route_delay(transit.flatten_trip_updates(feed))
    assert rows(merging.read_hourly(spark, hourly).toPandas()) == rows(want.toPandas())


def test_backfill_is_repeatable(spark, sf001, feed, workdir):
    routes, trips, agency = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("routes", "trips", "agency"))
    path = os.path.join(workdir, "h")
    ingest.backfill_history(routes, trips, agency, feed, path)
    first = rows(read_history(spark, path).toPandas())
    ingest.backfill_history(routes, trips, agency, feed, path)
    assert rows(read_history(spark, path).toPandas()) == first
    assert len(first) == transit.route_delay_history(routes, trips, agency, feed).count()


def test_league_stats_stream_restarts_without_recounting(spark, sf001, workdir):
    lines = spark.read.parquet(os.path.join(sf001, "player_lines.parquet"))
    staged = _land(lines, os.path.join(workdir, "staged"), "byte_offset", 3)
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    for upto in (1, 3, 3):
        _copy_pieces(staged, landing, upto)
        run_to_completion(aggregates.start_league_stats(_stream(spark, landing, lines.schema), out, ckpt))
    got = spark.read.parquet(out)
    assert rows(got.toPandas()) == rows(leagues.league_player_stats(lines).toPandas())


def test_vehicle_type_stream(spark, sf001, workdir):
    hist = spark.read.parquet(os.path.join(sf001, "delay_history.parquet"))
    staged = _land(hist, os.path.join(workdir, "staged"), "timestamp", 3)
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    for upto in (2, 3):
        _copy_pieces(staged, landing, upto)
        run_to_completion(aggregates.start_delay_by_vehicle_type(_stream(spark, landing, hist.schema), out, ckpt))
    assert rows(spark.read.parquet(out).toPandas()) == rows(dashboard.delay_by_vehicle_type(hist).toPandas())


def test_hourly_stream_counts_late_and_relanded_files(spark, feed, workdir):
    staged = _land(feed, os.path.join(workdir, "staged"), "file_modified", 4, whole="file_name")
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    out = os.path.join(workdir, "out")
    summ, ckpt = os.path.join(workdir, "summ"), os.path.join(workdir, "ckpt")
    # Land the last piece first: its files are late relative to the rest.
    order = [staged[3], staged[0], staged[1], staged[2], staged[0]]
    for i, piece in enumerate(order):
        import shutil

        shutil.copytree(piece, os.path.join(landing, f"land_{i:02d}"))
        run_to_completion(merging.start_hourly_route_delay(_stream(spark, landing, feed.schema), summ, out, ckpt))
    want = transit.hourly_route_delay(transit.flatten_trip_updates(feed))
    assert rows(merging.read_hourly(spark, out).toPandas()) == rows(want.toPandas())


def test_trip_status_late_file_never_replaces_newer(spark, feed, workdir):
    staged = _land(feed, os.path.join(workdir, "staged"), "file_modified", 3, whole="file_name")
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    import shutil

    for i, piece in enumerate([staged[2], staged[1], staged[0], staged[2]]):
        shutil.copytree(piece, os.path.join(landing, f"land_{i:02d}"))
        run_to_completion(merging.start_trip_status(_stream(spark, landing, feed.schema), out, ckpt))
    want = merging.latest_reports(merging.trip_reports(feed))
    assert rows(merging.read_trip_status(spark, out).toPandas()) == rows(want.toPandas())


def test_ingest_from_landing_folder_of_protobuf_files(spark, sf001, feed, workdir):
    """Snapshots land as .pb files in three waves; the ingest restarts between waves."""
    import shutil

    from quarry.sources.feed import snapshot_file_stream
    from tests.test_sources import _write_snapshots

    routes, trips, agency = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("routes", "trips", "agency"))
    names = sorted(r.file_name for r in transit.trip_update_rows(feed).select("file_name").distinct().collect())[:30]
    chosen = feed.where(F.col("file_name").isin(names)).dropDuplicates(["file_name", "entity_id"])
    staged = os.path.join(workdir, "staged")
    os.makedirs(staged)
    _write_snapshots([r.asDict(recursive=True) for r in chosen.collect()], staged)
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    hist, ckpt = os.path.join(workdir, "history"), os.path.join(workdir, "ckpt")
    for wave in (names[:10], names[10:20], names[20:]):
        for name in wave:
            shutil.copy(os.path.join(staged, name), os.path.join(landing, name))
        stream = snapshot_file_stream(spark, landing, max_files=4)
        run_to_completion(ingest.start_snapshot_ingest(stream, routes, trips, agency, hist, ckpt))
    want = transit.route_delay_history(routes, trips, agency, chosen)
    assert rows(read_history(spark, hist).toPandas()) == rows(want.toPandas())


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, workdir):
    rows = spark.read.parquet(os.path.join(sf0001, "delay_history.parquet"))
    rows.repartition(3).write.parquet(os.path.join(workdir, "delay_history.parquet"))
    stream = table_stream(spark, workdir, "delay_history.parquet", rows.schema)
    query = stream.writeStream.format("memory").queryName("history_folder").trigger(availableNow=True).start()
    run_to_completion(query)
    assert spark.table("history_folder").count() == rows.count()


def test_stream_reads_a_table_stored_as_one_file(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "delay_history.parquet"))
    stream = table_stream(spark, sf0001, "delay_history.parquet", rows.schema)
    query = stream.writeStream.format("memory").queryName("history_file").trigger(availableNow=True).start()
    run_to_completion(query)
    assert spark.table("history_file").count() == rows.count()


def test_trip_status_batch_cut_short_is_repeated(spark, sf0001, workdir):
    """The second batch fails after writing; the restart repeats it and no report is lost."""
    import shutil

    feed = spark.read.parquet(os.path.join(sf0001, "feed_entities.parquet"))
    staged = _land(feed, os.path.join(workdir, "staged"), "file_modified", 3, whole="file_name")
    landing, out, ckpt = (os.path.join(workdir, n) for n in ("landing", "out", "ckpt"))
    for i, piece in enumerate(staged):
        shutil.copytree(piece, os.path.join(landing, f"land_{i}"))
        run_to_completion(merging.start_trip_status(_stream(spark, landing, feed.schema), out, ckpt))
        if i == 1:  # as if the job had died before it noted the batch as done
            os.remove(os.path.join(ckpt, "commits", "1"))
            os.remove(os.path.join(ckpt, "commits", ".1.crc"))
    want = merging.latest_reports(merging.trip_reports(feed))
    assert rows(merging.read_trip_status(spark, out).toPandas()) == rows(want.toPandas())


def test_stored_days_that_a_batch_does_not_touch_are_not_read(spark, sf0001, workdir):
    from quarry.streaming.snapshots import add_delay_sums

    feed = spark.read.parquet(os.path.join(sf0001, "feed_entities.parquet"))
    add_delay_sums(feed, 0, workdir)
    day = feed.where(F.col("file_name").startswith("trip_updates_20260305"))
    _, stored = add_delay_sums(day, 1, workdir)
    assert [str(r.day) for r in stored.select("day").distinct().collect()] == ["2026-03-05"]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-03-05" in plan
