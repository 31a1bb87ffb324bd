"""Round trips through the file formats: text lines, delimited tables, ZIP
archives, protobuf snapshots, CSV, JSON Lines and the history table."""

from __future__ import annotations

import datetime as dt
import json
import os
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.plans import leagues as L
from quarry.plans import transit as T
from quarry.sources import archive, delimited, feed, files, history, text
from tests.test_transit import hand_feed, hand_timetable


def test_text_lines_have_exact_offsets_across_blocks(spark, workdir):
    # File contents made up for the test.
    contents = {
        "a.csv": ["header;x", "ünïcödé;1", "", "plain;2"] * 30,
        "b.csv": ["h", "x" * 300, "y"],
    }
    expected = []
    for name, lines in contents.items():
        with open(os.path.join(workdir, name), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
        offset = 0
        for line in lines:
            expected.append((name, offset, line))
            offset += len(line.encode()) + 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = text.read_lines(spark, workdir)
        assert got.rdd.getNumPartitions() > 2
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_text_lines_with_windows_line_ends(spark, workdir):
    # File contents made up for the test: \r\n line ends and a blank line.
    lines = ["header;x", "a;1", "", "b;2"]
    with open(os.path.join(workdir, "w.csv"), "wb") as out:
        out.write("\r\n".join(lines).encode() + b"\r\n")
    expected, offset = [], 0
    for line in lines:
        expected.append(("w.csv", offset, line))
        offset += len(line.encode()) + 2
    assert sorted(tuple(r) for r in text.read_lines(spark, workdir).collect()) == sorted(expected)


def test_league_report_job_over_files(spark, workdir, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "player_lines.parquet"))
    players_dir = os.path.join(workdir, "players")
    os.makedirs(players_dir)
    by_file = {}
    for r in lines.orderBy("file_name", "byte_offset").collect():
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, file_lines in by_file.items():
        with open(os.path.join(players_dir, name), "w", encoding="utf-8") as out:
            out.write("\n".join(file_lines) + "\n")
    leagues = spark.read.parquet(os.path.join(sf0001, "leagues.parquet"))
    leagues_dir = os.path.join(workdir, "leagues")
    os.makedirs(leagues_dir)
    with open(os.path.join(leagues_dir, "leagues.txt"), "w", encoding="utf-8") as out:
        for r in leagues.collect():
            level = "\\N" if r.league_level is None else str(r.league_level)
            out.write(f"{r.league_id};{r.league_name};{level}\n")
    out_dir = os.path.join(workdir, "out")
    report = L.run_league_report(
        spark, players_dir, leagues_dir, os.path.join(workdir, "stats"), out_dir,
        stats_table="t_stats_job", leagues_table="t_leagues_job",
    )
    expected = L.league_ranking_report(lines, leagues)
    assert sorted(report.collect()) == sorted(expected.collect())
    part_files = [f for f in os.listdir(out_dir) if f.startswith("part-")]
    assert len(part_files) == 1
    with open(os.path.join(out_dir, part_files[0]), encoding="utf-8") as inp:
        parsed = [json.loads(line) for line in inp if line.strip()]
    assert sorted(tuple(p.values()) for p in parsed) == sorted(tuple(r) for r in expected.collect())
    assert all(list(p) == L.REPORT_COLUMNS and isinstance(p["league_id"], str) for p in parsed)


def test_declared_table_types_and_odd_lines(spark, workdir):
    # League text made up for the test, including malformed lines.
    with open(os.path.join(workdir, "l.txt"), "w", encoding="utf-8") as out:
        out.write('league_id;league_name;league_level\n 7;Seven;1\n8;"Eight";x\n9;Nine;2;extra\n10;Ten\n11;\\N;\\N\n')
    got = delimited.declare_delimited_table(spark, "t_leagues_odd", L.LEAGUES_TABLE_SCHEMA, workdir)
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sorted(
        [
            ("league_id", "league_name", None),
            (" 7", "Seven", 1),
            ("8", '"Eight"', None),
            ("9", "Nine", 2),
            ("10", "Ten", None),
            ("11", None, None),
        ]
    )


def test_tabs_stripped_before_declaring_stats(spark, workdir):
    # Key/value stats lines made up for the test.
    source, target = os.path.join(workdir, "kv"), os.path.join(workdir, "clean")
    os.makedirs(source)
    with open(os.path.join(source, "part-r-00000"), "w", encoding="utf-8") as out:
        out.write("13\t;1500.50;22.50;2\n7\t;700.00;31.00;1\n")
    delimited.strip_tabs_from_text(spark, source, target)
    stats = delimited.declare_delimited_table(spark, "t_stats_tabs", L.STATS_TABLE_SCHEMA, target)
    assert sorted(tuple(r) for r in stats.collect()) == [("13", 1500.5, 22.5, 2), ("7", 700.0, 31.0, 1)]


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as archive_file:
        for name, text_ in members.items():
            archive_file.writestr(name, text_)


def test_zip_members_unzip_on_executors(spark, workdir):
    # A timetable archive made up for the test.
    _zip(
        os.path.join(workdir, "gtfs.zip"),
        {
            "routes.txt": 'route_id,agency_id,route_short_name,route_long_name\n007,2,7,"A, B"\n12,2,,x\nT1,1,T1,y\n',
            "trips.txt": "route_id,service_id,trip_id\n007,s,t1\n12,s,t2\nT1,s,t3\n99,s,t4\n",
            "agency.txt": "agency_id,agency_name\n2,City\n",
        },
    )
    tt = archive.read_timetable(spark, workdir)
    joined = archive.join_timetable(tt["routes"], tt["trips"], tt["agency"])
    assert sorted(tuple(r) for r in joined.collect()) == [("007", "t1", "2", "7"), ("12", "t2", "2", None)]


def test_zip_member_in_small_batches(spark, workdir):
    # A made-up member with more rows than one batch holds.
    body = "route_id,trip_id\n" + "".join(f"r{i % 3},t{i}\n" for i in range(11))
    _zip(os.path.join(workdir, "big.zip"), {"trips.txt": body})
    got = archive.read_zip_csv(spark, workdir, "trips.txt", ["trip_id", "route_id"], rows_per_batch=2)
    assert sorted(tuple(r) for r in got.collect()) == sorted((f"t{i}", f"r{i % 3}") for i in range(11))


def _write_snapshots(rows, directory, extra=None):
    """Encode feed rows as GTFS-Realtime files, one per file name."""
    message_class = feed.feed_message_class()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append(r)
    for name, entities in by_file.items():
        msg = message_class()
        msg.header.gtfs_realtime_version = "2.0"
        for r in entities:
            e = msg.entity.add(id=r["entity_id"])
            if r["stop_time_update"] is None:
                e.vehicle.trip.trip_id = r["trip"]["trip_id"] or ""
                continue
            trip = e.trip_update.trip
            for key in ("trip_id", "route_id", "start_time", "start_date", "schedule_relationship"):
                if r["trip"][key] is not None:
                    setattr(trip, key, r["trip"][key])
            for u in r["stop_time_update"]:
                su = e.trip_update.stop_time_update.add()
                if u["stop_sequence"] is not None:
                    su.stop_sequence = u["stop_sequence"]
                if u["stop_id"] is not None:
                    su.stop_id = u["stop_id"]
                for kind in ("arrival", "departure"):
                    if u[kind] is not None:
                        getattr(su, kind).SetInParent()
                        if u[kind]["delay"] is not None:
                            getattr(su, kind).delay = u[kind]["delay"]
        with open(os.path.join(directory, name), "wb") as out:
            out.write(msg.SerializeToString())
    for name, payload in (extra or {}).items():
        with open(os.path.join(directory, name), "wb") as out:
            out.write(payload)


def test_protobuf_round_trip_and_corrupt_file(spark, workdir):
    source = hand_feed(spark).dropDuplicates(["file_name", "entity_id"])
    rows = [r.asDict(recursive=True) for r in source.collect()]
    # A made-up corrupt payload: a truncated length-delimited field.
    _write_snapshots(rows, workdir, extra={"trip_updates_20260309000000.pb": b"\x12\x05ab"})
    decoded = feed.decode_snapshots(spark, workdir)
    assert [r.file_name for r in feed.decode_errors(decoded).collect()] == ["trip_updates_20260309000000.pb"]
    got = feed.decoded_entities(decoded).where(F.col("file_name").startswith("trip_updates"))
    want = source.where(F.col("file_name").startswith("trip_updates"))
    # Unset strings decode as '' and an unset relationship as 0.
    unset_as_default = [
        F.coalesce(F.col(f"trip.{k}"), F.lit("")).alias(k) for k in ("trip_id", "route_id", "start_time", "start_date")
    ] + [F.coalesce("trip.schedule_relationship", F.lit(0)).alias("rel")]
    cols = ["file_name", "entity_id", *unset_as_default, "stop_time_update"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_route_delay_job_over_files(spark, workdir):
    routes, trips, agency = hand_timetable(spark)
    tt_dir = os.path.join(workdir, "tt")
    for name, df in (("routes", routes), ("trips", trips), ("agency", agency)):
        os.makedirs(tt_dir, exist_ok=True)
        df.toPandas().to_csv(os.path.join(tt_dir, f"{name}.txt"), index=False)
    snap_dir = os.path.join(workdir, "rt")
    os.makedirs(snap_dir)
    rows = [r.asDict(recursive=True) for r in hand_feed(spark).dropDuplicates(["file_name", "entity_id"]).collect()]
    _write_snapshots(rows, snap_dir)
    hist = os.path.join(workdir, "history")
    at = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    result, common = T.run_route_delay_job(spark, tt_dir, snap_dir, hist, run_time=at)
    assert common == 6
    stored = {r.route_short_name: r.avg_delay for r in history.read_history(spark, hist).collect()}
    assert stored == {"12": 30.0, "20": 40.0, "99": None, "100": -30.0, "T1": 10.0}
    T.run_route_delay_job(spark, tt_dir, snap_dir, hist, run_time=at + dt.timedelta(hours=1))
    assert history.read_history(spark, hist).select("timestamp").distinct().count() == 2


def test_route_delay_job_without_snapshots(spark, workdir):
    routes, trips, agency = hand_timetable(spark)
    tt_dir = os.path.join(workdir, "tt")
    os.makedirs(tt_dir)
    for name, df in (("routes", routes), ("trips", trips), ("agency", agency)):
        df.toPandas().to_csv(os.path.join(tt_dir, f"{name}.txt"), index=False)
    snap_dir = os.path.join(workdir, "empty")
    os.makedirs(snap_dir)
    result, common = T.run_route_delay_job(spark, tt_dir, snap_dir, os.path.join(workdir, "h"))
    assert result.count() == 0 and common == 0
    assert not os.path.exists(os.path.join(workdir, "h"))


def test_reviews_csv_round_trip(spark, workdir, sf001):
    reviews = spark.read.parquet(os.path.join(sf001, "game_reviews.parquet"))
    (
        reviews.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("overwrite")
        .csv(os.path.join(workdir, "csv"))
    )
    loaded = files.read_reviews_csv(spark, os.path.join(workdir, "csv"))
    assert loaded.is_cached
    assert loaded.schema == reviews.select(*[n for n, _ in files.REVIEW_TYPES]).schema
    assert loaded.exceptAll(reviews).count() == 0 and reviews.exceptAll(loaded).count() == 0


def test_countries_json_round_trip(spark, workdir, sf001):
    countries = spark.read.parquet(os.path.join(sf001, "countries.parquet"))
    countries.write.option("ignoreNullFields", False).mode("overwrite").json(os.path.join(workdir, "json"))
    inferred = files.read_countries_json(spark, os.path.join(workdir, "json"))
    declared = files.read_countries_json(spark, os.path.join(workdir, "json"), schema=countries.schema)
    for loaded in (inferred, declared):
        assert loaded.schema.simpleString() == countries.schema.simpleString()
        assert loaded.exceptAll(countries).count() == 0 and countries.exceptAll(loaded).count() == 0


def test_history_partition_overwrite_keeps_other_runs(spark, workdir):
    path = os.path.join(workdir, "hist")
    t1, t2 = dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 2)
    schema = history.HISTORY_SCHEMA
    history.append_history(spark.createDataFrame([("a", 1.0, "tram", t1), ("b", 2.0, "bus", t2)], schema), path)
    history.overwrite_history_partitions(spark.createDataFrame([("c", 3.0, "bus", t2)], schema), path)
    got = sorted((r.route_short_name, r.timestamp) for r in history.read_history(spark, path).collect())
    assert got == [("a", t1), ("c", t2)]


def test_command_line_route_delays(spark, workdir, capsys):
    from quarry.__main__ import main

    routes, trips, agency = hand_timetable(spark)
    tt_dir, snap_dir = os.path.join(workdir, "tt"), os.path.join(workdir, "rt")
    os.makedirs(tt_dir)
    os.makedirs(snap_dir)
    for name, df in (("routes", routes), ("trips", trips), ("agency", agency)):
        df.toPandas().to_csv(os.path.join(tt_dir, f"{name}.txt"), index=False)
    _write_snapshots([r.asDict(recursive=True) for r in hand_feed(spark).dropDuplicates(["file_name", "entity_id"]).collect()], snap_dir)
    hist = os.path.join(workdir, "history")
    main(["route-delays", tt_dir, snap_dir, hist])
    assert "shared by timetable and snapshot: 6" in capsys.readouterr().out
    main(["backfill-history", snap_dir, tt_dir, os.path.join(workdir, "backfill")])
    assert history.read_history(spark, os.path.join(workdir, "backfill")).select("timestamp").distinct().count() == 2
    main(["trip-status", snap_dir, os.path.join(workdir, "status"), os.path.join(workdir, "ck1")])
    from quarry.streaming import merging

    status = {r.trip_id: r.last_delay for r in merging.read_trip_status(spark, os.path.join(workdir, "status")).collect()}
    assert status["t20"] == 100 and status["t12a"] is None
    main(["hourly-delays", snap_dir, os.path.join(workdir, "summ"), os.path.join(workdir, "hourly"), os.path.join(workdir, "ck2")])
    assert merging.read_hourly(spark, os.path.join(workdir, "hourly")).count() > 0


def test_ship_package_zips_the_sources(spark, workdir):
    from quarry.session import ship_package

    path = ship_package(spark, os.path.join(workdir, "quarry.zip"))
    with zipfile.ZipFile(path) as archive:
        names = set(archive.namelist())
    assert {"quarry/__init__.py", "quarry/sources/feed.py", "quarry/sources/archive.py"} <= names
    assert not any(n.endswith(".pyc") for n in names)


def test_history_by_table_name_or_folder(spark, workdir):
    path = os.path.join(workdir, "hist")
    t1 = dt.datetime(2026, 3, 2, 1)
    history.append_history(spark.createDataFrame([("a", 1.0, "tram", t1)], history.HISTORY_SCHEMA), path)
    spark.sql(
        "CREATE TABLE t_history_named (route_short_name STRING, avg_delay DOUBLE, vehicle_type STRING, "
        f"timestamp TIMESTAMP) USING parquet PARTITIONED BY (timestamp) LOCATION '{path}'"
    )
    spark.sql("ALTER TABLE t_history_named RECOVER PARTITIONS")
    by_name = history.read_history(spark, "t_history_named").collect()
    by_path = history.read_history(spark, path).collect()
    assert by_name == by_path and [r.route_short_name for r in by_name] == ["a"]


def test_history_times_do_not_depend_on_the_session_time_zone(spark, workdir):
    """Two runs an hour apart, stored in one zone, read and extended in others."""
    path = os.path.join(workdir, "history")
    rows = "SELECT '1' route_short_name, 1.5D avg_delay, 'tram' vehicle_type, timestamp_seconds({}) timestamp"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for k, name in enumerate(("Europe/Warsaw", "America/Lima", "UTC")):
            spark.conf.set("spark.sql.session.timeZone", name)
            history.append_history(spark.sql(rows.format(1_772_409_600 + 3600 * k)), path)
            seconds = history.read_history(spark, path).selectExpr("unix_seconds(timestamp) s").collect()
            assert sorted(r.s for r in seconds) == [1_772_409_600 + 3600 * i for i in range(k + 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_declared_table_tells_empty_from_null(spark, workdir):
    # Lines made up for the test: empty names, quotes, spaces, short, long and blank lines.
    source = os.path.join(workdir, "lines")
    os.makedirs(source)
    with open(os.path.join(source, "part"), "w", encoding="utf-8") as out:
        out.write('1;;3\n\\N;"a";\\N\n 2 ;b; 4\n\n5\n6;c;7;8\n;d;x\n')
    got = delimited.declare_delimited_table(spark, "t_empty_names", "id string, name string, level int", source)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("1", "", 3), (None, '"a"', None), (" 2 ", "b", None), ("5", None, None), ("6", "c", 7), ("", "d", None)], key=str)


def test_tabbed_stats_are_cleaned_and_typed(spark, workdir):
    # Key/value stats lines made up for the test, one with an empty key and one with quotes.
    raw, clean = os.path.join(workdir, "raw"), os.path.join(workdir, "clean")
    os.makedirs(raw)
    with open(os.path.join(raw, "part-r-00000"), "w", encoding="utf-8") as out:
        out.write('13\t;1500.50;22.50;2\n\t;700.00;31.00;1\n "7"\t;1,5;;x\n')
    got = L.import_tabbed_stats(spark, raw, clean, "t_tabbed")
    assert sorted(map(tuple, got.collect())) == [("", 700.0, 31.0, 1), (' "7"', None, None, None), ("13", 1500.5, 22.5, 2)]
    assert not spark.read.text(clean).where(F.instr("value", "\t") > 0).count()


def test_only_snapshots_in_the_period_are_opened(spark, workdir):
    """Every file outside the period is damaged, so opening one would give an error row."""
    rows = [r.asDict(recursive=True) for r in hand_feed(spark).dropDuplicates(["file_name", "entity_id"]).collect()]
    damaged = {f"trip_updates_2026030{d}000000.pb": b"\x12\x05ab" for d in (3, 4)} | {"trip_updates_20260228235959.pb": b"\x12\x05ab"}
    _write_snapshots(rows, workdir, extra=damaged)
    day = lambda d: dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc)
    got = feed.select_snapshots(spark, workdir, "trip_updates", since=day(1), until=day(3)).collect()
    assert {r.file_name for r in got} == {"trip_updates_20260301000000.pb", "trip_updates_20260302000000.pb"}
    assert all(r.error is None for r in got)
    assert feed.select_snapshots(spark, workdir, "trip_updates", since=day(5)).collect() == []


def test_data_lines_leave_out_each_header(spark, workdir):
    # Made-up files; the large one is read in several blocks.
    body = [f'{k};"a;b";é \\ ' for k in range(20_000)]
    for name, lines in {"a.csv": ["header;x", *body], "b.csv": ["header", "", " 1;'x", "last"]}.items():
        with open(os.path.join(workdir, name), "w", encoding="utf-8") as out:
            out.write("\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
        got = [tuple(r) for r in text.read_data_lines(spark, workdir).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(got) == sorted([("a.csv", line) for line in body] + [("b.csv", " 1;'x"), ("b.csv", "last")])


def test_decoded_batches_are_bounded_by_stop_updates():
    message = feed.feed_message_class()()
    for k in range(100):
        updates = message.entity.add(id=str(k)).trip_update.stop_time_update
        for n in range(25):
            updates.add(stop_sequence=n)
    content = message.SerializeToString()
    files = pa.RecordBatch.from_pydict({"path": [f"trip_updates_{k}.pb" for k in range(20)], "modificationTime": [dt.datetime(2026, 3, 2)] * 20, "content": [content] * 20})
    found = [(len(b), sum(map(len, b["stop_time_update"].to_pylist()))) for b in feed._decode_batches(iter([files]))]
    assert sum(n for n, _ in found) == 2000 and sum(stops for _, stops in found) == 50_000
    assert max(n + stops for n, stops in found) < 21_000
