"""Jobs over landed files: damaged ones are counted, and a second run changes nothing."""

from __future__ import annotations

import os

from quarry.plans import dashboard, deliveries, transit
from quarry.sources.history import read_history
from tests.helpers import rows
from tests.test_sources import _write_snapshots, _zip
from tests.test_transit import hand_feed

# A file cut off within its first entity, and one that is cut off after it; made up for the test.
DAMAGED = {"trip_updates_20270101000000.pb": b"\x12\x05ab", "trip_updates_20270101000001.pb": b"\x12\x03\n\x01a\x12\x05ab"}


def _land(spark, folder, extra):
    feed = hand_feed(spark).dropDuplicates(["file_name", "entity_id"])
    _write_snapshots([r.asDict(recursive=True) for r in feed.collect()], folder)
    for name, content in extra.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)
    return feed


def test_audit_lists_damaged_files_and_counts_the_rest(spark, workdir):
    feed = _land(spark, workdir, DAMAGED | {"trip_updates_20270101000002.pb": b""})
    audit = deliveries.audit_snapshot_files(spark, workdir, os.path.join(workdir, "audit"))
    assert audit.damaged == 2
    assert {r.file_name for r in audit.quarantine.collect() if r.error and r.path.endswith(r.file_name)} == set(DAMAGED)
    found = {r.file_name: (r.readable, r.entities) for r in audit.files.collect()}
    held = {r.file_name: (True, r["count"]) for r in feed.groupBy("file_name").count().collect()}
    # Spark's file reader passes over files without any content.
    assert found == held | {name: (False, None) for name in DAMAGED}


def test_report_from_files_can_run_again(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    feed = _land(spark, landing, DAMAGED)
    # A timetable made up for the test; one route has no short name.
    routes = [("12", "2", "12"), ("13", "2", ""), ("T1", "2", "T1"), ("99", "1", "99")]
    trips = [(r, f"{r}-{k}") for r, _, _ in routes for k in range(3)] + [("12", r.trip.trip_id) for r in feed.select("trip").distinct().collect() if r.trip.trip_id][:2]
    text = lambda header, body: "\n".join([header, *(",".join(x) for x in body)]) + "\n"
    _zip(os.path.join(landing, "gtfs.zip"), {
        "routes.txt": text("route_id,agency_id,route_short_name", routes), "trips.txt": text("route_id,trip_id", trips), "agency.txt": "agency_id\n2\n1\n"})
    tables = (spark.createDataFrame(routes, "route_id string, agency_id string, route_short_name string"),
              spark.createDataFrame(trips, "route_id string, trip_id string"), spark.createDataFrame([("1",), ("2",)], "agency_id string"))
    want = transit.route_delay_history(*tables, feed)
    path = os.path.join(workdir, "history")
    for _ in range(2):
        found = deliveries.run_delay_report(spark, landing, landing, path)
        assert found.damaged == 2
        assert found.common_trips == transit.trip_overlap(tables[1], feed).first().common_trips
        assert rows(read_history(spark, path).toPandas()) == rows(want.toPandas()) != []
        assert rows(found.report.toPandas()) == rows(dashboard.delay_report(want).toPandas())
