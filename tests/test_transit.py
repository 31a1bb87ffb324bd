"""Transit jobs compared with reference SQL (the delay oracle joins the feed
literally, trip by trip) and hand-built feeds for the edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import dashboard as D
from quarry.plans import transit as T
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def tables(spark, sf001):
    def load(name):
        return spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))

    return {n: load(n) for n in ("routes", "trips", "agency", "feed_entities", "delay_history")}


def test_flatten(tables, sf001):
    assert_same(T.flatten_trip_updates(tables["feed_entities"]), duck(sf001, T.FLATTEN_TRIP_UPDATES_SQL))


def test_route_delay_snapshot_equals_literal_join(tables, sf001):
    t = tables
    got = T.route_delay_snapshot(t["routes"], t["trips"], t["agency"], t["feed_entities"]).drop("timestamp")
    assert_same(got, duck(sf001, T.ROUTE_DELAY_SNAPSHOT_SQL))


def test_route_delay_history_equals_literal_join(tables, sf001):
    t = tables
    got = T.route_delay_history(t["routes"], t["trips"], t["agency"], t["feed_entities"])
    assert_same(got, duck(sf001, T.ROUTE_DELAY_HISTORY_SQL))


@pytest.mark.parametrize(
    "job, sql",
    [
        (lambda t: T.trip_overlap(t["trips"], t["feed_entities"]), T.TRIP_OVERLAP_SQL),
        (lambda t: T.trip_overlap_per_snapshot(t["trips"], t["feed_entities"]), T.TRIP_OVERLAP_PER_SNAPSHOT_SQL),
        (lambda t: T.latest_trip_update_snapshot(t["feed_entities"]), T.LATEST_TRIP_UPDATE_SNAPSHOT_SQL),
        (lambda t: T.snapshot_catalog(t["feed_entities"]), T.SNAPSHOT_CATALOG_SQL),
        (lambda t: T.unscheduled_feed_trips(t["trips"], t["feed_entities"]), T.UNSCHEDULED_FEED_TRIPS_SQL),
        (lambda t: T.unknown_feed_routes(t["routes"], t["feed_entities"]), T.UNKNOWN_FEED_ROUTES_SQL),
        (lambda t: T.hourly_route_delay(T.flatten_trip_updates(t["feed_entities"])), T.HOURLY_ROUTE_DELAY_SQL),
        (lambda t: D.delay_by_vehicle_type(t["delay_history"]), D.DELAY_BY_VEHICLE_TYPE_SQL),
        (lambda t: D.delay_over_time(t["delay_history"]), D.DELAY_OVER_TIME_SQL),
        (lambda t: D.history_as_of(t["delay_history"]), D.HISTORY_AS_OF_SQL),
        (lambda t: D.worst_routes_per_vehicle_type(t["delay_history"]), D.WORST_ROUTES_PER_VEHICLE_TYPE_SQL),
        (lambda t: D.route_delay_trend(t["delay_history"]), D.ROUTE_DELAY_TREND_SQL),
        (lambda t: T.stop_delay_hotspots(t["feed_entities"]), T.STOP_DELAY_HOTSPOTS_SQL),
    ],
)
def test_matches_reference_sql(tables, sf001, job, sql):
    assert_same(job(tables), duck(sf001, sql))


def _exact_rank_ok(values, got, q):
    """``got`` occurs in ``values`` within 1% (at least 1) of the exact rank ceil(q*n)."""
    import math

    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_quantiles_within_rank_error(tables):
    obs = T.flatten_trip_updates(tables["feed_entities"]).where(F.col("delay").isNotNull())
    exact = {}
    for r in obs.select("route_id", "delay").collect():
        exact.setdefault(r.route_id, []).append(r.delay)
    got = T.route_delay_quantiles(tables["feed_entities"]).collect()
    assert len(got) == len(exact)
    for r in got:
        assert r.observations == len(exact[r.route_id])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _exact_rank_ok(exact[r.route_id], v, q)


def test_distinct_trips_within_error(tables):
    rows = T.trip_update_rows(tables["feed_entities"]).select(
        T.normalize_route_id("trip.route_id").alias("route_id"), F.col("trip.trip_id").alias("trip_id")
    )
    exact = {r.route_id: r.n for r in rows.groupBy("route_id").agg(F.count_distinct("trip_id").alias("n")).collect()}
    for r in T.distinct_trips_per_route(tables["feed_entities"]).collect():
        n = exact[r.route_id]
        if n <= 100:
            assert r.trips_approx == n
        else:
            assert abs(r.trips_approx - n) <= 0.05 * n


FEED_SCHEMA = (
    "file_name string, file_modified timestamp, entity_id string, "
    "trip struct<trip_id:string, route_id:string, start_time:string, start_date:string, schedule_relationship:int>, "
    "stop_time_update array<struct<stop_sequence:int, stop_id:string, arrival:struct<delay:int, time:bigint>, "
    "departure:struct<delay:int, time:bigint>>>, vehicle struct<id:string, label:string>"
)


def _stop(delay=None, arrival=True, seq=1, stop="s"):
    return (seq, stop, (delay, None) if arrival else None, (0, None))


def hand_feed(spark):
    """A small made-up feed covering route normalisation, missing arrivals,
    unscheduled trips, a file landed twice and a newer vehicle-positions file."""
    land = dt.datetime(2026, 3, 2, 0, 1, tzinfo=dt.timezone.utc)
    f = "trip_updates_20260302000000.pb"
    old = "trip_updates_20260301000000.pb"
    rows = [
        (f, land, "e1", ("t12a", "12A", None, None, 0), [_stop(60), _stop(None), _stop(arrival=False)], None),
        (f, land, "e2", ("t20", "20", None, None, 0), [_stop(100)], None),
        (f, land, "e3", ("t21", "21", None, None, 0), [_stop(20)], None),
        (f, land, "e4", ("t99", "99", None, None, 0), [_stop(arrival=False)], None),
        (f, land, "e5", ("x100", "100", None, None, 3), [_stop(-30)], None),
        (f, land, "e6", ("tT1", "T1", None, None, 0), [_stop(10)], None),
        (f, land, "e7", ("t30", "30", None, None, 0), [_stop(50)], None),
        (f, land, "e8", ("t40", "40", None, None, 0), [_stop(50)], None),
        (f, land, "e8", ("t40", "40", None, None, 0), [_stop(50)], None),
        (old, land, "o1", ("t20", "20", None, None, 0), [_stop(1000)], None),
        ("vehicle_positions_20260303000000.pb", land, "v1", ("t20", "20", None, None, 0), None, ("v", "1")),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def hand_timetable(spark):
    # A timetable made up for the test.
    routes = spark.createDataFrame(
        [("12", "2", "12"), ("20", "2", "20"), ("21", "2", "20"), ("99", "2", "99"), ("100", "2", "100"),
         ("T1", "2", "T1"), ("30", "2", "30"), ("40", "1", "40")],
        "route_id string, agency_id string, route_short_name string",
    )
    trip_rows = [("12", "t12a"), ("12", "t12b"), ("20", "t20"), ("21", "a"), ("21", "b"), ("21", "t21"),
                 ("99", "t99"), ("100", "t100"), ("T1", "tT1"), ("40", "t40")]
    trips = spark.createDataFrame(trip_rows, "route_id string, trip_id string")
    agency = spark.createDataFrame([("1",), ("2",)], "agency_id string")
    return routes, trips, agency


def test_hand_built_route_delays(spark):
    routes, trips, agency = hand_timetable(spark)
    feed = hand_feed(spark)
    at = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    got = T.route_delay_snapshot(routes, trips, agency, feed, run_time=at).collect()
    result = {r.route_short_name: (r.avg_delay, r.vehicle_type) for r in got}
    assert result == {
        "12": (30.0, "tram"),
        "20": (40.0, "tram"),
        "99": (None, "tram"),
        "100": (-30.0, "bus"),
        "T1": (10.0, "bus"),
    }
    assert [r.route_short_name for r in got][:2] == ["20", "12"]
    assert {r.timestamp for r in got} == {at.replace(tzinfo=None)}
    [overlap] = T.trip_overlap(trips, feed).collect()
    assert overlap.common_trips == 6


def test_no_trip_update_file_gives_no_rows(spark):
    routes, trips, agency = hand_timetable(spark)
    feed = hand_feed(spark).where(F.col("file_name").startswith("vehicle"))
    assert T.route_delay_snapshot(routes, trips, agency, feed).count() == 0
    assert T.latest_trip_update_snapshot(feed).count() == 0


def test_history_as_of_ties_prefer_greatest_delay(spark):
    # History rows made up for the test.
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    later = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    rows = [("a", None, "tram", ts), ("a", 5.0, "tram", ts), ("a", 3.0, "tram", ts), ("a", 9.0, "tram", later),
            ("b", None, "bus", ts)]
    df = spark.createDataFrame(rows, "route_short_name string, avg_delay double, vehicle_type string, timestamp timestamp")
    got = {r.route_short_name: (r.avg_delay, r.as_of) for r in D.history_as_of(df).collect()}
    assert got["a"][0] == 5.0 and got["b"][0] is None


def test_snapshot_job_equals_history_for_newest_snapshot(tables):
    t = tables
    newest = T.newest_trip_update_file(t["feed_entities"]).first().file_name
    one = T.route_delay_snapshot(t["routes"], t["trips"], t["agency"], t["feed_entities"]).drop("timestamp")
    history = T.route_delay_history(t["routes"], t["trips"], t["agency"], t["feed_entities"])
    at_newest = history.where(history.timestamp == T.snapshot_time(F.lit(newest))).drop("timestamp")
    assert sorted(one.collect()) == sorted(at_newest.collect())


def test_delay_buildup_by_hand(spark):
    """Made-up trips: gaps, unknown delays, an unset delay read as 0, and a file landed twice."""
    schema = ("file_name string, entity_id string, trip struct<trip_id: string, route_id: string, schedule_relationship: int>, "
              "stop_time_update array<struct<stop_sequence: int, stop_id: string, arrival: struct<delay: int, time: long>>>")
    stops = lambda *delays: [(k, "s", None if d == "none" else (d, None)) for k, d in enumerate(delays)]
    name = "trip_updates_20260302000000.pb"
    rows = [
        (name, "1", ("a", "16A", 0), stops("none", 60, "none", 120, "none")),  # two stops on: +60
        (name, "2", ("b", "16", 0), stops(30, 0, None)),  # two stops on: -30
        (name, "3", ("c", "16", 0), stops("none", 500)),  # one known delay is no report
        (name, "4", ("d", None, 0), stops(10, 10)),
        (name, "5", ("e", "", 0), None),
    ]
    got = {r.route_id: tuple(r)[1:] for r in T.route_delay_buildup(spark.createDataFrame(rows + rows[:1], schema)).collect()}
    assert got == {"16": (2, 45.0, 60.0, 30 / 4), None: (1, 10.0, 10.0, 0.0)}
