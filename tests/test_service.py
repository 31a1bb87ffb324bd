"""Service quality: reference SQL over the tables, and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from quarry.plans import games, geography, leagues, service, transit
from tests.helpers import assert_same, duck
from tests.test_sources import _write_snapshots

# Made-up reports: name, entity, trip, stops.
SCHEMA = ("file_name string, entity_id string, trip struct<trip_id: string, route_id: string, start_time: string, start_date: string, schedule_relationship: int>, "
          "stop_time_update array<struct<stop_sequence: int, stop_id: string, arrival: struct<delay: int, time: long>, departure: struct<delay: int, time: long>>>")
EARLY, LATE = "trip_updates_20260302000000.pb", "trip_updates_20260302120000.pb"


@pytest.mark.parametrize("module, job", [
    (service, "route_punctuality_share"), (service, "cancelled_trips_per_route"), (service, "cancelled_trip_waits"), (service, "feed_rule_violations"),
    (leagues, "league_age_bands"), (leagues, "player_register"), (games, "game_catalogue"), (games, "discover_game_series"), (geography, "nearest_big_city"), (transit, "route_delay_buildup"),
])
def test_job_equals_reference_sql(spark, sf001, module, job):
    assert_same(getattr(module, f"{job}_from_tables")(spark, sf001), duck(sf001, getattr(module, f"{job.upper()}_SQL")))


def _feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_cancelled_trips_wait_for_the_next_that_ran(spark):
    rows = [
        (EARLY, "1", ("a", "16", "24:10:00", "d", 0), None), (LATE, "1", ("a", "16", "24:10:00", "d", 3), None),  # cancelled later on
        (LATE, "2", ("b", "16", "24:10:00", "d", 3), None), (LATE, "3", ("c", "16", "25:00:00", "d", None), None),
        (LATE, "4", ("d", "16", "25:00:00", "d", 0), None), (LATE, "5", ("e", "16", "26:00:00", "d", 3), None),
        (LATE, "6", ("f", "16", "24:20:00", "other day", 0), None), (LATE, "7", ("g", "16", "soon", "d", 3), None), (LATE, "8", ("h", "16", "24:30:00", "d", 0), None),
    ]
    trips = spark.createDataFrame([(t, "16", 1 if t == "h" else 0) for t in "abcdefgh"], "trip_id string, route_id string, direction_id int")
    got = {r.trip_id: (r.next_trip_id, r.wait_seconds) for r in service.cancelled_trip_waits(_feed(spark, rows), trips).collect()}
    assert got == {"a": ("c", 3000), "b": ("c", 3000), "e": (None, None)}
    counts = {r.start_date: tuple(r)[2:] for r in service.cancelled_trips_per_route(_feed(spark, rows)).collect()}
    assert counts == {"d": (7, 4, 0, 4 / 7), "other day": (1, 0, 0, 0.0)}


def test_each_rule_is_found_where_it_is_broken(spark):
    stop = lambda n, name, arrival=None, departure=None: (n, name, None if arrival is None else (0, arrival), None if departure is None else (0, departure))
    rows = [
        (LATE, "fine", ("a", "16", None, None, 0), [stop(1, "x", 10, 12), stop(2, "y", 20), stop(None, None), stop(5, "y", 30)]),
        (LATE, "all", ("b", "16", None, None, 1), [stop(2, "x", 30, 20), stop(2, "x", 20), stop(1, "x", 10)]),
        (LATE, "silent", ("zz", "16", None, None, None), []), (LATE, "off", ("a", "16", None, None, 3), None),
    ]
    trips = spark.createDataFrame([("a",), ("b",)], "trip_id string")
    found = service.feed_rule_violations(_feed(spark, rows + rows[1:2]), trips)
    assert {(r.entity_id, r.rule): r.breaches for r in found.collect()} == {
        ("all", "stop_order"): 2, ("all", "time_order"): 2, ("all", "repeated_stop"): 2, ("all", "early_departure"): 1, ("all", "known_trip"): 1,
        ("silent", "no_stops"): 1, ("silent", "unknown_trip"): 1}
    assert {r.rule: r.entities for r in service.rule_counts(found).collect()}["unknown_trip"] == 1


def test_disruption_is_compared_with_the_same_hours(spark, workdir):
    """Files of other hours are damaged, so opening one would be counted."""
    at = lambda day, hour: f"trip_updates_202603{day:02}{hour:02}0000.pb"
    row = lambda name, delay: {"file_name": name, "entity_id": "1", "trip": {"trip_id": "t", "route_id": "16", "start_time": None, "start_date": None, "schedule_relationship": 0},
                               "stop_time_update": [{"stop_sequence": 1, "stop_id": "s", "arrival": {"delay": delay, "time": None}, "departure": None}], "vehicle": None}
    rows = [row(at(5, 23), 300), row(at(6, 1), 100), row(at(3, 22), 20), row(at(9, 0), 40)]
    _write_snapshots(rows, workdir, extra={at(5, 12): b"\x12\x05ab", at(9, 2): b"\x12\x05ab", at(7, 23): b"\x12\x05ab"})
    start = dt.datetime(2026, 3, 5, 22, tzinfo=dt.timezone.utc)
    found = service.disruption_impact(spark, workdir, start, start + dt.timedelta(hours=4))
    assert [tuple(r) for r in found.routes.collect()] == [("16", 2, 200.0, 30.0, 170.0)] and found.damaged == 1
    with pytest.raises(ValueError):
        service.disruption_impact(spark, os.path.join(workdir), start, start)


def _arrivals(feed, start, origin):
    """Improves all stops by all trips until nothing changes."""
    newest = {}
    for r in feed.collect():
        if r.file_name.startswith("trip_updates_") and r.trip.trip_id is not None:
            key, at = (r.trip.trip_id, r.trip.start_date), (r.file_name[-17:-3], r.entity_id)
            if key not in newest or newest[key][0] < at:
                newest[key] = (at, r)
    time = lambda event: event.time if event else None
    rides = [[(s.stop_id, time(s.arrival), time(s.departure)) for s in r.stop_time_update or [] if s.stop_id is not None]
             for _, r in newest.values() if r.trip.schedule_relationship != 3]
    if origin is None:
        calls = [stop for ride in rides for stop, *_ in ride]
        origin = min(set(calls), key=lambda stop: (-calls.count(stop), stop))
    best, changed = {origin: start}, True
    while changed:
        changed = False
        for ride in rides:
            for i, (stop, _, leaves) in enumerate(ride):
                if leaves is not None and stop in best and leaves >= best[stop]:
                    for other, arrives, _ in ride[i + 1 :]:
                        if arrives is not None and arrives >= leaves and arrives < best.get(other, float("inf")):
                            best[other], changed = arrives, True
    return best


@pytest.mark.parametrize("origin", [None, "A", "nowhere"])
def test_earliest_arrivals_equal_repeated_improvement(spark, origin):
    """Made-up trips with gaps, changes, times out of order and a cancelled one."""
    rng = random.Random(1)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    base = int(start.timestamp())

    def stops():
        at, out = base + rng.randrange(-500, 9000), []
        for k in range(rng.randint(0, 6)):
            at += rng.randrange(-50, 600)
            out.append((k, rng.choice([*"ABCDEFGHIJKLMNOP", None]), rng.choice([(0, at), (0, at), (0, None), None]), rng.choice([(0, at + 20), (0, at + 20), None])))
        return out

    rows = [(rng.choice([EARLY, LATE]), str(k), (f"t{k % 50}", "16", None, rng.choice(["d", None]), rng.choice([0, 0, None, 3])), stops()) for k in range(90)]
    feed = _feed(spark, rows)
    got = {r.stop_id: r.earliest_arrival.timestamp() for r in service.earliest_arrivals(feed, start, origin).collect()}
    assert got == _arrivals(feed, base, origin) and (len(got) > 5 or origin == "nowhere")


def test_a_ride_is_followed_only_once(spark):
    """Stop A was reached at 10 and now is at 5: only what left in between is new."""
    rides = spark.createDataFrame([([("A", None, 12), ("B", 20, None)],), ([("A", None, 7), ("C", 6, None), ("D", 9, None)],), ([("E", None, 8), ("F", 9, None)],)],
                                  "calls array<struct<stop_id: string, arrival: long, departure: long>>")
    reached = spark.createDataFrame([("A", 5, 10), ("E", 1, 1)], "stop_id string, at long, was long")
    assert [tuple(r) for r in service.next_arrivals(rides, reached).collect()] == [("D", 9)]
