"""Cleaning of the delay history against sets held in Python."""

from __future__ import annotations

import datetime as dt
import random

from quarry.plans import dashboard

SCHEMA = "route_short_name string, avg_delay double, vehicle_type string, timestamp timestamp"


def test_reruns_go_and_runs_that_share_rows_stay(spark):
    """Made-up runs drawn from few values, so that many are equal and many nearly so."""
    rng = random.Random(8)
    start = dt.datetime(2026, 3, 2)
    values = [("1", 1.5, "tram"), ("1", None, "tram"), (None, 1.5, "tram"), ("tram", 1.5, None), ("", -0.5, "bus")]
    history = [(*rng.choice(values), start + dt.timedelta(minutes=k)) for k in range(60) for _ in range(rng.randint(1, 4))]
    seen, want = set(), set()
    for at in sorted({r[3] for r in history}):
        run = frozenset(r[:3] for r in history if r[3] == at)
        if run not in seen:
            want |= {(*r, at) for r in run}
        seen.add(run)
    cleaned = dashboard.without_reruns(spark.createDataFrame(history, SCHEMA))
    got = [tuple(r) for r in cleaned.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {tuple(r) for r in dashboard.without_reruns(cleaned).collect()} == want


def test_no_history(spark):
    assert dashboard.without_reruns(spark.createDataFrame([], SCHEMA)).collect() == []
