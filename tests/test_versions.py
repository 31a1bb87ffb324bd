"""Versions of a table against every delivery it was made from."""

from __future__ import annotations

import datetime as dt
import os
import random

from quarry.operators import versions

SCHEMA = "id string, name string, n int"


def test_each_day_shows_its_latest_delivery(spark, workdir):
    """Made-up deliveries whose rows vanish, change, lose values and come back."""
    rng = random.Random(6)
    table = os.path.join(workdir, "versions")
    deliveries = {day: sorted({i: (i, rng.choice(["a", None]), rng.choice([1, None])) for i in rng.sample("abcdefgh", 5)}.values(), key=str) for day in (1, 4, 5, 9)}
    deliveries[9] = []  # all gone
    for day, rows in deliveries.items():
        delivery = spark.createDataFrame(rows, SCHEMA)
        for _ in range(2):  # the second time changes nothing
            versions.apply_delivery(delivery, table, "id", dt.date(2026, 3, day))
            found = versions.read_versions(spark, table, delivery.schema)
            seen = [d for d in deliveries if d <= day]
            for at in range(1, day + 1):
                latest = deliveries[max(d for d in seen if d <= at)]
                assert sorted((tuple(r)[:3] for r in versions.valid_on(found, dt.date(2026, 3, at)).collect()), key=str) == latest
    # A row that stays the same over deliveries is one version.
    rows = sorted(map(tuple, found.collect()), key=str)
    assert not any(a[:3] == b[:3] and a[4] == b[3] for a in rows for b in rows)
