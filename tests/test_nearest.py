"""Nearest places against all distances, with clusters, poles and the 180th meridian."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.nearest import nearest_place
from quarry.plans.geography import nearest_big_city


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    inner = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, inner)))


def _positions(rng, kind, n):
    if kind == "everywhere":
        return [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n)]
    if kind == "poles and date line":
        return [rng.choice([(rng.uniform(88, 90), rng.uniform(-180, 180)), (rng.uniform(-90, -88), rng.uniform(-180, 180)),
                            (rng.uniform(-60, 60), rng.choice([-1, 1]) * rng.uniform(179, 180))]) for _ in range(n)]
    return [(50 + rng.gauss(0, 0.01), 17 + rng.gauss(0, 0.01)) for _ in range(n)]  # one dense cluster


@pytest.mark.parametrize("points", ["everywhere", "poles and date line", "cluster"])
@pytest.mark.parametrize("places", ["everywhere", "poles and date line", "cluster"])
def test_equals_all_distances(spark, points, places):
    rng = random.Random(points + places)
    here, there = _positions(rng, points, 80), _positions(rng, places, 120)
    there += there[:10]  # several places at one position
    named = {}
    for k, p in enumerate(there):
        named.setdefault(p, f"n{k:03}")
    got = nearest_place(spark.createDataFrame(here + here[:5], "latitude double, longitude double"),
                        spark.createDataFrame([(*p, f"n{k:03}") for k, p in enumerate(there)], "latitude double, longitude double, label string"))
    found = {(r.latitude, r.longitude): (r.label, r.distance_km) for r in got.collect()}
    assert len(found) == len(here)
    for p in here:
        distance, label = min((_km(p, q), name) for q, name in named.items())
        assert found[p][0] == label and math.isclose(found[p][1], distance, rel_tol=1e-9, abs_tol=1e-6)


def test_cities_without_population_and_without_big_ones(spark):
    schema = "name string, country string, province string, population long, latitude double, longitude double"
    # Made-up cities; 50,000 inhabitants are not enough to be big.
    rows = [("A", "X", "p", None, 10.0, 179.9), ("B", "X", "p", 50_000, 10.0, 179.9), ("C", "Y", "p", 50_001, 10.0, -179.9), ("B", "X", "p", 50_000, 10.0, 179.9)]
    cities = spark.createDataFrame(rows, schema)
    got = nearest_big_city(cities).orderBy("name").collect()
    assert [(r.name, r.big_city, r.big_city_country, round(r.distance_km)) for r in got] == [("A", "C", "Y", 22), ("B", "C", "Y", 22), ("B", "C", "Y", 22)]
    alone = nearest_big_city(cities.where(F.col("name") != "C")).collect()
    assert len(alone) == 3 and all(r.big_city is None and r.distance_km is None for r in alone)
