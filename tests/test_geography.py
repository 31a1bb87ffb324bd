"""Country and city jobs compared with reference SQL, plus as-of edge cases."""

from __future__ import annotations

import os

import pytest

from quarry.plans import geography as Geo
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def countries(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "countries.parquet"))


@pytest.fixture(scope="module")
def cities(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "cities.parquet"))


def test_world_population_as_of(countries, sf001):
    assert_same(Geo.world_population_as_of(countries), duck(sf001, Geo.WORLD_POPULATION_AS_OF_SQL))


def test_world_population_series(spark, countries, sf001):
    got = Geo.world_population_series(spark, countries)
    assert got.count() == 67
    assert_same(got, duck(sf001, Geo.WORLD_POPULATION_SERIES_SQL))


def test_top_density(countries, sf001):
    assert_same(Geo.top_density(countries), duck(sf001, Geo.TOP_DENSITY_SQL))


def test_top_urban_share(countries, cities, sf001):
    assert_same(Geo.top_urban_share(countries, cities), duck(sf001, Geo.TOP_URBAN_SHARE_SQL))


def test_city_totals(cities, sf001):
    assert_same(Geo.city_totals_per_country(cities), duck(sf001, Geo.CITY_TOTALS_PER_COUNTRY_SQL))


def test_largest_cities(cities, sf001):
    assert_same(Geo.largest_cities_per_country(cities), duck(sf001, Geo.LARGEST_CITIES_PER_COUNTRY_SQL))


def test_census_positions(countries, sf001):
    assert_same(Geo.census_positions(countries), duck(sf001, Geo.CENSUS_POSITIONS_SQL))


SCHEMA = "code string, name string, area double, population array<struct<year:bigint,value:bigint>>"


def test_as_of_edge_cases(spark):
    # Countries and censuses made up for the test.
    rows = [
        ("A", "a", 10.0, [(2011, 7), (2002, 9), (2008, 5)]),
        ("B", "b", 0.0, [(2011, 3)]),
        ("C", "c", 1.0, []),
        ("D", "d", 1.0, None),
        ("E", "e", None, [(2010, 4), (None, 100), (2009, None)]),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    [total] = Geo.world_population_as_of(df).collect()
    assert (total.total_population, total.countries) == (9, 2)
    dens = Geo.top_density(df).collect()
    assert [(r.name, r.density) for r in dens] == [("a", 0.5), ("e", None)]
    series = {r.year: (r.total_population, r.countries) for r in Geo.world_population_series(spark, df).collect()}
    assert series[2001] == (None, 0)
    assert series[2002] == (9, 1) and series[2008] == (5, 1) and series[2009] == (5, 1)
    assert series[2010] == (9, 2) and series[2011] == (14, 3) and series[2016] == (14, 3)


def test_as_of_before_first_year_of_series(spark):
    # Countries and censuses made up for the test.
    rows = [("A", "a", 1.0, [(1900, 5), (1960, 6)]), ("B", "b", 1.0, [(1940, 1), (1945, 2)])]
    df = spark.createDataFrame(rows, SCHEMA)
    series = {r.year: (r.total_population, r.countries) for r in Geo.world_population_series(spark, df).collect()}
    assert series[1950] == (7, 2) and series[1960] == (8, 2)


def _brute_force_series(countries, first=1950, last=2016):
    out = {}
    for year in range(first, last + 1):
        values = []
        for _, _, _, censuses in countries:
            eligible = [(y, v) for y, v in (censuses or []) if y is not None and v is not None and y <= year]
            if eligible:
                values.append(max(eligible)[1])
        out[year] = (sum(values) if values else None, len(values))
    return out


def test_series_matches_brute_force_on_random_censuses(spark):
    import random

    rng = random.Random(11)
    rows = []
    for i in range(60):
        years = rng.sample(range(1900, 2030), rng.randint(0, 6))
        censuses = [(y, rng.randint(0, 10**9)) for y in years]
        if censuses and rng.random() < 0.2:
            censuses.append((None, 5))
        if censuses and rng.random() < 0.2:
            censuses.append((rng.randint(1900, 2030), None))
        rows.append((f"C{i}", f"c{i}", 1.0, censuses if rng.random() > 0.1 else None))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.year: (r.total_population, r.countries) for r in Geo.world_population_series(spark, df).collect()}
    assert got == _brute_force_series(rows)


def test_population_history_has_a_row_for_each_census(spark, sf0001):
    countries = spark.read.parquet(f"{sf0001}/countries.parquet")
    held = {r.name: r.population or [] for r in countries.collect()}
    longest = max(held, key=lambda name: len(held[name]))
    for name in [*sorted(held)[:3], longest, "no such country"]:
        got = Geo.population_history(countries, name).collect()
        assert sorted(got) == sorted((name, census) for census in held.get(name, []))
