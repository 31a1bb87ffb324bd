"""Country and city population analytics over nested census arrays.

A country's ``population`` is an array of ``(year, value)`` census results,
not necessarily in year order. The as-of census for a year is the element
with the greatest year not after it; it is found inside each row with array
functions, so no shuffle is needed to pick it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import top_k, top_k_per_group
from quarry.operators.nearest import nearest_place
from quarry.sources import read_table


def valid_censuses(population: Column | str) -> Column:
    """Census elements with both year and value set, rebuilt as ``struct(year, value)``.

    Rebuilding fixes the field order, so comparing structs compares years first
    even when the input was inferred with another field order.
    """
    population = F.col(population) if isinstance(population, str) else population
    rebuilt = F.transform(
        population, lambda e: F.struct(e["year"].cast("long").alias("year"), e["value"].cast("long").alias("value"))
    )
    return F.filter(rebuilt, lambda e: e["year"].isNotNull() & e["value"].isNotNull())


def as_of_census(population: Column | str, year: int | Column) -> Column:
    """The census ``struct(year, value)`` with the greatest year <= ``year``, else NULL."""
    cutoff = F.lit(year) if isinstance(year, int) else year
    eligible = F.filter(valid_censuses(population), lambda e: e["year"] <= cutoff)
    return F.array_max(eligible)


def with_as_of(countries: DataFrame, year: int) -> DataFrame:
    """Countries that have an as-of census, with its value as ``as_of_value``."""
    census = as_of_census("population", year)
    return countries.withColumn("as_of_value", census["value"]).where(F.col("as_of_value").isNotNull())


def world_population_as_of(countries: DataFrame, year: int = 2010) -> DataFrame:
    """Sum of every country's as-of census value, and how many countries counted."""
    return with_as_of(countries, year).agg(
        F.sum("as_of_value").cast("long").alias("total_population"),
        F.count(F.lit(1)).cast("long").alias("countries"),
    )


def world_population_series(spark: SparkSession, countries: DataFrame, first: int = 1950, last: int = 2016) -> DataFrame:
    """World population as of every year from ``first`` to ``last``.

    Each census holds from its year until the country's next census. Instead
    of pairing every country with every year, each census emits a +value
    event where it starts counting and a -value event where the next census
    replaces it; a running sum over the year spine turns the events into the
    series. Work is linear in census elements.
    """
    ordered = F.array_sort(valid_censuses("population"))
    events = countries.select(F.posexplode(ordered).alias("pos", "c"), ordered.alias("arr")).select(
        F.col("c.year").alias("start"),
        F.get(F.col("arr"), F.col("pos") + 1)["year"].alias("stop"),
        F.col("c.value").alias("value"),
        (F.col("pos") == 0).alias("first"),
    )
    clipped = events.select(
        F.greatest("start", F.lit(first)).alias("start"),
        F.least(F.coalesce("stop", F.lit(last + 1)), F.lit(last + 1)).alias("stop"),
        "value",
    ).where(F.col("start") < F.col("stop"))
    value_deltas = clipped.select(
        F.explode(
            F.array(
                F.struct(F.col("start").alias("year"), F.col("value").alias("dv")),
                F.struct(F.col("stop").alias("year"), (-F.col("value")).alias("dv")),
            )
        ).alias("e")
    ).select("e.year", "e.dv", F.lit(0).cast("long").alias("dc"))
    # A country counts from its first census on and is never removed.
    count_deltas = events.where("first").select(
        F.greatest("start", F.lit(first)).alias("year"), F.lit(0).cast("long").alias("dv"), F.lit(1).cast("long").alias("dc")
    )
    deltas = value_deltas.unionByName(count_deltas)
    per_year = deltas.where(F.col("year") <= last).groupBy("year").agg(
        F.sum("dv").alias("dv"), F.sum("dc").alias("dc")
    )
    spine = spark.range(first, last + 1).select(F.col("id").alias("year"))
    running = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = spine.join(per_year, "year", "left").select(
        "year",
        F.sum(F.coalesce("dv", F.lit(0))).over(running).alias("total"),
        F.sum(F.coalesce("dc", F.lit(0))).over(running).alias("countries"),
    )
    return series.select(
        F.col("year").cast("int").alias("year"),
        F.when(F.col("countries") > 0, F.col("total")).cast("long").alias("total_population"),
        F.col("countries").cast("long").alias("countries"),
    )


def top_density(countries: DataFrame, year: int = 2010, k: int = 3) -> DataFrame:
    """The ``k`` most densely populated countries (people per km²) as of ``year``."""
    dense = with_as_of(countries, year).select(
        "code",
        "name",
        F.when(F.col("area") != 0, F.col("as_of_value") / F.col("area")).alias("density"),
    )
    order = [F.col("density").desc_nulls_last(), F.col("name").asc(), F.col("code").asc()]
    return top_k(dense, order, k).select(F.col("rank").cast("int"), "name", "density")


def city_totals_per_country(cities: DataFrame, more_than: int = 50000) -> DataFrame:
    """Per country code: cities, cities above ``more_than`` people, and their population."""
    big = F.col("population") > more_than
    return cities.groupBy("country").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count(F.when(big, 1)).alias("big_cities"),
        F.coalesce(F.sum(F.when(big, F.col("population"))), F.lit(0)).cast("long").alias("big_city_population"),
    )


def top_urban_share(
    countries: DataFrame, cities: DataFrame, year: int = 2010, more_than: int = 50000, k: int = 3
) -> DataFrame:
    """The ``k`` countries with the largest percentage living in cities above ``more_than``.

    Cities are reduced to one row per country before the join, so the join
    moves one row per country on each side whatever the number of cities.
    """
    urban = (
        cities.where(F.col("population") > more_than)
        .groupBy(F.col("country").alias("code"))
        .agg(F.sum("population").alias("urban"))
    )
    shares = with_as_of(countries, year).join(urban, "code", "inner").select(
        "code",
        "name",
        F.when(F.col("as_of_value") != 0, F.col("urban") * 100.0 / F.col("as_of_value")).alias("urban_share_pct"),
    )
    order = [F.col("urban_share_pct").desc_nulls_last(), F.col("name").asc(), F.col("code").asc()]
    return top_k(shares, order, k).select(F.col("rank").cast("int"), "name", "urban_share_pct")


def population_history(countries: DataFrame, name: str) -> DataFrame:
    """Every census of the countries called exactly ``name``, one row per census."""
    return countries.where(F.col("name") == name).select("name", F.explode("population").alias("pop_in_years"))


def census_positions(countries: DataFrame) -> DataFrame:
    """Census elements with their zero-based position; countries without any keep one NULL row."""
    return countries.select("code", F.posexplode_outer("population").alias("pos", "c")).select(
        "code", F.col("pos").cast("int"), F.col("c.year").alias("year"), F.col("c.value").alias("value")
    )


def largest_cities_per_country(cities: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most populous cities of each country."""
    order = [
        F.col("population").desc(),
        F.col("name").asc(),
        F.col("province").asc(),
        F.col("latitude").asc(),
        F.col("longitude").asc(),
    ]
    known = cities.where(F.col("population").isNotNull())
    ranked = top_k_per_group(known, ["country"], order, k)
    return ranked.select("country", F.col("rank").cast("int"), "name", "province", "population")


def nearest_big_city(cities: DataFrame, more_than: int = 50_000) -> DataFrame:
    """For every smaller city, the nearest one of over ``more_than`` inhabitants, in any country.

    Cities of unknown population count as smaller ones. Of big cities at equal
    distance, the smallest name wins, then the smallest country.
    """
    big = F.coalesce(F.col("population") > more_than, F.lit(False))
    places = cities.where(big).select("latitude", "longitude", F.struct("name", "country").alias("label"))
    smaller = cities.where(~big).select("name", "country", "province", "latitude", "longitude")
    return smaller.join(nearest_place(smaller, places), ["latitude", "longitude"], "left").select(
        "name", "country", "province", "latitude", "longitude",
        F.col("label.name").alias("big_city"), F.col("label.country").alias("big_city_country"), "distance_km",
    )


# Entry points over stored tables: each takes (spark, base folder).


def _countries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "countries")


def _cities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cities")


def nearest_big_city_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return nearest_big_city(read_table(spark, base, "cities"))


def world_population_as_of_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return world_population_as_of(_countries(spark, base))


def world_population_series_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return world_population_series(spark, _countries(spark, base))


def top_density_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return top_density(_countries(spark, base))


def top_urban_share_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return top_urban_share(_countries(spark, base), _cities(spark, base))


def population_history_from_tables(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """Census history of one country; without ``name``, of the alphabetically first country."""
    countries = _countries(spark, base)
    if name is not None:
        return population_history(countries, name)
    first_name = F.broadcast(countries.agg(F.min("name").alias("name")))  # one row
    return countries.join(first_name, "name", "left_semi").select(
        "name", F.explode("population").alias("pop_in_years")
    )


def census_positions_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return census_positions(_countries(spark, base))


def city_totals_per_country_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return city_totals_per_country(_cities(spark, base))


def largest_cities_per_country_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return largest_cities_per_country(_cities(spark, base))


# Reference SQL (DuckDB). The as-of census is found with a correlated scan of
# the unnested array instead of array functions.
_AS_OF_2010 = """
WITH c AS (
  SELECT code, name, area, u.year AS y, u.value AS v
  FROM countries, UNNEST(population) AS t(u)
  WHERE u.year IS NOT NULL AND u.value IS NOT NULL AND u.year <= 2010
), a AS (SELECT code, name, area, arg_max(v, y) AS value FROM c GROUP BY code, name, area)
"""

WORLD_POPULATION_AS_OF_SQL = _AS_OF_2010 + """
SELECT CAST(sum(value) AS BIGINT) AS total_population, count(*) AS countries FROM a
"""

WORLD_POPULATION_SERIES_SQL = """
WITH c AS (
  SELECT code, u.year AS y, u.value AS v FROM countries, UNNEST(population) AS t(u)
  WHERE u.year IS NOT NULL AND u.value IS NOT NULL
), years AS (SELECT range AS year FROM range(1950, 2017)),
a AS (SELECT year, code, arg_max(v, y) AS value FROM years JOIN c ON c.y <= years.year GROUP BY year, code)
SELECT CAST(years.year AS INTEGER) AS year, CAST(sum(value) AS BIGINT) AS total_population,
       count(a.code) AS countries
FROM years LEFT JOIN a USING (year) GROUP BY years.year
"""

TOP_DENSITY_SQL = _AS_OF_2010 + """
SELECT CAST(row_number() OVER (ORDER BY d DESC NULLS LAST, name, code) AS INTEGER) AS rank, name, d AS density
FROM (SELECT *, CASE WHEN area <> 0 THEN value / area END AS d FROM a)
ORDER BY d DESC NULLS LAST, name, code LIMIT 3
"""

TOP_URBAN_SHARE_SQL = _AS_OF_2010 + """
, u AS (SELECT country, sum(population) AS urban FROM cities WHERE population > 50000 GROUP BY country),
s AS (SELECT a.code, a.name, CASE WHEN value <> 0 THEN urban * 100.0 / value END AS share
      FROM a JOIN u ON u.country = a.code)
SELECT CAST(row_number() OVER (ORDER BY share DESC NULLS LAST, name, code) AS INTEGER) AS rank, name,
       share AS urban_share_pct
FROM s ORDER BY share DESC NULLS LAST, name, code LIMIT 3
"""

CITY_TOTALS_PER_COUNTRY_SQL = """
SELECT country, count(*) AS cities, count(*) FILTER (WHERE population > 50000) AS big_cities,
       CAST(coalesce(sum(population) FILTER (WHERE population > 50000), 0) AS BIGINT) AS big_city_population
FROM cities GROUP BY country
"""

LARGEST_CITIES_PER_COUNTRY_SQL = """
SELECT country, CAST(rn AS INTEGER) AS rank, name, province, population FROM (
  SELECT *, row_number() OVER (PARTITION BY country
                               ORDER BY population DESC, name, province, latitude, longitude) AS rn
  FROM cities WHERE population IS NOT NULL) WHERE rn <= 3
"""

CENSUS_POSITIONS_SQL = """
WITH idx AS (
  SELECT code, population, unnest(range(1, len(population) + 1)) AS i FROM countries WHERE len(population) > 0
)
SELECT code, CAST(i - 1 AS INTEGER) AS pos, population[i].year AS year, population[i].value AS value FROM idx
UNION ALL
SELECT code, NULL::INTEGER, NULL::BIGINT, NULL::BIGINT FROM countries WHERE population IS NULL OR len(population) = 0
"""

NEAREST_BIG_CITY_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS id FROM cities),
     small AS (SELECT * FROM numbered WHERE NOT coalesce(population > 50000, false)),
     big AS (SELECT * FROM numbered WHERE population > 50000),
     pairs AS (
  SELECT s.id, b.name AS big_city, b.country AS big_city_country,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - s.latitude) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - s.longitude) / 2), 2)))) AS distance_km
  FROM small s, big b)
SELECT name, country, province, latitude, longitude, big_city, big_city_country, distance_km FROM small LEFT JOIN (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, big_city, big_city_country) = 1) USING (id)
"""
