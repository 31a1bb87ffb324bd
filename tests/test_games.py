"""Game-review jobs compared with reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import os

import pytest

from quarry.plans import games as G
from tests.helpers import assert_same, duck


@pytest.fixture(scope="module")
def reviews(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "game_reviews.parquet"))


@pytest.mark.parametrize(
    "job, sql",
    [
        (G.top_games_for_platform_year, G.TOP_GAMES_FOR_PLATFORM_YEAR_SQL),
        (G.top_games_per_platform_year, G.TOP_GAMES_PER_PLATFORM_YEAR_SQL),
        (G.score_phrase_ranges, G.SCORE_PHRASE_RANGES_SQL),
        (G.platform_year_stats, G.PLATFORM_YEAR_STATS_SQL),
        (G.frequent_platform_reviews, G.FREQUENT_PLATFORM_REVIEWS_SQL),
        (G.series_scores, G.SERIES_SCORES_SQL),
        (G.series_by_period, G.SERIES_BY_PERIOD_SQL),
        (G.duplicate_reviews, G.DUPLICATE_REVIEWS_SQL),
    ],
)
def test_matches_reference_sql(reviews, sf001, job, sql):
    assert_same(job(reviews), duck(sf001, sql))


def test_sql_form_equals_dataframe_form(spark, reviews):
    a = sorted(G.platform_year_stats(reviews).collect())
    b = sorted(G.platform_year_stats_sql(spark, reviews).collect())
    assert a == b


def test_score_ranges_sorted_nulls_first(reviews):
    mins = [r.min_score for r in G.score_phrase_ranges(reviews).collect()]
    nulls = [m for m in mins if m is None]
    assert mins[: len(nulls)] == nulls
    rest = mins[len(nulls) :]
    assert rest == sorted(rest)


def test_platform_threshold_counts_all_years(spark):
    # Reviews made up for the test.
    rows = [(i, "P", 1999, 5.0) for i in range(500)] + [(500, "P", 2000, 7.0)]
    rows += [(1000 + i, "Q", 2001, 1.0) for i in range(500)]
    df = spark.createDataFrame(rows, "review_id long, platform string, release_year int, score double")
    got = G.platform_year_stats(df).collect()
    assert [(r.platform, r.release_year, r.reviews, r.avg_score) for r in got] == [("P", 2000, 1, 7.0)]


def test_series_periods_and_first_match(spark):
    # Reviews made up for the test.
    rows = [
        (1, "  STAR courier: Iron Valley ", 1999, 8.0),
        (2, "Iron Valley 2", 2000, 6.0),
        (3, "Iron valley 3", 2004, None),
        (4, "Grid Racer", 2005, 4.0),
        (5, "Unrelated", 2005, 4.0),
    ]
    df = spark.createDataFrame(rows, "review_id long, title string, release_year int, score double")
    got = {(r.series, r.period_start): (r.reviews, r.avg_score) for r in G.series_by_period(df).collect()}
    assert got == {
        ("Star Courier", 1995): (1, 8.0),
        ("Iron Valley", 2000): (2, 6.0),
        ("Grid Racer", 2005): (1, 4.0),
    }


def test_catalogue_merges_spellings(spark):
    """Made-up reviews: case, accents and outer spaces do not make another game."""
    schema = "review_id long, title string, platform string, score double, release_year int"
    reviews = [(1, " Épée II", "PC", 7.0, 2001), (2, "ÉPÉE ii ", "pc", 8.0, 2000), (3, "épée ii", "Amiga", 8.0, 2003), (4, "épée ii", "Amiga", 8.0, 2003),
               (5, "Épée  II", "PC", None, 1999), (6, "épée ii", "Amiga", None, 2003)]
    got = {r.game: tuple(r)[1:] for r in G.game_catalogue(spark.createDataFrame(reviews, schema)).collect()}
    assert got == {"épée ii": (4, ["Amiga", "PC", "pc"], 2000, 23 / 3, "Amiga"), "épée  ii": (1, ["PC"], 1999, None, None)}


def test_series_are_found_word_by_word(spark):
    """Made-up titles of two series, a near miss, numbers alone and an empty stem."""
    titles = ["Grid Racer", "grid racer 2: Night", "Grid Racer Remastered", "Grid Racers", "1942", "1942: Joint", ": x", ":", "Solo 7", "Grid  Racer"]
    reviews = spark.createDataFrame([(k, t, None if k else 4.0, 2000 + k) for k, t in enumerate(titles)], "review_id long, title string, score double, release_year int")
    got = {r.series: tuple(r)[1:] for r in G.discover_game_series(reviews).collect()}
    assert got == {"grid racer": (["grid racer", "grid racer 2: night", "grid racer remastered"], 3, 2000, 2002, 4.0), "1942": (["1942", "1942: joint"], 2, 2004, 2005, None)}
