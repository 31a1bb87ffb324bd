"""Game-review analytics: top games, score ranges, platform statistics and series.

Platforms and titles are compared as exact text unless a job says otherwise.
Top-k jobs break ties explicitly, so every run returns the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources import read_table
from quarry.functions import year_bucket
from quarry.operators import top_k, top_k_per_group

# Default series compared by the period report, in matching priority order.
DEFAULT_SERIES = ("Star Courier", "Iron Valley", "Moonlit Quest", "Grid Racer")



def _best_first():
    """Highest score first; ties by title, then review id."""
    return [F.col("score").desc(), F.col("title").asc(), F.col("review_id").asc()]


def top_games_for_platform_year(reviews: DataFrame, platform: str = "PC", year: int = 2016, k: int = 3) -> DataFrame:
    """The ``k`` best-scored games released in ``year`` on ``platform``."""
    candidates = reviews.where(
        (F.col("platform") == platform) & (F.col("release_year") == year) & F.col("score").isNotNull()
    ).select("review_id", "title", "score")
    return top_k(candidates, _best_first(), k).select(F.col("rank").cast("int"), "title", "score")


def top_games_per_platform_year(reviews: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-scored games of every (platform, release year)."""
    scored = reviews.where(F.col("score").isNotNull()).select("platform", "release_year", "review_id", "title", "score")
    ranked = top_k_per_group(scored, ["platform", "release_year"], _best_first(), k)
    return ranked.select("platform", "release_year", F.col("rank").cast("int"), "review_id", "title", "score")


def score_phrase_ranges(reviews: DataFrame) -> DataFrame:
    """Highest and lowest score per score phrase, lowest first (NULL first)."""
    return (
        reviews.groupBy("score_phrase")
        .agg(F.max("score").alias("max_score"), F.min("score").alias("min_score"))
        .orderBy(F.col("min_score").asc_nulls_first(), F.col("score_phrase"))
    )


def platform_year_stats(reviews: DataFrame, since: int = 2000, more_than: int = 500) -> DataFrame:
    """Reviews and mean score per (platform, year >= ``since``) of busy platforms.

    A platform is busy with more than ``more_than`` reviews over *all* years.
    One scan: aggregate per (platform, year) first, then total each
    platform's counts with a window over those few aggregated rows, so no
    second pass over the reviews and no shuffle of raw rows by platform.
    """
    per_year = reviews.groupBy("platform", "release_year").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score")
    )
    total = F.sum("reviews").over(Window.partitionBy("platform"))
    return (
        per_year.withColumn("_platform_reviews", total)
        .where((F.col("_platform_reviews") > more_than) & (F.col("release_year") >= since))
        .select("platform", "release_year", "reviews", "avg_score")
    )


PLATFORM_YEAR_STATS_QUERY = """
SELECT platform, release_year, reviews, avg_score
FROM (
  SELECT platform, release_year, count(*) AS reviews, avg(score) AS avg_score,
         sum(count(*)) OVER (PARTITION BY platform) AS platform_reviews
  FROM IDENTIFIER(:view)
  GROUP BY platform, release_year
)
WHERE platform_reviews > :more_than AND release_year >= :since
"""


def platform_year_stats_sql(
    spark: SparkSession, reviews: DataFrame, since: int = 2000, more_than: int = 500, view: str = "reviews"
) -> DataFrame:
    """:func:`platform_year_stats` as SQL over a temporary view, parameters bound as arguments."""
    reviews.createOrReplaceTempView(view)
    return spark.sql(PLATFORM_YEAR_STATS_QUERY, args={"view": view, "since": since, "more_than": more_than})


def frequent_platform_reviews(reviews: DataFrame, more_than: int = 500) -> DataFrame:
    """Every review of a platform with more than ``more_than`` reviews.

    Platform counts are a tiny partial aggregate; the semi-join back to the
    reviews is broadcast by adaptive execution once that size is known.
    """
    busy = reviews.groupBy("platform").count().where(F.col("count") > more_than).select("platform")
    return reviews.join(busy, "platform", "left_semi").select(
        "review_id", "platform", "title", "score", "release_year"
    )


def _contains(title_lower, name: str):
    return title_lower.contains(name.strip().lower())


def series_scores(reviews: DataFrame, series: str = "Star Courier") -> DataFrame:
    """Mean score of each title of a series (case-insensitive match), in release order."""
    member = reviews.where(_contains(F.lower(F.col("title")), series))
    return (
        member.groupBy("title")
        .agg(
            F.min("release_year").alias("first_year"),
            F.count(F.lit(1)).alias("reviews"),
            F.avg("score").alias("avg_score"),
        )
        .orderBy("first_year", "title")
    )


def series_by_period(reviews: DataFrame, series: Sequence[str] = DEFAULT_SERIES, width: int = 5) -> DataFrame:
    """Review count and mean score per series and ``width``-year period.

    A review belongs to the first listed series whose name its title contains
    (case-insensitive); reviews of no listed series are left out.
    """
    title = F.lower(F.col("title"))
    label = None
    for name in series:
        cond = _contains(title, name)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    labelled = reviews.select(label.alias("series"), year_bucket("release_year", width).alias("period_start"), "score")
    return (
        labelled.where(F.col("series").isNotNull())
        .groupBy("series", "period_start")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"))
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of reviews equal in every column but ``review_id`` (NULL equals NULL)."""
    others = [c for c in reviews.columns if c != "review_id"]
    groups = reviews.groupBy(*others).agg(F.count(F.lit(1)).alias("copies"), F.min("review_id").alias("first_review_id"))
    return groups.where(F.col("copies") >= 2).select(
        "first_review_id", "title", "platform", "score", "release_year", "release_month", "release_day", "copies"
    )


def _distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that are equal in all but their id, once, with the ``game`` that their title names."""
    columns = [c for c in reviews.columns if c != "review_id"]
    return reviews.select(*columns).distinct().withColumn("game", F.lower(F.trim("title")))


def discover_game_series(reviews: DataFrame) -> DataFrame:
    """Series of at least two games, found from the titles alone.

    A game's stem is its title up to the first colon, without a number at the end.
    It belongs to the shortest stem of any game that its own begins with, word by
    word: 'grid racer remastered' to 'grid racer', but 'grid racers' not.
    """
    rows = _distinct_reviews(reviews)
    whole = F.trim(F.substring_index("game", ":", 1))
    stems = rows.select("game").distinct().withColumn("stem", F.regexp_replace(whole, "(?s)^(.*[^ ]) +[0-9]+$", "$1")).where("stem <> ''")
    words = F.split("stem", " ", -1)
    # Only hashes of the beginnings are joined, as titles can be very long.
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.xxhash64(F.array_join(F.slice(words, 1, n), " ")))
    known = stems.select("stem").distinct().select(F.xxhash64("stem").alias("start"), F.col("stem").alias("series"))
    met = stems.withColumn("start", F.explode(F.array_distinct(starts))).join(known, "start")
    met = met.where((F.col("stem") == F.col("series")) | F.col("stem").startswith(F.concat("series", F.lit(" "))))
    member = met.groupBy("game").agg(F.min_by("series", F.length("series")).alias("series"))
    return rows.join(member, "game").groupBy("series").agg(
        F.sort_array(F.collect_set("game")).alias("titles"),
        F.count(F.lit(1)).alias("reviews"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.avg("score").alias("avg_score"),
    ).where(F.size("titles") > 1)


def game_catalogue(reviews: DataFrame) -> DataFrame:
    """One row per game: its reviews on all platforms and under all spellings of its title.

    Titles that differ in case or surrounding spaces are one game. Reviews that are
    equal in all but their id count once. The best platform is that of the greatest
    score; among equals, the smallest.
    """
    best = F.min(F.when(F.col("score").isNotNull(), F.struct((-F.col("score")).alias("score"), "platform")))
    return _distinct_reviews(reviews).groupBy("game").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sort_array(F.collect_set("platform")).alias("platforms"),
        F.min("release_year").alias("first_year"),
        F.avg("score").alias("avg_score"),
        best["platform"].alias("best_platform"),
    )


# Entry points over stored tables: each takes (spark, base folder).


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "game_reviews")


def discover_game_series_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return discover_game_series(read_table(spark, base, "game_reviews"))


def game_catalogue_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return game_catalogue(read_table(spark, base, "game_reviews"))


def top_games_for_platform_year_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return top_games_for_platform_year(_reviews(spark, base))


def top_games_per_platform_year_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return top_games_per_platform_year(_reviews(spark, base))


def score_phrase_ranges_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return score_phrase_ranges(_reviews(spark, base))


def platform_year_stats_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return platform_year_stats(_reviews(spark, base))


def platform_year_stats_sql_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return platform_year_stats_sql(spark, _reviews(spark, base))


def frequent_platform_reviews_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return frequent_platform_reviews(_reviews(spark, base))


def series_scores_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return series_scores(_reviews(spark, base))


def series_by_period_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return series_by_period(_reviews(spark, base))


def duplicate_reviews_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_reviews(_reviews(spark, base))


# Reference SQL (DuckDB) for the game jobs.
TOP_GAMES_FOR_PLATFORM_YEAR_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC, title, review_id) AS INTEGER) AS rank, title, score
FROM game_reviews WHERE platform = 'PC' AND release_year = 2016 AND score IS NOT NULL
ORDER BY score DESC, title, review_id LIMIT 3
"""

TOP_GAMES_PER_PLATFORM_YEAR_SQL = """
SELECT platform, release_year, CAST(rn AS INTEGER) AS rank, review_id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, release_year ORDER BY score DESC, title, review_id) AS rn
  FROM game_reviews WHERE score IS NOT NULL) WHERE rn <= 3
"""

SCORE_PHRASE_RANGES_SQL = """
SELECT score_phrase, max(score) AS max_score, min(score) AS min_score
FROM game_reviews GROUP BY score_phrase ORDER BY min_score ASC NULLS FIRST
"""

PLATFORM_YEAR_STATS_SQL = """
SELECT platform, release_year, count(*) AS reviews, avg(score) AS avg_score
FROM game_reviews
WHERE release_year >= 2000
  AND platform IN (SELECT platform FROM game_reviews GROUP BY platform HAVING count(*) > 500)
GROUP BY platform, release_year
"""

FREQUENT_PLATFORM_REVIEWS_SQL = """
SELECT review_id, platform, title, score, release_year FROM game_reviews
WHERE platform IN (SELECT platform FROM game_reviews GROUP BY platform HAVING count(*) > 500)
"""

SERIES_SCORES_SQL = """
SELECT title, min(release_year) AS first_year, count(*) AS reviews, avg(score) AS avg_score
FROM game_reviews WHERE contains(lower(title), 'star courier') GROUP BY title
"""

SERIES_BY_PERIOD_SQL = """
SELECT series, CAST(floor(release_year / 5) * 5 AS INTEGER) AS period_start, count(*) AS reviews,
       avg(score) AS avg_score
FROM (SELECT *, CASE WHEN contains(lower(title), 'star courier') THEN 'Star Courier'
                     WHEN contains(lower(title), 'iron valley') THEN 'Iron Valley'
                     WHEN contains(lower(title), 'moonlit quest') THEN 'Moonlit Quest'
                     WHEN contains(lower(title), 'grid racer') THEN 'Grid Racer' END AS series
      FROM game_reviews)
WHERE series IS NOT NULL GROUP BY ALL
"""

DUPLICATE_REVIEWS_SQL = """
SELECT min(review_id) AS first_review_id, title, platform, score, release_year, release_month, release_day,
       count(*) AS copies
FROM game_reviews
GROUP BY score_phrase, title, url, platform, score, genre, editors_choice, release_year, release_month, release_day
HAVING count(*) >= 2
"""

GAME_CATALOGUE_SQL = """
SELECT lower(trim(title)) AS game, count(*) AS reviews, list_sort(list(DISTINCT platform)) AS platforms,
       min(release_year) AS first_year, avg(score) AS avg_score,
       first(platform ORDER BY score DESC, platform) FILTER (score IS NOT NULL) AS best_platform
FROM (SELECT DISTINCT * EXCLUDE (review_id) FROM game_reviews) GROUP BY 1
"""

DISCOVER_GAME_SERIES_SQL = """
WITH r AS (SELECT *, lower(trim(title)) AS game FROM (SELECT DISTINCT * EXCLUDE (review_id) FROM game_reviews)),
     stems AS (SELECT game, regexp_replace(trim(split_part(game, ':', 1)), '^(.*[^ ]) +[0-9]+$', '\\1', 's') AS stem FROM (SELECT DISTINCT game FROM r)),
     member AS (
  SELECT g.game, s.stem AS series FROM stems g JOIN (SELECT DISTINCT stem FROM stems WHERE stem <> '') s
  ON g.stem = s.stem OR starts_with(g.stem, s.stem || ' ')
  QUALIFY row_number() OVER (PARTITION BY g.game ORDER BY length(s.stem)) = 1)
SELECT series, list_sort(list(DISTINCT game)) AS titles, count(*) AS reviews, min(release_year) AS first_year, max(release_year) AS last_year, avg(score) AS avg_score
FROM r JOIN member USING (game) GROUP BY series HAVING count(DISTINCT game) > 1
"""
