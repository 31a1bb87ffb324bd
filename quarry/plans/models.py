"""Predictive jobs: arrival delay of a stop update, and a review's score.

Both are grouped estimators (see :mod:`quarry.operators.estimators`): the
candidates are group medians over increasingly specific feature keys,
backed off to coarser groups, plus each job's simple baseline (a per-group
mean). The candidate with the lowest absolute error on the most recent
slice of the training period is refitted on the whole training period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import utc_hour_of_day
from quarry.operators.estimators import Candidate, choose, fit, mean_absolute_error, predict
from quarry.plans import transit
from quarry.session import checkpointed
from quarry.sources.tables import read_table

FORECAST_TEST_START = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
FORECAST_VALIDATION_DAYS = 2
SCORE_TEST_START_YEAR = 2014
SCORE_VALIDATION_YEARS = 2

DELAY_CANDIDATES = (
    Candidate("route mean", (("route_id",),), stat="mean"),
    Candidate("route median", (("route_id",),)),
    Candidate("route, stop median", (("route_id", "stop_index"), ("route_id",)), min_rows=20),
    Candidate("route, hour median", (("route_id", "hour"), ("route_id",)), min_rows=20),
    Candidate(
        "route, hour, stop median",
        (("route_id", "hour", "stop_index"), ("route_id", "hour"), ("route_id",)),
        min_rows=20,
    ),
)

SCORE_CANDIDATES = (
    Candidate("platform mean", (("platform",),), stat="mean"),
    Candidate("platform median", (("platform",),)),
    Candidate("platform, genre median", (("platform", "genre"), ("platform",)), min_rows=10),
    Candidate("genre, platform median", (("genre",), ("platform",)), min_rows=10),
    Candidate("platform, genre mean", (("platform", "genre"), ("platform",)), stat="mean", min_rows=10),
)


def delay_observations(feed: DataFrame) -> DataFrame:
    """Observations with a delay, and the features the forecast may use."""
    obs = transit.flatten_trip_updates(feed).where(F.col("delay").isNotNull())
    return obs.withColumn("hour", utc_hour_of_day("snapshot_time"))


def delay_forecast(feed: DataFrame, test_start: dt.datetime = FORECAST_TEST_START) -> DataFrame:
    """Predicted delay (seconds) of every observation from ``test_start`` on.

    Nothing from the test rows' delays is used: models are fitted on earlier
    observations only.
    """
    # Model selection reads the observations several times; keep them
    # instead of repeating the deduplicating shuffle of the feed.
    obs = delay_observations(feed).select(
        "file_name", "entity_id", "stop_index", "route_id", "hour", "snapshot_time", "delay"
    )
    obs = checkpointed(obs)
    cutoff = F.lit(test_start).cast("timestamp")
    train = obs.where(F.col("snapshot_time") < cutoff)
    test = obs.where(F.col("snapshot_time") >= cutoff)
    split = F.lit(test_start - dt.timedelta(days=FORECAST_VALIDATION_DAYS)).cast("timestamp")
    chosen = choose(
        train.where(F.col("snapshot_time") < split), train.where(F.col("snapshot_time") >= split),
        DELAY_CANDIDATES, "delay",
    )
    scored = predict(test, fit(train, chosen, "delay"), "predicted_delay")
    return scored.select("file_name", "entity_id", "stop_index", F.col("predicted_delay").cast("double"))


def delay_forecast_baseline_error(feed: DataFrame, test_start: dt.datetime = FORECAST_TEST_START) -> tuple[float, float]:
    """(model error, baseline error) on the test rows: mean absolute error in seconds."""
    obs = delay_observations(feed)
    cutoff = F.lit(test_start).cast("timestamp")
    train, test = obs.where(F.col("snapshot_time") < cutoff), obs.where(F.col("snapshot_time") >= cutoff)
    keys = ["file_name", "entity_id", "stop_index"]
    model = delay_forecast(feed, test_start).join(test.select(*keys, "delay"), keys)
    baseline = predict(test, fit(train, DELAY_CANDIDATES[0], "delay"), "p")
    return mean_absolute_error(model, "delay", "predicted_delay"), mean_absolute_error(baseline, "delay", "p")


def score_rows(reviews: DataFrame) -> DataFrame:
    """Reviews with a score, and the features the model may use."""
    return reviews.where(F.col("score").isNotNull()).select(
        "review_id", "platform", "genre", "release_year", "release_month", "score"
    )


def score_model(reviews: DataFrame, test_start_year: int = SCORE_TEST_START_YEAR) -> DataFrame:
    """Predicted score of every review released from ``test_start_year`` on."""
    rows = score_rows(reviews)
    train = rows.where(F.col("release_year") < test_start_year)
    test = rows.where(F.col("release_year") >= test_start_year)
    split = test_start_year - SCORE_VALIDATION_YEARS
    chosen = choose(
        train.where(F.col("release_year") < split), train.where(F.col("release_year") >= split),
        SCORE_CANDIDATES, "score",
    )
    scored = predict(test, fit(train, chosen, "score"), "predicted_score")
    return scored.select("review_id", F.col("predicted_score").cast("double"))


def score_model_baseline_error(reviews: DataFrame, test_start_year: int = SCORE_TEST_START_YEAR) -> tuple[float, float]:
    rows = score_rows(reviews)
    train = rows.where(F.col("release_year") < test_start_year)
    test = rows.where(F.col("release_year") >= test_start_year)
    model = score_model(reviews, test_start_year).join(test.select("review_id", "score"), "review_id")
    baseline = predict(test, fit(train, SCORE_CANDIDATES[0], "score"), "p")
    return mean_absolute_error(model, "score", "predicted_score"), mean_absolute_error(baseline, "score", "p")


def delay_forecast_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return delay_forecast(read_table(spark, base, "feed_entities"))


def score_model_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return score_model(read_table(spark, base, "game_reviews"))
