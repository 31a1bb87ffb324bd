"""Held-out quality of the prediction jobs against their simple baselines."""

from __future__ import annotations

import os

import pytest

from quarry.plans import models


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_delay_forecast_beats_route_mean(spark, data_dir, sf):
    feed = spark.read.parquet(os.path.join(data_dir, sf, "feed_entities.parquet"))
    model, baseline = models.delay_forecast_baseline_error(feed)
    assert model <= baseline
    n_test = models.delay_forecast(feed).count()
    assert n_test > 0


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_score_model_beats_platform_mean(spark, data_dir, sf):
    reviews = spark.read.parquet(os.path.join(data_dir, sf, "game_reviews.parquet"))
    model, baseline = models.score_model_baseline_error(reviews)
    assert model <= baseline
    predicted = models.score_model(reviews)
    assert predicted.count() == predicted.select("review_id").distinct().count()
