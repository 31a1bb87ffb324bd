"""Approximate league figures checked against exact counts and ranks, and
the one-scan platform statistics checked against the semi-join form."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from quarry.plans import games, leagues


def _lines(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "player_lines.parquet"))


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    return any(abs(i + 1 - target) <= tol for i, v in enumerate(values) if v == got)


def test_wage_quantiles_within_rank_error(spark, sf001):
    lines = _lines(spark, sf001)
    light = leagues.parse_player_lines(lines).where(F.col("weight") < 100)
    wages = {}
    for r in light.select("league_id", "wage").collect():
        wages.setdefault(r.league_id, []).append(r.wage)
    got = leagues.league_wage_quantiles(lines).collect()
    assert {r.league_id for r in got} == set(wages)
    for r in got:
        assert r.players == len(wages[r.league_id])
        assert _rank_ok(wages[r.league_id], r.wage_p50, 0.5)
        assert _rank_ok(wages[r.league_id], r.wage_p90, 0.9)


def test_distinct_players_within_error(spark, sf001):
    lines = _lines(spark, sf001)
    players = leagues.parse_player_lines(lines)
    exact = {
        r.league_id: (r.lines, r.players)
        for r in players.groupBy("league_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("player_id").alias("players"))
        .collect()
    }
    got = leagues.league_distinct_players(lines).collect()
    assert len(got) == len(exact)
    for r in got:
        lines_n, players_n = exact[r.league_id]
        assert r.lines == lines_n
        if players_n <= 100:
            assert r.players_approx == players_n
        else:
            assert abs(r.players_approx - players_n) <= 0.05 * players_n


def test_platform_stats_equal_semi_join_form(spark, sf001):
    reviews = spark.read.parquet(os.path.join(sf001, "game_reviews.parquet"))
    via_semi_join = (
        games.frequent_platform_reviews(reviews)
        .join(reviews.select("review_id"), "review_id")
        .where(F.col("release_year") >= 2000)
        .groupBy("platform", "release_year")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"))
    )
    assert sorted(games.platform_year_stats(reviews).collect()) == sorted(via_semi_join.collect())
