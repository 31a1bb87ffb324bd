"""Physical-plan checks: per-group top-k limits before the shuffle, scans
read only the needed columns, and the core jobs never call Python."""

from __future__ import annotations

import os

import pytest

from quarry.plans import dashboard, games, geography, leagues, transit

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))


def test_top_k_per_group_limits_before_shuffle(t):
    plan = _plan(games.top_games_per_platform_year(t("game_reviews")))
    assert "WindowGroupLimit" in plan
    report = _plan(leagues.league_ranking_report(t("player_lines"), t("leagues")))
    assert "WindowGroupLimit" in report


def test_core_jobs_stay_in_the_jvm(t):
    jobs = [
        leagues.league_player_stats(t("player_lines")),
        leagues.league_ranking_report(t("player_lines"), t("leagues")),
        transit.route_delay_snapshot(t("routes"), t("trips"), t("agency"), t("feed_entities")),
        transit.route_delay_history(t("routes"), t("trips"), t("agency"), t("feed_entities")),
        games.platform_year_stats(t("game_reviews")),
        geography.world_population_series(t("countries").sparkSession, t("countries")),
        dashboard.history_as_of(t("delay_history")),
    ]
    for df in jobs:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def _read_schemas(df) -> list[str]:
    """The ReadSchema of every file scan in the formatted plan."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [line.split("ReadSchema: ")[1] for line in text.splitlines() if line.startswith("ReadSchema: ")]


def test_feed_scan_is_pruned(t):
    df = transit.route_delay_snapshot(t("routes"), t("trips"), t("agency"), t("feed_entities"))
    schemas = _read_schemas(df)
    feed_schemas = [s for s in schemas if "entity_id" in s]
    assert feed_schemas
    for schema in feed_schemas:
        assert "vehicle" not in schema and "stop_sequence" not in schema and "departure" not in schema, schema


def test_feed_deduplication_hashes(t):
    plan = _plan(transit.flatten_trip_updates(t("feed_entities")))
    assert "SortAggregate" not in plan


def test_filters_reach_the_scan(t):
    plan = _plan(games.top_games_for_platform_year(t("game_reviews")))
    scan = [line for line in plan.splitlines() if "game_reviews" in line and "PushedFilters" in line]
    assert scan and "EqualTo(platform,PC)" in scan[0] and "EqualTo(release_year,2016)" in scan[0]


def test_delay_job_aggregates_before_joining(t):
    """The timetable and the feed are both reduced per route before they meet."""
    optimized = _optimized(transit.route_delay_snapshot(t("routes"), t("trips"), t("agency"), t("feed_entities")))
    assert optimized.count("Aggregate") >= 3
