"""League statistics: raw lines -> typed players -> stats -> ranked report."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from quarry.plans import leagues as L
from tests.helpers import assert_same, duck


def _lines(spark, sf_dir):
    return spark.read.parquet(os.path.join(sf_dir, "player_lines.parquet"))


def test_parse_matches_reference_sql(spark, sf001):
    got = L.parse_player_lines(_lines(spark, sf001))
    assert_same(got, duck(sf001, L.PARSE_PLAYER_LINES_SQL))


def test_rejects_match_reference_sql(spark, sf001):
    got = L.player_line_rejects(_lines(spark, sf001))
    assert_same(got, duck(sf001, L.PLAYER_LINE_REJECTS_SQL))


def test_stats_match_reference_sql(spark, sf001):
    got = L.league_player_stats(_lines(spark, sf001))
    assert_same(got, duck(sf001, L.LEAGUE_PLAYER_STATS_SQL))


def test_report_matches_reference_sql(spark, sf001):
    leagues = spark.read.parquet(os.path.join(sf001, "leagues.parquet"))
    got = L.league_ranking_report(_lines(spark, sf001), leagues)
    assert_same(got, duck(sf001, L.LEAGUE_RANKING_REPORT_SQL))


def test_level_summary_matches_reference_sql(spark, sf001):
    leagues = spark.read.parquet(os.path.join(sf001, "leagues.parquet"))
    got = L.league_level_summary(_lines(spark, sf001), leagues)
    assert_same(got, duck(sf001, L.LEAGUE_LEVEL_SUMMARY_SQL))


def test_audit_matches_reference_sql(spark, sf001):
    got = L.player_file_audit(_lines(spark, sf001))
    assert_same(got, duck(sf001, L.PLAYER_FILE_AUDIT_SQL))
    audit = got.collect()
    assert all(r.lines == 1 + r.valid + r.rejected for r in audit)


def test_summaries_merge_law(spark, sf001):
    players = L.parse_player_lines(_lines(spark, sf001))
    per_file = L.merge_league_summaries(L.league_summaries(players, by_file=True))
    at_once = L.merge_league_summaries(L.league_summaries(players))
    assert sorted(per_file.collect()) == sorted(at_once.collect())
    assert_same(at_once, duck(sf001, L.MERGE_LEAGUE_SUMMARIES_SQL))


def _hand_lines(spark):
    # Player export lines made up for the test, one per edge case.
    header = "player_id;a;b;c;d;e;f;g;h;i;j;wage_eur;age;dob;height_cm;weight_kg;league_id;x;y;z"

    def row(pid, wage, age, weight, league, name="N"):
        return f"{pid};s;{name};p;1;1;1;club;nat;R;1;{wage};{age};2000-01-01;180;{weight};{league};1;w;b"

    f1 = [
        header,
        row(1, 1000, 20, 70, "1"),
        row(2, 2001, 25, 99, "1", name='"a""b;c"'),
        row(3, 9000, 30, 100, "1"),
        row(4, 9000, 30, 120, "3"),
        row(5, "", 22, 70, "1"),
        row(6, "12.5", 22, 70, "1"),
    ]
    f2 = [
        header,
        row(7, " 12", 22, 70, "1"),
        row(8, "2147483648", 22, 70, "1"),
        row(9, 500, 22, 70, ""),
        "",
        row(10, '"700"', 31, 80, "2"),
        "1;2;3",
    ]
    data = []
    for name, content in (("f1.csv", f1), ("f2.csv", f2)):
        offset = 0
        for text in content:
            data.append((name, offset, text))
            offset += len(text.encode()) + 1
    return spark.createDataFrame(data, "file_name string, byte_offset long, line string")


def test_hand_built_edge_cases(spark):
    lines = _hand_lines(spark)
    stats = {r.league_id: r for r in L.league_player_stats(lines).collect()}
    assert set(stats) == {"1", "2"}
    assert (stats["1"].avg_wage, stats["1"].avg_age, stats["1"].count_players) == (1500.5, 22.5, 2)
    assert (stats["2"].avg_wage, stats["2"].avg_age, stats["2"].count_players) == (700.0, 31.0, 1)
    reasons = {(r.file_name, r.reason) for r in L.player_line_rejects(lines).collect()}
    assert ("f2.csv", "blank") in reasons and ("f2.csv", "short") in reasons
    assert ("f2.csv", "no_league") in reasons and ("f1.csv", "bad_wage") in reasons
    assert len(L.player_line_rejects(lines).collect()) == 7


def test_half_up_rounding_is_exact(spark):
    # 200 players with wages summing to 201 have the exact mean 1.005 -> 1.01.
    rows = [("f", 0, "header")] + [
        ("f", i + 1, f"{i};s;n;p;1;1;1;c;n;R;1;{2 if i == 0 else 1};20;d;1;70;7;1;w;b") for i in range(200)
    ]
    lines = spark.createDataFrame(rows, "file_name string, byte_offset long, line string")
    [row] = L.league_player_stats(lines).collect()
    assert row.avg_wage == 1.01 and row.count_players == 200


def test_ties_break_by_league_id(spark):
    # Made-up league stats and names.
    stats = spark.createDataFrame(
        [("b", 10.0, 20.0, 1), ("a", 10.0, 21.0, 2), ("c", 9.0, 22.0, 3), ("d", 11.0, 23.0, 4), ("e", 5.0, 1.0, 1)],
        "league_id string, avg_wage double, avg_age double, count_players long",
    )
    leagues = spark.createDataFrame(
        [("a", "A", 1), ("b", "B", 1), ("c", "C", 1), ("d", "D", 1), ("e", "E", None), (" e", "E2", 2)],
        "league_id string, league_name string, league_level int",
    )
    got = L.top_leagues(stats, leagues).orderBy("league_level", F.desc("avg_wage"), "league_id").collect()
    assert [(r.league_id, r.league_level) for r in got] == [("e", None), ("d", 1), ("a", 1), ("b", 1)]


def test_json_lines_parse_with_nulls_and_quotes(spark):
    report = spark.createDataFrame(
        [(" x", 'Name "quoted"', None, 1.5, 20.0, 3)],
        "league_id string, league_name string, league_level int, avg_wage double, avg_age double, count_players long",
    )
    [line] = [r.json_line for r in L.report_json(report).collect()]
    parsed = json.loads(line)
    assert list(parsed) == L.REPORT_COLUMNS
    assert parsed["league_level"] is None and parsed["league_name"] == 'Name "quoted"'
