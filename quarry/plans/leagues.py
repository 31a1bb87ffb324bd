"""Football-league statistics from raw player export lines.

Input is the line table a text reader produces: ``file_name``,
``byte_offset`` and the raw ``line``. The first line of every file is its
header. Data lines are ``;``-separated; a field holding ``;`` is quoted with
``"``, and ``""`` inside quotes stands for one quote. The jobs use the
zero-based fields 0 (player id), 11 (wage), 12 (age), 15 (weight) and
16 (league id).

A line is *valid* when it is not a header, has at least 17 fields, wage, age
and weight are strict 32-bit integers and the league id is non-empty. The
league id is kept raw (not trimmed); trimming happens only in the report.

All parsing is built-in column expressions; aggregation is a partial +
final hash aggregate, so a league holding a large share of the lines is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import read_table
from quarry.functions import field, half_up, split_outside_quotes, strict_int
from quarry.operators import merge_summaries, summarize, top_k_per_group
from quarry.session import scratch_path
from quarry.sources.delimited import declare_delimited_table, strip_tabs_from_text, write_text_lines
from quarry.sources.text import read_data_lines

# Zero-based positions of the fields the jobs read.
PLAYER_ID, WAGE, AGE, WEIGHT, LEAGUE_ID = 0, 11, 12, 15, 16
MIN_FIELDS = LEAGUE_ID + 1

# Header names expected at the used positions of a player export file.
EXPECTED_HEADER = {WAGE: "wage_eur", AGE: "age", WEIGHT: "weight_kg", LEAGUE_ID: "league_id"}

REPORT_COLUMNS = ["league_id", "league_name", "league_level", "avg_wage", "avg_age", "count_players"]

# Declared schemas of the stats and leagues tables over headerless text.
STATS_TABLE_SCHEMA = "league_id STRING, avg_wage DOUBLE, avg_age DOUBLE, count_players BIGINT"
#: Fields of a player line that name the player, the club and the country.
PLAYER_NAMES = {1: "short_name", 2: "long_name", 7: "club_name", 8: "nationality_name"}
LEAGUES_TABLE_SCHEMA = "league_id STRING, league_name STRING, league_level INT"


def _classified(lines: DataFrame, with_header: bool) -> DataFrame:
    # Lines without offsets come from a reader that has left the headers out.
    place = [c for c in ("file_name", "byte_offset") if c in lines.columns]
    source = lines if with_header or "byte_offset" not in place else lines.where(F.col("byte_offset") != 0)
    split = source.select(*place, "line", split_outside_quotes("line").alias("fields"))
    fields = F.col("fields")
    header_ok = F.size(fields) >= MIN_FIELDS
    for index, name in EXPECTED_HEADER.items():
        header_ok = header_ok & F.coalesce(field(fields, index) == name, F.lit(False))
    parsed = F.struct(
        F.size(fields).alias("n_fields"),
        field(fields, PLAYER_ID).alias("player_id"),
        strict_int(field(fields, WAGE)).alias("wage"),
        strict_int(field(fields, AGE)).alias("age"),
        strict_int(field(fields, WEIGHT)).alias("weight"),
        field(fields, LEAGUE_ID).alias("league_id"),
        *([header_ok.alias("header_ok")] if with_header else []),
    )
    # inline() over a one-element array evaluates the parse once per line and
    # keeps it there: later filters cannot be pushed back into the parse,
    # which would otherwise be re-evaluated for every column that reads it.
    typed = split.select(*place, "line", F.inline(F.array(parsed)))
    reason = (
        F.when(F.col("line") == "", "blank")
        .when(F.col("n_fields") < MIN_FIELDS, "short")
        .when(F.col("wage").isNull(), "bad_wage")
        .when(F.col("age").isNull(), "bad_age")
        .when(F.col("weight").isNull(), "bad_weight")
        .when(F.col("league_id") == "", "no_league")
    )
    return typed.withColumn("reason", reason)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line (header excluded) with its typed fields and ``reason``.

    ``reason`` is NULL for a valid line, otherwise the first that applies of
    'blank', 'short', 'bad_wage', 'bad_age', 'bad_weight', 'no_league'.
    """
    return _classified(lines, with_header=False)


def parse_player_lines(lines: DataFrame) -> DataFrame:
    """Typed player records, one per valid line, whatever the weight."""
    return classify_lines(lines).where(F.col("reason").isNull()).drop("line", "n_fields", "reason")


def player_line_rejects(lines: DataFrame) -> DataFrame:
    """Every data line the statistics job drops, with the first reason that applies."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "byte_offset", "reason")


def league_summaries(players: DataFrame, max_weight: int = 100, by_file: bool = False) -> DataFrame:
    """Mergeable per-league sums and counts of players lighter than ``max_weight``.

    With ``by_file`` the summary is kept per file as well, ready to be merged
    with :func:`merge_league_summaries` or stored per batch.
    """
    keys = ["file_name", "league_id"] if by_file else ["league_id"]
    light = players.where(F.col("weight") < max_weight)
    return summarize(light, keys, ["wage", "age"], count_col="count_players")


def merge_league_summaries(summaries: DataFrame) -> DataFrame:
    """Merge stored summaries into one row per league with unrounded means."""
    return merge_summaries(summaries, ["league_id"], ["wage", "age"], count_col="count_players")


def league_stats_from_summaries(summaries: DataFrame) -> DataFrame:
    """Per league: means rounded half-up to two decimals, and the player count."""
    merged = summaries.groupBy("league_id").agg(
        F.sum("sum_wage").alias("sum_wage"),
        F.sum("sum_age").alias("sum_age"),
        F.sum("count_players").alias("count_players"),
    )
    return merged.select(
        "league_id",
        half_up("sum_wage", "count_players").alias("avg_wage"),
        half_up("sum_age", "count_players").alias("avg_age"),
        F.col("count_players").cast("long").alias("count_players"),
    )


def league_player_stats(lines: DataFrame, max_weight: int = 100) -> DataFrame:
    """Mean wage, mean age (half-up, two decimals) and count of light players per league."""
    return league_stats_from_summaries(league_summaries(parse_player_lines(lines), max_weight))


def league_age_bands(lines: DataFrame, width: int = 5, max_weight: int = 100) -> DataFrame:
    """Per league and age band of ``width`` years: players lighter than ``max_weight`` and their exact mean wage."""
    light = parse_player_lines(lines).where(F.col("weight") < max_weight)
    band = (F.floor(F.col("age") / width) * width).cast("long")
    return light.groupBy("league_id", band.alias("band_start")).agg(F.count(F.lit(1)).alias("players"), F.avg("wage").alias("avg_wage"))


def player_register(lines: DataFrame) -> DataFrame:
    """One typed record per player, from the newest valid line: that of the last file, farthest down.

    ``lines`` counts the player's valid lines, ``versions`` their different texts:
    above 1, the exports disagree about the player.
    """
    valid = classify_lines(lines).where(F.col("reason").isNull())
    newest = F.max(F.struct("file_name", "byte_offset", "line", "wage", "age", "weight", "league_id")).alias("r")
    # Texts are counted per player and text first, so that a player in very many lines is no single group.
    per_text = valid.groupBy("player_id", "line").agg(F.count(F.lit(1)).alias("n"), newest)
    players = per_text.groupBy("player_id").agg(F.max("r").alias("r"), F.sum("n").alias("lines"), F.count(F.lit(1)).alias("versions"))
    fields = players.withColumn("fields", split_outside_quotes("r.line"))
    names = [field(F.col("fields"), k).alias(name) for k, name in PLAYER_NAMES.items()]
    return fields.select("player_id", *names, "r.wage", "r.age", "r.weight", "r.league_id", "lines", "versions")


def stats_text(stats: DataFrame) -> DataFrame:
    """Stats as headerless ``league_id;avg_wage;avg_age;count_players`` lines.

    Means are written with exactly two decimals and a dot, whatever the JVM locale.
    """
    def fixed(c: str):
        return F.col(c).cast("decimal(38,2)").cast("string")

    return stats.select(
        F.concat_ws(";", "league_id", fixed("avg_wage"), fixed("avg_age"), F.col("count_players").cast("string")).alias(
            "value"
        )
    )


def import_tabbed_stats(spark: SparkSession, raw_path: str, clean_path: str, table: str = "league_stats") -> DataFrame:
    """Statistics text as a key/value writer leaves it, a tab after the key, as a typed table.

    The text without tabs replaces what ``clean_path`` held, and the table is declared
    over it. Numbers that do not parse are NULL; an empty league id stays empty.
    """
    strip_tabs_from_text(spark, raw_path, clean_path)
    return declare_delimited_table(spark, table, STATS_TABLE_SCHEMA, clean_path)


def top_leagues(stats: DataFrame, leagues: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-paid leagues of every league level.

    Stats join leagues on the raw league id, so an id padded on one side
    matches nothing and a repeated leagues row repeats the output. Ties in
    the mean wage are broken by league id, then league name.
    """
    joined = stats.join(leagues.select("league_id", "league_name", "league_level"), "league_id", "inner")
    ranked = top_k_per_group(
        joined,
        ["league_level"],
        [F.col("avg_wage").desc_nulls_last(), F.col("league_id").asc(), F.col("league_name").asc()],
        k,
        rank_col="_rank",
    )
    return ranked.select(
        F.trim("league_id").alias("league_id"),
        "league_name",
        F.col("league_level").cast("int").alias("league_level"),
        F.col("avg_wage").cast("double").alias("avg_wage"),
        F.col("avg_age").cast("double").alias("avg_age"),
        F.col("count_players").cast("long").alias("count_players"),
    )


def league_ranking_report(lines: DataFrame, leagues: DataFrame, max_weight: int = 100, k: int = 3) -> DataFrame:
    """Top ``k`` best-paid leagues per level, computed straight from raw lines."""
    return top_leagues(league_player_stats(lines, max_weight), leagues, k)


def report_json(report: DataFrame) -> DataFrame:
    """One JSON object per report row, keys in report order, NULLs written as null."""
    return report.select(
        F.to_json(F.struct(*REPORT_COLUMNS), {"ignoreNullFields": "false"}).alias("json_line")
    )


def player_file_audit(lines: DataFrame, max_weight: int = 100) -> DataFrame:
    """Per export file: lines read, header check, valid, too-heavy and rejected lines.

    One scan and one aggregation: every line, the header included, is
    classified once and the counts are conditional sums per file.
    """
    header = F.col("byte_offset") == 0
    valid = ~header & F.col("reason").isNull()
    return (
        _classified(lines, with_header=True)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.max(F.when(header, F.col("header_ok"))), F.lit(False)).alias("header_ok"),
            F.count(F.when(valid, 1)).alias("valid"),
            F.count(F.when(valid & (F.col("weight") >= max_weight), 1)).alias("heavy"),
            F.count(F.when(~header & F.col("reason").isNotNull(), 1)).alias("rejected"),
        )
    )


def league_distinct_players(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per league: exact valid lines and an HLL estimate of distinct player ids.

    Repeated export lines inflate plain counts; the sketch counts each player
    once. ``lg_config_k`` = 14 gives about 0.8% relative error, and for small
    leagues the sketch still holds every id exactly.
    """
    players = parse_player_lines(lines)
    return players.groupBy("league_id").agg(
        F.count(F.lit(1)).alias("lines"),
        # The sketch passes over empty strings, so none is given to it.
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "player_id"), lg_config_k)).alias("players_approx"),
    )


def league_wage_quantiles(lines: DataFrame, max_weight: int = 100, accuracy: int = 10000) -> DataFrame:
    """Per league: player count and approximate median and 90th-percentile wage.

    ``percentile_approx`` keeps a bounded sketch per league, so a huge league
    needs no more memory than a small one; rank error is at most n/accuracy.
    """
    light = parse_player_lines(lines).where(F.col("weight") < max_weight)
    q = F.percentile_approx("wage", [0.5, 0.9], accuracy)
    return light.groupBy("league_id").agg(F.count(F.lit(1)).alias("players"), q.alias("q")).select(
        "league_id", "players", F.col("q")[0].alias("wage_p50"), F.col("q")[1].alias("wage_p90")
    )


def league_level_summary(lines: DataFrame, leagues: DataFrame, max_weight: int = 100) -> DataFrame:
    """Per league level: leagues with players, players, and exact mean wage and age.

    Means are taken over players, not over league means, from the mergeable
    sums; a league id listed twice on one level counts once.
    """
    sums = league_summaries(parse_player_lines(lines), max_weight)
    levels = leagues.select("league_id", "league_level").distinct()
    per_level = sums.join(levels, "league_id").groupBy("league_level").agg(
        F.count(F.lit(1)).alias("leagues"),
        F.sum("sum_wage").alias("sum_wage"),
        F.sum("sum_age").alias("sum_age"),
        F.sum("count_players").alias("players"),
    )
    return per_level.select(
        F.col("league_level").cast("int"),
        "leagues",
        "players",
        half_up("sum_wage", "players").alias("avg_wage"),
        half_up("sum_age", "players").alias("avg_age"),
    )


def run_league_report(
    spark: SparkSession,
    players_path: str,
    leagues_path: str,
    stats_path: str,
    output_path: str,
    stats_table: str = "league_stats",
    leagues_table: str = "leagues",
    max_weight: int = 100,
    k: int = 3,
) -> DataFrame:
    """The league ranking job over files, end to end.

    1. Read the player export files (the first line of each is a header),
       drop malformed lines and compute per-league stats.
    2. Write the stats as headerless ``;`` text to ``stats_path``.
    3. Declare (if absent) the stats and leagues tables over their text.
    4. Rank, and overwrite ``output_path`` with one JSON Lines file.

    Returns the ranked report read from the declared tables.
    """
    stats = league_player_stats(read_data_lines(spark, players_path), max_weight)
    write_text_lines(stats_text(stats), stats_path)
    return top_leagues_over_text(spark, stats_path, leagues_path, stats_table, leagues_table, k, output_path)


def top_leagues_over_text(
    spark: SparkSession,
    stats_path: str,
    leagues_path: str,
    stats_table: str = "league_stats",
    leagues_table: str = "leagues",
    k: int = 3,
    output_path: str | None = None,
) -> DataFrame:
    """The ranking stage alone, over stats and leagues stored as headerless ``;`` text.

    Both tables are declared only if absent. With ``output_path`` the report
    also overwrites that folder as one JSON Lines file with explicit nulls.
    """
    stats = declare_delimited_table(spark, stats_table, STATS_TABLE_SCHEMA, stats_path)
    leagues = declare_delimited_table(spark, leagues_table, LEAGUES_TABLE_SCHEMA, leagues_path)
    report = top_leagues(stats, leagues, k)
    if output_path is not None:
        write_text_lines(report_json(report), output_path, single_file=True)
    return report


# Entry points over stored tables: each takes (spark, base folder).


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "player_lines")


def league_age_bands_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return league_age_bands(read_table(spark, base, "player_lines"))


def player_register_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """The register, stored as a table of its own and read from there."""
    path = scratch_path(spark, "player-register")
    player_register(read_table(spark, base, "player_lines")).write.parquet(path)
    return spark.read.parquet(path)


def parse_player_lines_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return parse_player_lines(_lines(spark, base))


def player_line_rejects_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return player_line_rejects(_lines(spark, base))


def player_file_audit_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return player_file_audit(_lines(spark, base))


def league_player_stats_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return league_player_stats(_lines(spark, base))


def league_ranking_report_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return league_ranking_report(_lines(spark, base), read_table(spark, base, "leagues"))


def league_report_json_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return report_json(league_ranking_report_from_tables(spark, base))


def league_distinct_players_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return league_distinct_players(_lines(spark, base))


def league_wage_quantiles_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return league_wage_quantiles(_lines(spark, base))


def league_level_summary_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return league_level_summary(_lines(spark, base), read_table(spark, base, "leagues"))


def merge_league_summaries_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Summarise each export file, persist the summaries, then merge them."""
    per_file = league_summaries(parse_player_lines(_lines(spark, base)), by_file=True)
    path = scratch_path(spark, "league-summaries")
    per_file.write.mode("overwrite").parquet(path)
    return merge_league_summaries(spark.read.parquet(path))


# Reference SQL (DuckDB) for the valid-line parse: a different route to the
# same fields, extracting each ;-prefixed field with a regular expression.
VALID_PLAYERS_SQL = r"""
WITH split AS (
  SELECT file_name, byte_offset, line,
         list_transform(
           regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;"]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM player_lines WHERE byte_offset <> 0
), typed AS (
  SELECT file_name, byte_offset, line, len(f) AS n, f[1] AS player_id,
         CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN TRY_CAST(f[12] AS INTEGER) END AS wage,
         CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS weight,
         f[17] AS league_id
  FROM split
)
"""

PARSE_PLAYER_LINES_SQL = VALID_PLAYERS_SQL + r"""
SELECT file_name, byte_offset, player_id, wage, age, weight, league_id FROM typed
WHERE line <> '' AND n >= 17 AND wage IS NOT NULL AND age IS NOT NULL AND weight IS NOT NULL
  AND league_id <> ''
"""

PLAYER_LINE_REJECTS_SQL = VALID_PLAYERS_SQL + r"""
SELECT file_name, byte_offset,
       CASE WHEN line = '' THEN 'blank' WHEN n < 17 THEN 'short' WHEN wage IS NULL THEN 'bad_wage'
            WHEN age IS NULL THEN 'bad_age' WHEN weight IS NULL THEN 'bad_weight' ELSE 'no_league' END AS reason
FROM typed
WHERE NOT (line <> '' AND n >= 17 AND wage IS NOT NULL AND age IS NOT NULL AND weight IS NOT NULL
           AND league_id <> '')
"""

_SUMS_SQL = VALID_PLAYERS_SQL + r"""
, sums AS (
  SELECT league_id, CAST(sum(wage) AS BIGINT) AS sw, CAST(sum(age) AS BIGINT) AS sa, count(*) AS n
  FROM typed
  WHERE line <> '' AND n >= 17 AND wage IS NOT NULL AND age IS NOT NULL AND weight IS NOT NULL
    AND league_id <> '' AND weight < 100
  GROUP BY league_id
), stats AS (
  SELECT league_id,
         sign(sw) * ((abs(sw::HUGEINT) * 200 + n) // (2 * n)) / 100.0 AS avg_wage,
         sign(sa) * ((abs(sa::HUGEINT) * 200 + n) // (2 * n)) / 100.0 AS avg_age,
         n AS count_players
  FROM sums
)
"""

LEAGUE_PLAYER_STATS_SQL = _SUMS_SQL + r"""
SELECT league_id, CAST(avg_wage AS DOUBLE) AS avg_wage, CAST(avg_age AS DOUBLE) AS avg_age,
       CAST(count_players AS BIGINT) AS count_players FROM stats
"""

MERGE_LEAGUE_SUMMARIES_SQL = _SUMS_SQL + r"""
SELECT league_id, sw AS sum_wage, sa AS sum_age, CAST(n AS BIGINT) AS count_players,
       sw / n AS avg_wage, sa / n AS avg_age FROM sums
"""

LEAGUE_RANKING_REPORT_SQL = _SUMS_SQL + r"""
, ranked AS (
  SELECT s.*, l.league_name, l.league_level,
         row_number() OVER (PARTITION BY l.league_level
                            ORDER BY s.avg_wage DESC, s.league_id, l.league_name) AS rn
  FROM stats s JOIN leagues l ON s.league_id = l.league_id
)
SELECT trim(league_id) AS league_id, league_name, CAST(league_level AS INTEGER) AS league_level,
       CAST(avg_wage AS DOUBLE) AS avg_wage, CAST(avg_age AS DOUBLE) AS avg_age,
       CAST(count_players AS BIGINT) AS count_players
FROM ranked WHERE rn <= 3
"""

LEAGUE_LEVEL_SUMMARY_SQL = _SUMS_SQL + r"""
, lv AS (
  SELECT l.league_level, count(*) AS leagues, sum(sw) AS sw, sum(sa) AS sa, sum(n) AS n
  FROM sums JOIN (SELECT DISTINCT league_id, league_level FROM leagues) l USING (league_id)
  GROUP BY l.league_level
)
SELECT CAST(league_level AS INTEGER) AS league_level, leagues, CAST(n AS BIGINT) AS players,
       CAST(sign(sw) * ((abs(sw::HUGEINT) * 200 + n) // (2 * n)) / 100.0 AS DOUBLE) AS avg_wage,
       CAST(sign(sa) * ((abs(sa::HUGEINT) * 200 + n) // (2 * n)) / 100.0 AS DOUBLE) AS avg_age
FROM lv
"""

PLAYER_FILE_AUDIT_SQL = VALID_PLAYERS_SQL + r"""
, hdr AS (
  SELECT file_name,
         coalesce(len(f) >= 17 AND f[12] = 'wage_eur' AND f[13] = 'age' AND f[16] = 'weight_kg'
                  AND f[17] = 'league_id', false) AS header_ok
  FROM (SELECT file_name,
               list_transform(regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;"]*)', 1),
                 lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                           THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
        FROM player_lines WHERE byte_offset = 0)
), v AS (
  SELECT file_name,
         count(*) FILTER (WHERE ok) AS valid,
         count(*) FILTER (WHERE ok AND weight >= 100) AS heavy,
         count(*) FILTER (WHERE NOT ok) AS rejected
  FROM (SELECT *, (line <> '' AND n >= 17 AND wage IS NOT NULL AND age IS NOT NULL
                   AND weight IS NOT NULL AND league_id <> '') AS ok FROM typed)
  GROUP BY file_name
), lc AS (SELECT file_name, count(*) AS lines FROM player_lines GROUP BY file_name)
SELECT lc.file_name, CAST(lc.lines AS BIGINT) AS lines, coalesce(hdr.header_ok, false) AS header_ok,
       CAST(coalesce(valid, 0) AS BIGINT) AS valid, CAST(coalesce(heavy, 0) AS BIGINT) AS heavy,
       CAST(coalesce(rejected, 0) AS BIGINT) AS rejected
FROM lc LEFT JOIN hdr USING (file_name) LEFT JOIN v USING (file_name)
"""


_VALID = "line <> '' AND n >= 17 AND wage IS NOT NULL AND age IS NOT NULL AND weight IS NOT NULL AND league_id <> ''"

LEAGUE_AGE_BANDS_SQL = VALID_PLAYERS_SQL + f"""
SELECT league_id, CAST(floor(age / 5) * 5 AS BIGINT) AS band_start, count(*) AS players, avg(wage) AS avg_wage
FROM typed WHERE {_VALID} AND weight < 100 GROUP BY ALL
"""

PLAYER_REGISTER_SQL = VALID_PLAYERS_SQL + f"""
SELECT player_id, f[2] AS short_name, f[3] AS long_name, f[8] AS club_name, f[9] AS nationality_name, wage, age, weight, league_id, lines, versions
FROM (SELECT *, count(*) OVER (PARTITION BY player_id) AS lines, count(DISTINCT line) OVER (PARTITION BY player_id) AS versions,
             row_number() OVER (PARTITION BY player_id ORDER BY file_name DESC, byte_offset DESC) AS k FROM typed WHERE {_VALID})
JOIN (SELECT DISTINCT file_name, byte_offset, f FROM split) USING (file_name, byte_offset) WHERE k = 1
"""
