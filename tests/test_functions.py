"""Column functions: edge cases, and a property test of the quote-aware split
against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import (
    field,
    normalize_route_id,
    snapshot_kind,
    snapshot_time,
    split_outside_quotes,
    strict_int,
    vehicle_type,
    year_bucket,
)


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_strict_int(spark):
    values = ["12", "+12", "-7", " 12", "12 ", "12.5", "", "2147483647", "2147483648", "-2147483648", "1e3", "7kg", None]
    got = [r[0] for r in _one_column(spark, values).select(strict_int(F.col("v"))).collect()]
    assert got == [12, 12, -7, None, None, None, None, 2147483647, None, -2147483648, None, None, None]


def test_route_normalisation(spark):
    values = ["16A", "16", "T1", "007", "", None, "12A3"]
    got = [r[0] for r in _one_column(spark, values).select(normalize_route_id("v")).collect()]
    assert got == ["16", "16", "T1", "007", "", None, "12"]


def test_vehicle_type(spark):
    values = ["12", "99", "100", "-5", "+12", "007", "T1", "", "99999999999999999999999", None]
    got = [r[0] for r in _one_column(spark, values).select(vehicle_type("v")).collect()]
    assert got == ["tram", "tram", "bus", "tram", "tram", "tram", "bus", "bus", "bus", "bus"]


def test_snapshot_names(spark):
    values = [
        "trip_updates_20260302000009.pb",
        "vehicle_positions_20261231235959.pb",
        "trip_updates_20261332000000.pb",
        "trip_updates_latest.pb",
        None,
    ]
    rows = _one_column(spark, values).select(snapshot_time("v").alias("t"), snapshot_kind("v").alias("k")).collect()
    assert [r.k for r in rows] == ["trip_updates", "vehicle_positions", "trip_updates", None, None]
    assert rows[0].t == dt.datetime(2026, 3, 2, 0, 0, 9) and rows[1].t == dt.datetime(2026, 12, 31, 23, 59, 59)
    assert rows[2].t is None and rows[3].t is None


def test_snapshot_time_ignores_session_zone(spark):
    df = _one_column(spark, ["trip_updates_20260302000009.pb"]).select(F.unix_seconds(snapshot_time("v")).alias("s"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        in_new_york = df.first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_new_york == df.first().s == int(dt.datetime(2026, 3, 2, 0, 0, 9, tzinfo=dt.timezone.utc).timestamp())


def test_utc_helpers_ignore_session_zone(spark):
    from quarry.functions import utc_date, utc_hour_of_day, utc_hour_start

    df = _one_column(spark, ["trip_updates_20260302233009.pb"]).select(snapshot_time("v").alias("t"))
    cols = [F.unix_seconds(utc_hour_start("t")).alias("h"), utc_hour_of_day("t").alias("d"), utc_date("t").alias("day")]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = df.select(*cols).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = df.select(*cols).first()
    assert shifted == in_utc
    assert in_utc.h == int(dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc).timestamp())
    assert in_utc.d == 23 and in_utc.day == dt.date(2026, 3, 2)


def test_year_bucket(spark):
    got = [r[0] for r in _one_column(spark, [1999, 2000, 2004, 2005, 1970], "int").select(year_bucket("v")).collect()]
    assert got == [1995, 2000, 2000, 2005, 1970]


field_text = st.text(alphabet=st.sampled_from(list('ab;" ,éż\t')), max_size=8)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=6), min_size=40, max_size=40))
def test_split_matches_csv_module(spark, records):
    lines = []
    for fields in records:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";", quotechar='"', lineterminator="").writerow(fields)
        lines.append(buffer.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    parts = df.select("i", split_outside_quotes("line").alias("f"))
    width = max(len(f) for f in records)
    got = parts.select("i", F.size("f").alias("n"), *[field(F.col("f"), j).alias(f"c{j}") for j in range(width)])
    by_index = {r.i: r for r in got.collect()}
    for i, fields in enumerate(records):
        row = by_index[i]
        if fields == [""]:
            continue  # an empty line: one empty field, as a line reader would see it
        assert row.n == len(fields), (lines[i], fields)
        assert [row[f"c{j}"] for j in range(len(fields))] == fields, (lines[i], fields)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**6)),
        min_size=50,
        max_size=50,
    )
)
def test_half_up_matches_decimal_rounding(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from quarry.functions import half_up

    df = spark.createDataFrame(pairs, "total long, n long")
    got = [r[0] for r in df.select(half_up("total", "n")).collect()]
    for (total, n), value in zip(pairs, got):
        want = (Decimal(total) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert value == float(want), (total, n, value, want)


def test_split_counts_quotes_from_the_left(spark):
    """Made-up lines: a quote that is never closed, and more quotes than a recursive pattern could take."""
    many = "1;" + '""' * 20_000 + ";x"
    rows = spark.createDataFrame([('1;a"b;c;d',), ('"p;q";r;',), (many,)], "line string")
    got = [r[0] for r in rows.select(split_outside_quotes("line")).collect()]
    assert got == [["1", 'a"b;c;d'], ['"p;q"', "r", ""], ["1", '""' * 20_000, "x"]]
