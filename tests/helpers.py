"""Comparison helpers: run reference SQL in DuckDB and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every Parquet table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if type(value) is dt.date:  # DuckDB gives dates as midnights
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, np.generic):
        value = value.item()
        if isinstance(value, float):
            return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows(df: pd.DataFrame, columns=None) -> list[tuple]:
    columns = list(columns or df.columns)
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df, columns=None) -> list[tuple]:
    pdf = df.toPandas()
    return rows(pdf, columns)


def assert_same(spark_df, expected: pd.DataFrame, columns=None):
    """Order-insensitive comparison of a Spark result with an expected frame."""
    columns = list(columns or spark_df.columns)
    got = spark_rows(spark_df, columns)
    want = rows(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
