"""Grouped estimators: predict a label from the typical label of similar rows.

A candidate model is a list of key sets tried in order (most specific
first); each key set maps to a per-group statistic (median or mean) fitted
on the training rows, used when the group has at least ``min_rows`` rows,
and the overall statistic is the last resort. Fitting is one grouped
aggregate per key set; predicting is one join per key set, so both scale
with the data. Medians minimise absolute error; ``percentile_approx`` keeps
a bounded sketch per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rank error of group medians: 1/1000 of a group's rows is ample for a model.
MEDIAN_ACCURACY = 1000


@dataclass(frozen=True)
class Candidate:
    name: str
    levels: tuple[tuple[str, ...], ...]
    stat: str = "median"
    min_rows: int = 1


def _stat(label: str, stat: str) -> Column:
    if stat == "median":
        return F.percentile_approx(F.col(label).cast("double"), 0.5, MEDIAN_ACCURACY).cast("double")
    return F.avg(label)


def fit(train: DataFrame, candidate: Candidate, label: str) -> tuple[list[tuple[Sequence[str], DataFrame]], float | None]:
    """Per-level group statistics and the overall statistic (one number)."""
    tables = []
    for i, keys in enumerate(candidate.levels):
        table = (
            train.groupBy(*keys)
            .agg(_stat(label, candidate.stat).alias(f"_p{i}"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= candidate.min_rows)
            .drop("_n")
        )
        tables.append((keys, table))
    overall = train.agg(_stat(label, candidate.stat)).first()[0]
    return tables, overall


def predict(rows: DataFrame, model: tuple[list[tuple[Sequence[str], DataFrame]], float | None], out: str) -> DataFrame:
    """``rows`` with a prediction column ``out`` (most specific level that knows the row)."""
    tables, overall = model
    scored = rows
    for keys, table in tables:
        scored = scored.join(table, list(keys), "left")
    levels = [F.col(f"_p{i}") for i in range(len(tables))] + [F.lit(overall).cast("double")]
    return scored.withColumn(out, F.coalesce(*levels)).drop(*[f"_p{i}" for i in range(len(tables))])


def mean_absolute_error(scored: DataFrame, label: str, prediction: str) -> float:
    return scored.agg(F.avg(F.abs(F.col(label) - F.col(prediction)))).first()[0]


def choose(
    train: DataFrame, validate: DataFrame, candidates: Sequence[Candidate], label: str, margin: float = 0.01
) -> Candidate:
    """The candidate with the lowest mean absolute error on the validation rows.

    All candidates are scored in one pass: each distinct (keys, statistic)
    table is fitted once, joined to the validation rows once, and every
    candidate's error is one column of a single aggregate.

    The first candidate is the baseline; another one replaces it only when
    it is better by more than ``margin`` (relative), so noise in a small
    validation slice does not trade a robust model for a lucky one.
    """
    tables: dict[tuple, str] = {}
    scored = validate
    for candidate in candidates:
        for keys in candidate.levels:
            spec = (tuple(keys), candidate.stat, candidate.min_rows)
            if spec in tables:
                continue
            name = f"_t{len(tables)}"
            tables[spec] = name
            table = (
                train.groupBy(*keys)
                .agg(_stat(label, candidate.stat).alias(name), F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= candidate.min_rows)
                .drop("_n")
            )
            scored = scored.join(table, list(keys), "left")
    kinds = sorted({c.stat for c in candidates})
    overall = dict(zip(kinds, train.agg(*[_stat(label, stat) for stat in kinds]).first()))
    errors = []
    for i, candidate in enumerate(candidates):
        levels = [F.col(tables[(tuple(k), candidate.stat, candidate.min_rows)]) for k in candidate.levels]
        prediction = F.coalesce(*levels, F.lit(overall[candidate.stat]).cast("double"))
        errors.append(F.avg(F.abs(F.col(label) - prediction)).alias(f"_e{i}"))
    row = scored.agg(*errors).first()
    values = [float("inf") if row[i] is None else row[i] for i in range(len(candidates))]
    best = min(range(len(candidates)), key=lambda i: values[i])
    if values[best] < values[0] * (1 - margin):
        return candidates[best]
    return candidates[0]
