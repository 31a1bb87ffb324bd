"""Whitened vectors against the eigenvectors of their covariance."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import whitening

RANDOM = np.random.default_rng(4)
CASES = {
    "plain": RANDOM.normal(0, 100, (900, 12)) * np.arange(1, 13),
    "steep": RANDOM.normal(0, 1, (900, 12)) * 10.0 ** np.arange(0, 6, 0.5),
    "equal columns": np.repeat(RANDOM.normal(0, 90, (500, 5)) * [1, 2, 3, 4, 5], 3, axis=1),
    "fewer than columns": RANDOM.normal(0, 90, (6, 12)),
    "one column differs": np.hstack([RANDOM.normal(0, 90, (50, 1)), np.full((50, 9), 7)]),
    "large": RANDOM.normal(0, 1 << 40, (300, 4)) * [1, 2, 3, 4],
    "mostly copies": np.vstack([np.tile(RANDOM.normal(0, 90, 9), (700, 1)), RANDOM.normal(0, 90, (80, 9)) * np.arange(1, 10)]),
}


@pytest.mark.parametrize("name", CASES)
def test_equals_eigenvectors(spark, name):
    x = np.floor(CASES[name]).astype(np.int64)
    n = len(x)
    odd = [(7, None), (8, []), (9, [1, None]), (10, [1, 2, 3])]
    df = spark.createDataFrame([(i or None, v.tolist()) for i, v in enumerate(x)] + odd, "id long, values array<long>")
    got = whitening.whiten(df.repartition(3), 4).toPandas()
    rows = x - x.mean(0)
    share, axes = np.linalg.eigh(rows.T @ rows / n)
    kept = min(4, int((share > share[-1] * 1e-12).sum()))
    assert len(got) == n * kept and set(got.n) == {n} and got.identity_error.max() < 1e-9
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for i, v in enumerate(x)}
    for component, part in got.fillna({"id": 0}).groupby("component"):
        part = part.sort_values("id")
        want = rows @ axes[:, -component] / share[-component] ** 0.5
        assert np.allclose(part.whitened * np.sign(part.whitened @ want), want, atol=1e-7)
        assert np.allclose(part.explained, share[-component] / share.sum(), rtol=1e-9)
        assert all(d == exact[i] if exact[i] < 1 << 62 else np.isnan(d) or d == exact[i] for i, d in zip(part.id, part.deviation))


def test_repeated_singular_values_are_all_found():
    x = np.tile(np.eye(9), (4, 1)) * [5, 5, 5, 3, 3, 1, 1, 1, 0]
    values, axes = whitening.bidiagonalise(lambda v: (np.linalg.norm(x @ v), x.T @ (x @ v)), 9)
    assert np.allclose(values, np.array([5, 5, 5, 3, 3, 1, 1, 1]) * 2) and np.allclose(axes @ axes.T, np.eye(8))


def test_close_singular_values_with_one_zero():
    """Rounding errors lead such a matrix out of the span of its rows."""
    x = np.eye(64)[RANDOM.integers(0, 64, 6400)]
    x = x - x.mean(0)
    values, axes = whitening.bidiagonalise(lambda v: (np.linalg.norm(x @ v), x.T @ (x @ v)), 64)
    assert np.allclose(values, np.linalg.svd(x, compute_uv=False)[:63]) and np.allclose(axes @ axes.T, np.eye(63))


@pytest.mark.parametrize("rows", [[], [(1, [4, 5])], [(1, [4, 5]), (1, [4, 5])], [(1, None)]])
def test_vectors_that_do_not_differ_give_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "id long, values array<long>")).collect() == []
