"""Whitens vectors: turns them to their principal components and gives each a deviation of one.

The components come from bidiagonalising the centred rows X (Golub, Kahan, Lanczos).
Each step multiplies X by a vector v and the transpose of X by the result u, in one
pass over the data. The vectors v, and likewise the vectors u, are kept at right
angles to all earlier ones. They turn X into a small matrix with two diagonals,
whose singular value decomposition yields the components and their deviations.

A u is as long as the table, so it is never stored: it is X times a short vector w,
and its products with the earlier ones follow from the transposed products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

#: Numbers to a block of vectors.
BLOCK = 1 << 19


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns (id, values) rows with equally many values into blocks of 32-bit numbers, or 64-bit ones where needed."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch["values"].flatten().to_numpy().reshape(batch.num_rows, -1)
        if np.abs(values).max() < 1 << 31:
            values = values.astype(np.int32)
        size = max(1, BLOCK // values.shape[1])
        starts = range(0, len(values), size)
        yield pa.RecordBatch.from_arrays([pa.array([batch["id"].slice(s, size).to_pylist() for s in starts], pa.list_(pa.int64())),
                                          pa.array([values[s : s + size].tobytes() for s in starts], pa.binary())], ["ids", "vectors"])


def _numbers(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and vectors of each block, as 64-bit integers."""
    for batch in batches:
        for ids, vectors in zip(batch["ids"], batch["vectors"].to_pylist()):
            kind = np.int32 if len(vectors) == len(ids) * width * 4 else np.int64
            yield ids.values, np.frombuffer(vectors, kind).reshape(-1, width).astype(np.int64)


def _add_up(blocks: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all blocks of the numbers that ``of`` gives for each."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _numbers(batches, width):
            total = of(x) if total is None else total + of(x)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total.tolist()]})

    sums = blocks.mapInArrow(partial, f"sums array<{kind}>").select(F.posexplode("sums").alias("place", "value"))
    found = sums.groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(found)])


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Singular values above zero of a matrix X, from the largest down, and their right vectors as rows.

    ``multiply(w)`` returns the length of Xw and the transpose of X times Xw. It is
    called once for each of the ``width`` columns, and a few times more.
    """
    random = np.random.default_rng(seed)
    flat = np.zeros((0, width))  # directions found to have no extent
    scale = 0.0

    def start() -> tuple:
        return flat[:0], flat[:0], flat[:0], [], []

    def beside(r: np.ndarray, *rows: np.ndarray) -> np.ndarray:
        """The part of ``r`` at right angles to all ``rows``; the second turn removes the first one's rounding errors."""
        for _ in range(2):
            r = r - np.vstack(rows).T @ (np.vstack(rows) @ r)
        return r

    # u[i] is X times w[i]; z[i] is the transpose of X times u[i].
    v, w, z, diagonal, above = start()
    link = 0.0
    while len(v) + len(flat) < width:
        if link <= 1e-10 * scale:
            # Nothing leads on from the earlier vectors: start anew, in the span of the rows.
            length, step = multiply(beside(random.standard_normal(width), v, flat))
            scale, link = max(scale, length / width**0.5), 0.0
            step = beside(step, v, flat)
            if np.linalg.norm(step) <= 1e-13 * scale**2:
                break
        new = beside(step / np.linalg.norm(step), v, flat)
        new /= np.linalg.norm(new)
        short = new - link * w[-1] if link else new
        for _ in range(2):
            short = short - (z @ short) @ w
        if np.linalg.norm(short) > 1e7:
            # A long w with a short Xw: rounding errors have led out of the span of the rows.
            lost = beside(short, flat)
            flat = np.vstack([flat, lost / np.linalg.norm(lost)])
            v, w, z, diagonal, above = start()
            link = 0.0
            continue
        length, back = multiply(short)
        scale = max(scale, length)
        if length <= 1e-7 * scale:
            link = 0.0
            continue
        if len(v):
            above.append(link)
        v, w, z = np.vstack([v, new]), np.vstack([w, short / length]), np.vstack([z, back / length])
        diagonal.append(length)
        step = beside(z[-1], v, flat)
        link = float(np.linalg.norm(step))
    if not diagonal:
        return np.zeros(0), flat[:0]
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
    return values, turned @ v


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's place along the main components, in standard deviations.

    ``vectors`` has columns id (long) and values (array of long, below 2^52); others
    are ignored. Returns a row for each vector and component, from 1: id, component,
    n (the number of vectors), deviation (squared distance from the mean, times n
    squared, exact; null beyond 64 bits), whitened, explained (the component's part
    of the variance) and identity_error (how far the results' covariance is from the
    identity matrix, at most).

    Vectors that are null, empty or hold nulls take no part, nor do those of another
    length than most (the longer, if equally many). Null and repeated ids and
    repeated rows each keep their rows. There are as many components as directions
    in which the vectors differ, if these are fewer: none for a single vector, equal
    ones or an empty table, which give no rows. The data are read once for each
    value of a vector.
    """
    whole = vectors.where((F.size("values") > 0) & ~F.exists("values", lambda x: x.isNull()))
    most = whole.groupBy(F.size("values").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = most.width if most else 1
    blocks, _ = stored(whole.where(F.size("values") == width).select("id", "values").mapInArrow(_blocks, "ids array<long>, vectors binary"), "vectors")
    n, *sums = (int(x) for x in _add_up(blocks, width, lambda x: np.append(len(x), x.sum(0)), "long")) if most else (0, *[0] * width)
    middle, rest = np.array([s // max(1, n) for s in sums]), np.array([s % max(1, n) for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - rest / n

    def multiply(v: np.ndarray) -> tuple[float, np.ndarray]:
        def products(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            u = rows @ v
            return np.append(rows.T @ u, u @ u)

        *back, square = _add_up(blocks, width, products, "double")
        return float(square) ** 0.5, np.array(back)

    values, axes = bidiagonalise(multiply, width) if n > 1 else (np.zeros(0), np.zeros((0, width)))
    values, axes = values[:components], axes[:components]
    kept = len(values)
    turn = (axes / values[:, None]).T * n**0.5

    def covariance(x: np.ndarray) -> np.ndarray:
        rows = centred(x)
        return np.append((rows @ turn).T @ (rows @ turn), (rows**2).sum())

    *found, total = _add_up(blocks, width, covariance, "double") if kept else (0.0,)
    error = float(np.abs(np.reshape(found, (kept, kept)) / n - np.eye(kept)).max()) if kept else 0.0
    explained = values**2 / total if kept else values

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _numbers(batches, width):
            away = n * (x - middle) - rest
            exact = (away.astype(float) ** 2).sum(1) < 2.0**63 * 0.999
            deviation = pa.array((away**2).sum(1), mask=~exact)
            each = np.repeat(np.arange(len(x)), kept)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                 deviation.take(pa.array(each)), pa.array((centred(x) @ turn).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return blocks.mapInArrow(rows, kind) if kept else blocks.sparkSession.createDataFrame([], kind)
