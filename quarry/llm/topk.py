"""Finds the vectors with the highest inner products, exactly, with a bit-sliced index.

Vectors are kept in blocks. In a block, every component is cut to a few bits, and
bit b of component d of all its vectors is one bitmap. For a query, the bitmaps
are added up with bitwise arithmetic, each with the weight of its bit and of the
query's component. This gives every vector's score, up to what the cut-off bits
can add, as bitmaps again. From the most significant of these downward, the best
vectors are selected. Those whose cut-off bits could still decide are the
boundary, and their scores are worked out in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import pack, table, unpack
from quarry.session import checkpointed

#: Bits that the index keeps of each component.
SLICES = 5
#: Vectors to a block of the index (more in a large index, up to ``MOST``), queries to a block of queries.
VECTORS, MOST, QUERIES = 8192, 65536, 4096
#: Scores that are worked out at a time.
SCORES = 1 << 19


def _blocks(size: int):
    """Gathers the (id, values) rows of a partition into blocks of at most ``size`` vectors of equal length."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, rows = held.pop(width)
            return pa.RecordBatch.from_pydict({"width": [width], "vectors": [pack(np.array(ids, np.int64), np.concatenate(rows))]},
                                              pa.schema([("width", pa.int32()), ("vectors", pa.binary())]))

        for batch in batches:
            for key, values in zip(batch["id"].to_pylist(), (v.values.to_numpy() for v in batch["values"])):
                ids, rows = held.setdefault(len(values), ([], []))
                ids.append(key)
                rows.append(values)
                if len(ids) == size:
                    yield block(len(values))
        for width in [*held]:
            yield block(width)

    return gather


def slice_bits(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The bitmaps [component, bit, word] of a block, each component's least value, and the bits cut off."""
    low = vectors.min(0)
    above = vectors - low
    cut = max(0, int(above.max()).bit_length() - SLICES)
    bits = (above >> cut).astype(np.uint8)[:, :, None] >> np.arange(SLICES, dtype=np.uint8) & 1
    padded = np.zeros((-(-len(vectors) // 64) * 64, *bits.shape[1:]), np.uint8)
    padded[: len(vectors)] = bits
    return np.ascontiguousarray(np.packbits(padded, axis=0, bitorder="little").transpose(1, 2, 0)).view(np.uint64), low, cut


def add_slices(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Sum over components of weight times value for each vector, as bitmaps from the least significant bit.

    ``weights`` has a row of non-negative integers for each query; the result's
    bitmaps are [query, word]. Three bitmaps of one weight make one of that
    weight and one of the next (a full adder), until one of each is left.
    """
    zero = np.zeros((len(weights), slices.shape[2]), np.uint64)
    due: dict[int, list[np.ndarray]] = {}
    top = int(weights.max()).bit_length()
    masks = [(-(weights >> j & 1)).astype(np.uint64) for j in range(top)]
    result: list[np.ndarray] = []
    highest = int(weights.sum(1).max()) * ((1 << slices.shape[1]) - 1)
    for weight in range(highest.bit_length()):
        own = ((slices[d, weight - j], masks[j][:, d]) for j in range(top) if 0 <= weight - j < slices.shape[1] for d in np.flatnonzero(masks[j].any(0)))
        terms = (bitmap & mask[:, None] for bitmap, mask in own)
        carried, total = due.setdefault(weight + 1, []), zero
        waiting = iter(due.pop(weight, []))

        def following() -> np.ndarray | None:
            term = next(terms, None)
            return next(waiting, None) if term is None else term

        while (a := following()) is not None:
            b = following()
            if b is None:
                total, carry = total ^ a, total & a
            else:
                half = total ^ a
                total, carry = half ^ b, (total & a) | (half & b)
            carried.append(carry)
        result.append(total)
    return result


def select_top(sums: list[np.ndarray], count: int, live: np.ndarray, slack: int) -> np.ndarray:
    """Which vectors may be among the ``count`` highest, when each sum may still grow by up to ``slack``.

    ``sums`` are one query's bitmaps from the least significant. Going down from
    the most significant, vectors with a set bit are taken as long as they are
    no more than ``count``; this gives the count-th highest sum. All whose sum
    is at least that less ``slack`` are returned.
    """
    taken, level = 0, 0
    equal = live.copy()
    for bit in range(len(sums) - 1, -1, -1):
        higher = equal & sums[bit]
        n = int(np.bitwise_count(higher).sum())
        if taken + n >= count:
            equal, level = higher, level | 1 << bit
        else:
            taken, equal = taken + n, equal & ~sums[bit]
    bound = max(0, level - slack)
    above, equal = np.zeros_like(live), live.copy()
    for bit in range(len(sums) - 1, -1, -1):
        if bound >> bit & 1:
            equal &= sums[bit]
        else:
            above |= equal & sums[bit]
            equal &= ~sums[bit]
    return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, id, score) of each query's ``k`` highest scores in a block, its own row left out."""
    slices, _, cut = slice_bits(vectors)
    # A negative component counts for what a vector lacks: the bitmap's complement.
    both = np.concatenate([slices, ~slices])
    live = np.zeros(slices.shape[2] * 64, np.uint8)
    live[: len(ids)] = 1
    live = np.packbits(live, bitorder="little").view(np.uint64)
    step = max(1, SCORES // len(ids))
    for at in range(0, len(queries), step):
        some = queries[at : at + step]
        sums = add_slices(both, np.concatenate([np.maximum(some, 0), np.maximum(-some, 0)], axis=1))
        # Cut-off bits add less than one unit of the last kept bit for each unit of the query.
        slack = np.abs(some).sum(1) if cut else np.zeros(len(some), np.int64)
        for q, own in enumerate(query_ids[at : at + step]):
            rows = select_top([s[q] for s in sums], min(len(ids), k + 1), live, int(slack[q]))
            rows = rows[ids[rows] != own]
            scores = vectors[rows] @ some[q]
            for r in np.lexsort((ids[rows], -scores))[:k]:
                yield int(own), int(ids[rows[r]]), int(scores[r])


def _matched(k: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, *blocks in zip(batch["width"].to_pylist(), batch["queries"], batch["vectors"]):
                (query_ids, queries), (ids, vectors) = (unpack(b.as_py()) for b in blocks)
                found = [*best_of_block(queries.reshape(-1, width), query_ids, vectors.reshape(-1, width), ids, k)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["query_id", "id", "score"])

    return match


def block_pairs(whole: DataFrame, is_query: Column) -> DataFrame:
    """Every block of queries beside every block of the index with vectors as long: width, queries, vectors.

    How the rows of ``whole`` are dealt out doesn't matter: blocks are filled across
    partitions. A block of the index is sent once for each ``QUERIES`` queries.
    """
    total, asking = whole.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    size = min(MOST, max(VECTORS, total // 64))
    rows, kind = whole.select("id", "values"), "width int, vectors binary"
    numbered = lambda blocks, name: checkpointed(blocks.withColumn(name, F.monotonically_increasing_id()))
    index = numbered(rows.coalesce(-(-total // size) or 1).mapInArrow(_blocks(size), kind), "block")
    asked = numbered(whole.where(is_query).select("id", "values").repartition(-(-asking // QUERIES) or 1).mapInArrow(_blocks(QUERIES), kind), "asked")
    pairs = checkpointed(index.select("width", "block").join(asked.select("width", "asked"), "width").select("block", "asked"))
    # Fixed numbers of partitions: the work lies in the pairs, however few bytes they have.
    deal = lambda blocks, name: blocks.join(F.broadcast(pairs), name).repartition(max(1, pairs.count()), "block", "asked")
    return deal(index, "block").join(deal(asked, "asked").select("block", "asked", F.col("vectors").alias("queries")), ["block", "asked"]).select("width", "queries", "vectors")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products with all other vectors.

    ``vectors`` has columns id (long, unique) and values (array of long); rows
    that are null, empty or hold nulls take no part, and a query meets vectors
    of its own length only. Returns query_id, rank (from 1), id and score, ties
    to the smaller id; fewer rows where there are fewer vectors. Scores must
    fit 64 bits.
    """
    whole = vectors.where(F.col("id").isNotNull() & (F.size("values") > 0) & ~F.exists("values", lambda v: v.isNull()))
    found = block_pairs(whole, is_query).mapInArrow(_matched(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def top_scores_report(spark: SparkSession, base: str) -> DataFrame:
    """For every 50th vector, the five others with the highest inner product of components in 256ths."""
    embeddings = table(spark, base, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = embeddings.where(finite).select(F.col("vec_id").cast("long").alias("id"), scaled.alias("values"))
    return top_inner_products(vectors, F.col("id") % 50 == 0).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
