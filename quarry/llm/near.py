"""Groups near-duplicate documents by the words they share in order.

A document is the set of its runs of five words. MinHash signatures, cut into
bands, bring together sets that may be similar. Signatures of such sets are
compared a batch of hashes at a time: a pair is given up as soon as, after the
matches so far, it is all but impossible that the sets are similar enough. Pairs
that come through are compared on their full sets. Only links that join two
groups are kept, never all pairs.

Each set first meets one other, the one that most of its bands point to. That
links nearly all of a large group at a cost in proportion to its size. Only where
some of a group stay apart do its sets meet each other, in blocks of bounded size,
and never those that are linked already.

Equal sets stand as one throughout, so thousands of copies cost no more than two.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import keep_rows, remove_stored, row_key, stored, table
from quarry.llm.words import windows, word_hashes
from quarry.operators.components import connected_components
from quarry.session import checkpointed

#: Words to a shingle.
SHINGLE = 5
#: Bands of a signature and hashes to a band: two sets that share 85% of their union miss each other
#: 3 times in 10 million, two that share 80% 6 times in 100,000.
BANDS, ROWS = 32, 6
#: Hashes compared at a time.
BATCH = 32
#: Sets to a block. One comparison holds two blocks at most.
BLOCK = 1000

_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, (BANDS * ROWS, 2)).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct shingles; all words as one shingle if there are fewer than five."""
    words, offsets = word_hashes(texts, lower=True)
    shingles, sets = windows(words, SHINGLE), []
    for start, end in zip(offsets[:-1], offsets[1:]):
        n = end - start
        sets.append(np.unique(shingles[start : end - SHINGLE + 1]) if n >= SHINGLE else windows(words[start:end], n, seed=int(n)) if n else words[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash signature of each set; no set may be empty."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(flat * a + b, starts) for a, b in _FACTORS], axis=1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key_id, key_text, text) to the size, a hash and the band hashes of each text's set."""
    for whole in batches:
        for at in range(0, len(whole), 1000):
            batch = whole.slice(at, 1000)
            sets = shingle_sets(batch["text"])
            full = [k for k, s in enumerate(sets) if len(s)]
            bands: list[list[int] | None] = [None] * len(sets)
            if full:
                rows = signatures([sets[k] for k in full]).reshape(len(full), BANDS, ROWS)
                for k, parts in zip(full, rows):
                    bands[k] = [xxhash.xxh3_64_intdigest(part.tobytes(), b) - (1 << 63) for b, part in enumerate(parts)]
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["key_id"], batch["key_text"], pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["key_id", "key_text", "n_shingles", "node", "bands"])


def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Matches among ``compared`` hashes below which a pair is that similar with probability under ``miss``.

    With all similarities equally likely beforehand, the chance to be at least
    ``similarity`` after m matches is that of at most m heads in one throw more.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


def link_sets(sets: list[np.ndarray], side: np.ndarray, percent: int, miss: float, linked: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that join all similar ones into groups.

    ``side`` has 0 and 1 where only pairs across are to be found, or 0 alone
    for pairs of any two. Sets with the same number in ``linked`` are joined already.
    """
    signed, across = signatures(sets), bool(side.any())
    steps = [(n, least_matches(n, percent / 100, miss)) for n in range(BATCH, signed.shape[1] + 1, BATCH)]
    label, links = np.arange(len(sets)) if linked is None else linked.copy(), []
    for i in range(1, len(sets)):
        others = np.flatnonzero((label[:i] != label[i]) & ((side[:i] != side[i]) | (not across)))
        matches = np.zeros(len(others), np.int64)
        for n, least in steps:
            matches += (signed[others, n - BATCH : n] == signed[i, n - BATCH : n]).sum(1)
            alive = matches >= least
            others, matches = others[alive], matches[alive]
        others = others[np.argsort(-matches, kind="stable")]
        while len(others := others[label[others] != label[i]]):
            j, others = others[0], others[1:]
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                links.append((i, int(j)))
                label[label == label[j]] = label[i]
    return links


def _linked(percent: int, miss: float):
    """Links among the sets that meet, of rows of (first, second, side, node, label, text)."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby(["first", "second"]):
            nodes = group["node"].to_numpy()
            sets = shingle_sets(pa.array(group["text"], pa.string()))
            linked = np.unique(group["label"], return_inverse=True)[1]
            found += [(nodes[i], nodes[j]) for i, j in link_sets(sets, group["side"].to_numpy(), percent, miss, linked)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return link


def _meet_chosen(chosen: DataFrame) -> DataFrame:
    """Places each set ``a`` beside the set ``b`` chosen for it; a set chosen by many stands in each block of them."""
    sizes = chosen.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("a"), F.col("blocks"))
    own = chosen.join(sizes, "b").select(F.col("b").alias("first"), block.alias("second"), F.lit(1).alias("side"), F.col("a").alias("node"), "blocks")
    shared = sizes.select(F.col("b").alias("first"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("second"),
                          F.lit(0).alias("side"), F.col("b").alias("node"), "blocks")
    return own.unionByName(shared).select("first", "second", "side", "node", F.col("node").alias("label"), (F.col("blocks") > 1).alias("large"))


def _meet_apart(members: DataFrame) -> DataFrame:
    """Places sets of one ``component`` whose ``label`` differs beside each other.

    A label with more sets than a block holds has blocks of its own, which need not
    meet each other; all smaller ones of a component share blocks.
    """
    labels = members.groupBy("component", "label").agg(F.count(F.lit(1)).alias("n")).withColumn("own", F.when(F.col("n") > BLOCK, F.col("label")))
    several = labels.groupBy("component").agg(F.count(F.lit(1)).alias("labels")).where("labels > 1").select("component")
    sizes = labels.join(several, "component").groupBy("component", "own").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    cells = sizes.select("component", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    cells = checkpointed(cells.withColumn("cell", F.xxhash64("component", "own", "block")))
    one, two = cells.select("component", F.col("own").alias("own_1"), F.col("cell").alias("first")), cells.select("component", F.col("own").alias("own_2"), F.col("cell").alias("second"))
    alike = F.coalesce(F.col("own_1") == F.col("own_2"), F.lit(False))
    meets = one.join(two, "component").where((F.col("first") <= F.col("second")) & ~alike)
    sides = F.when(F.col("first") == F.col("second"), F.array(F.struct(F.lit(0).alias("side"), F.col("first").alias("cell")))).otherwise(
        F.array(F.struct(F.lit(0).alias("side"), F.col("first").alias("cell")), F.struct(F.lit(1).alias("side"), F.col("second").alias("cell"))))
    placed = meets.select("first", "second", F.inline(sides))
    held = members.join(labels.select("component", "label", "own"), ["component", "label"]).join(
        sizes.withColumnRenamed("own", "of"), "component").where(F.col("own").eqNullSafe(F.col("of")))
    held = held.select("node", "label", "blocks", F.xxhash64("component", "own", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias("cell"))
    return held.join(placed, "cell").select("first", "second", "side", "node", "label", (F.col("first") != F.col("second")).alias("large"))


def _compare(meeting: DataFrame, texts: DataFrame, sets: int, percent: int, miss: float) -> DataFrame:
    """Links among sets that meet. Blocks of large groups come one by one, small groups many at a time."""
    bins = max(1, -(-sets // BLOCK))
    alone = F.when(F.col("large"), F.struct("first", "second"))
    rows = meeting.join(texts, "node").withColumn("alone", alone).withColumn("bin", F.when(~F.col("large"), F.pmod(F.xxhash64("first", "second"), F.lit(bins))))
    return rows.groupBy("bin", "alone").applyInPandas(_linked(percent, miss), "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Groups documents linked by sets that share at least ``percent`` of their union.

    Returns key_id, key_text, n_shingles and component_id, component_text, the
    smallest key (null ids first) in the row's group; one row for each input row. Null texts and
    texts without words link with nothing. An empty table gives an empty result.
    Texts of any length are compared whole; one text must fit a task's memory.
    ``miss`` bounds the probability with which the comparison gives up a pair that
    is similar.
    """
    texts = documents.select(*row_key(), "text")
    schema = f"key_id {documents.schema['doc_id'].dataType.simpleString()}, key_text long, n_shingles long, node long, bands array<long>"
    signed = checkpointed(texts.mapInArrow(_signed, schema))
    holders = signed.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("key_id", "key_text")).alias("holder"))
    bands = signed.where("node IS NOT NULL").dropDuplicates(["node"]).select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    near = bands.join(shared, "band").where("node != other").groupBy(F.col("node").alias("a"), F.col("other").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    near = checkpointed(near)
    groups = checkpointed(connected_components(near.select("a", "b"), near.select(F.explode(F.array("a", "b")).alias("node"))))
    sets = groups.count()

    # The texts of all sets that may be similar to another, once each.
    holders = groups.select("node").join(holders, "node").select("node", F.col("holder.key_id").alias("id"), F.col("holder.key_text").alias("sum"))
    held = texts.join(holders, F.col("key_id").eqNullSafe(F.col("id")) & (F.col("key_text") == F.col("sum")))
    held, path = stored(held.select("node", "text").dropDuplicates(["node"]), "near-texts")

    chosen = near.groupBy("a").agg(F.max(F.struct("n", "b")).alias("most")).select("a", F.col("most.b").alias("b"))
    links = checkpointed(_compare(_meet_chosen(chosen), held, sets, percent, miss))
    labels = connected_components(links, groups.select("node")).withColumnRenamed("component", "label")
    apart = checkpointed(groups.join(labels, "node"))
    links = checkpointed(links.unionByName(_compare(_meet_apart(apart), held, sets, percent, miss)))
    remove_stored(documents.sparkSession, path)
    labels = connected_components(links, groups.select("node")).withColumnRenamed("node", "of")

    labelled = signed.drop("bands").join(labels, F.col("node") == F.col("of"), "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct("key_id", "key_text")).alias("smallest"))
    own = F.struct("key_id", "key_text")
    return labelled.join(smallest, "component", "left").withColumn("smallest", F.coalesce("smallest", own)).select(
        "key_id", "key_text", "n_shingles", F.col("smallest.key_id").alias("component_id"), F.col("smallest.key_text").alias("component_text"))


def _is_smallest() -> Column:
    return F.col("key_id").eqNullSafe(F.col("component_id")) & (F.col("key_text") == F.col("component_text"))


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with the row of the smallest id of each group, in its own columns.

    Texts without words link with nothing and stay. Rows that repeat in id and
    text are one document.
    """
    kept = near_duplicates(documents, percent).where(_is_smallest())
    return keep_rows(documents, kept.groupBy("key_id", "key_text").agg(F.count(F.lit(1)).alias("copies")))


def near_duplicates_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the size of its set, its group at 85% similarity, and whether it is the one that stays."""
    return near_duplicates(table(spark, base, "documents"), percent=85).select(
        F.col("key_id").alias("doc_id"), "n_shingles", "component_id", _is_smallest().alias("kept"))
