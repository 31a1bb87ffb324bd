"""Finds which documents hold passages that occur elsewhere, from few samples of each.

Each stretch of a given length is represented by the smallest hash of the short
runs in it. Equal stretches have equal representatives, and neighbours mostly
share theirs, so a text has few. Those that occur once in the whole corpus can't
belong to a repeated stretch.

The representatives travel packed: one row holds those that a batch of texts has
in one part of the hash range. Those that recur go back to the texts, either text
by text or, where texts have many, once for each share of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import row_key
from quarry.llm.words import changes
from quarry.session import checkpointed

#: Texts whose representatives are packed together.
BATCH = 1000
#: Shares that texts are dealt into. Fixed, so that rows for each share and part of the hash range grow as the parts do.
SHARES = 1024

#: Gives for each text its distinct representatives, and whether each occurs again in it.
Represent = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """``values`` as lists that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def shortened(anchors: np.ndarray, parts: int) -> np.ndarray:
    """32 bits of each representative that its part of the hash range does not tell already."""
    return (anchors // np.uint64(parts)).astype(np.uint32).view(np.int32)


def _packed(represent: Represent, parts: int):
    """(key_text, text) to the representatives by part of the hash range, whose they are, and which are known to recur.

    A representative that several texts of a batch have is known to recur. One
    of them is enough to tell the others in its part; the rest go to parts by
    their text, so a common passage fills no part.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), BATCH):
                batch = whole.slice(at, BATCH)
                texts, first = np.unique(batch["key_text"].to_numpy(), return_index=True)
                lists = [(np.zeros(0, np.uint64), np.zeros(0, bool)), *represent(batch["text"].take(pa.array(first)))]
                anchors, known = (np.concatenate(c) for c in zip(*lists))
                keys = np.repeat(texts, [len(v) for v, _ in lists[1:]])
                order = np.argsort(anchors, kind="stable")
                anchors, known, keys = anchors[order], known[order], keys[order]
                start = changes(anchors)
                several = np.diff(np.append(start, len(anchors))) > 1
                known |= np.repeat(several, np.diff(np.append(start, len(anchors))))
                tells = np.zeros(len(anchors), bool)
                tells[start] = True
                part = (np.where(tells, anchors, keys.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
                # By text within a part: equal neighbours compress well.
                order = np.lexsort((keys, part))
                start = changes(part[order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[order][start]), *(_lists(v[order], start) for v in (keys, shortened(anchors, parts), known))],
                    ["part", "keys", "anchors", "known"])

    return pack


def _shared(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The representatives in one part of the hash range that several texts have: whose they are, and they."""
    keys, anchors, known = (np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in rows[n].chunks]) for n in ("keys", "anchors", "known"))
    order = np.argsort(anchors, kind="stable")
    keys, anchors, known = keys[order], anchors[order], known[order]
    start = changes(anchors)
    differ = np.minimum.reduceat(keys, start) != np.maximum.reduceat(keys, start)
    shared = known | np.repeat(differ, np.diff(np.append(start, len(anchors))))
    return keys[shared], anchors[shared]


def _recurring(rows: pa.Table) -> pa.Table:
    """The shortened representatives in one part of the hash range that several texts have, by text."""
    keys, anchors = _shared(rows)
    order = np.argsort(keys, kind="stable")
    start = changes(keys[order])
    return pa.table({"key_text": pa.array(keys[order][start], pa.int64()), "anchors": _lists(anchors[order], start)})


def _recurring_by_share(shares: int) -> Callable[[pa.Table], pa.Table]:
    """The shortened representatives in one part of the hash range that several texts have, once for each share of the texts."""

    def recurring(rows: pa.Table) -> pa.Table:
        keys, anchors = _shared(rows)
        found = np.unique((keys % shares) << 32 | anchors.view(np.uint32))
        start = changes(found >> 32)
        return pa.table({"share": found[start] >> 32, "anchors": _lists(found.astype(np.uint32).view(np.int32), start)})

    return recurring


def _copies(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """key_id, key_text of every row whose whole text also stands in a row with a smaller id, and the first row of each text."""
    keys = documents.select(*row_key(), F.xxhash64(F.lit(1), "text").alias("same")).distinct()
    # A null id comes before all others.
    firsts = keys.groupBy("key_text", "same").agg(F.min(F.struct("key_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    return checkpointed(keys.join(firsts.where("n > 1"), ["key_text", "same"]).where(~F.col("key_id").eqNullSafe(F.col("first.key_id"))).select("key_id", "key_text")), firsts


def _pack(documents: DataFrame, represent: Represent, parts: int) -> DataFrame:
    """The representatives of all texts, packed by part of the hash range."""
    return documents.select(F.xxhash64("text").alias("key_text"), "text").mapInArrow(
        _packed(represent, parts), "part int, keys array<long>, anchors array<int>, known array<boolean>")


def repeated_anchors(documents: DataFrame, represent: Represent, parts: int) -> tuple[DataFrame, DataFrame]:
    """The copies among ``documents``, and the representatives that different texts share.

    ``represent`` gives for each text its distinct 64-bit representatives and
    whether each occurs again in the same text; ``parts`` says into how many parts
    the hash range is cut. Returns two tables: key_id, key_text of every row whose
    whole text also stands in a row with a smaller id; and id, sum (the key of a row)
    and ``anchors`` of the other rows that have any: the representatives, ``shortened``,
    that occur in another text or again in this one. The few that are then taken for
    each other only make more text take part.
    """
    copies, firsts = _copies(documents)
    shared = _pack(documents, represent, parts).groupBy("part").applyInArrow(_recurring, "key_text long, anchors array<int>")
    anchors = shared.groupBy("key_text").agg(F.flatten(F.collect_list("anchors")).alias("anchors"))
    # Of equal texts the first alone goes on.
    return copies, anchors.join(firsts, "key_text").select(F.col("first.key_id").alias("id"), F.col("key_text").alias("sum"), "anchors")


def dealt_anchors(documents: DataFrame, represent: Represent, parts: int) -> tuple[DataFrame, DataFrame]:
    """Like ``repeated_anchors``, for texts with many representatives.

    The second table is for ``texts_beside``: each partition has the representatives
    that recur in its texts, then the texts themselves, equal ones together and the
    smallest id first. ``parts``, a number that grows with the corpus, says into how
    many parts the hash range is cut. Representatives are ``shortened``; the few that
    are then taken for each other only make more text take part.
    """
    copies, _ = _copies(documents)
    anchors = _pack(documents, represent, parts).groupBy("part").applyInArrow(_recurring_by_share(SHARES), "share long, anchors array<int>")
    texts = documents.select(*row_key(), "text").withColumn("share", F.pmod("key_text", F.lit(SHARES)))
    dealt = texts.unionByName(anchors, allowMissingColumns=True).repartition("share")
    # Nulls come first, and with them the rows that hold representatives.
    return copies, dealt.sortWithinPartitions("key_text", "key_id").select("key_id", "key_text", "text", "anchors")


def texts_beside(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A partition of ``dealt_anchors`` as batches of different texts, each with the sorted representatives that recur."""
    recurring, last = np.zeros(0, np.int32), None
    told = [recurring]
    for batch in batches:
        told.append(pc.list_flatten(batch["anchors"]).to_numpy())
        texts = batch.slice(batch["key_text"].null_count)
        if len(texts):
            if any(map(len, told)):
                recurring, told = np.unique(np.concatenate(told)), []
            keys = texts["key_text"].to_numpy()
            new = np.append(last is None or keys[0] != last, keys[1:] != keys[:-1])
            last = keys[-1]
            yield texts.filter(pa.array(new)), recurring
