"""Scores texts with a word-pair language model that backs off to single words (Katz).

A word's probability after the word before it comes from how often the pair was
seen, less a Good-Turing discount. What the discounts leave over is spread over the
words that never followed, in proportion to their own probability: the backoff
weight of the earlier word is what makes all probabilities add up to one. Single
words are discounted likewise; what is left there is the probability of any word
that the model has not learnt.

Texts are gathered into chunks of a few million words, in which each word and pair
is counted before anything is shuffled. All else is held in two tables that are
partitioned by word and by pair:

1. the table of words numbers the words and counts them; each chunk gets back the
   numbers and counts of its own words only;
2. the table of pairs holds each pair's count, its second word's count, and which
   documents use it. A first word that would fill a part by itself is split over
   several by the second word, and its sums are added up for its backoff weight.

Each part of the second table is then evaluated by itself, and every document's
logarithms are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import pack, remove_stored, stored, table, text_of, unpack
from quarry.llm.words import changes, word_hashes

#: Words to a chunk of texts, and to a part of either table.
CHUNK, PART = 2_000_000, 3_000_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: The hash that stands for the end of a text, and the number that stands for its start.
END, START = np.uint64(0), 0


def discounts(seen: np.ndarray) -> np.ndarray:
    """What remains of each count from 0 to DISCOUNTED + 1, the last one standing for all higher counts too.

    ``seen[r]`` is how many entries were counted r times, up to DISCOUNTED + 1.
    Where these do not give a share between 0 and 1, as in small corpora,
    r / (r + 1) is taken.
    """
    share = np.ones(DISCOUNTED + 2)
    n = seen.astype(float)
    top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        found = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top != 1 else 0.0
        share[r] = found if 0 < found < 1 else r / (r + 1)
    return share


def count_histogram(counts: np.ndarray) -> np.ndarray:
    """How many counts are exactly 0, 1, up to DISCOUNTED + 1."""
    return np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)


class Words:
    """Probabilities of single words, by how often they were counted."""

    def __init__(self, total: int, distinct: int, seen: np.ndarray):
        self.total, self.distinct, self.share = total, distinct, discounts(seen)
        left = float((1 - self.share[1 : DISCOUNTED + 1]) @ (seen[1 : DISCOUNTED + 1] * np.arange(1, DISCOUNTED + 1)))
        # Without low counts, one more word is made up that stands for all new ones.
        self.whole = total if left else total + 1
        self.new = (left or 1.0) / self.whole

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.share[np.minimum(counts, DISCOUNTED + 1)] * counts / self.whole, self.new)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probabilities with one added to each count instead."""
        return np.log10((counts + 1) / (self.total + self.distinct + 1))


# ---------------------------------------------------------------- chunks of texts


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers (doc_id, text, learn) rows: their words by place in the chunk's sorted list of distinct hashes."""
    serial, part = 0, TaskContext.get().partitionId()
    held: list[tuple] = []

    def chunk() -> pa.RecordBatch:
        nonlocal serial, held
        hashes, lengths, ids, learn = (np.concatenate(x) if k != 2 else pa.chunked_array(x).combine_chunks() for k, x in enumerate(zip(*held)))
        held, serial = [], serial + 1
        known, places = np.unique(hashes, return_inverse=True)
        counts = np.bincount(places[np.repeat(learn, lengths)], minlength=len(known))
        # The most frequent words get the smallest numbers, which take least room.
        order = np.argsort(-np.bincount(places), kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return pa.RecordBatch.from_pydict(
            {"chunk": [part << 32 | serial], "n_words": [len(known)], "n_tokens": [len(hashes)], "n_learnt": [int(learn.sum())], "ids": [ids.to_pylist()],
             "words": [pack(known, counts)], "tokens": [pack(rank[places], rank, lengths, learn)]}, _CHUNK_ARROW)

    for batch in batches:
        texts, start = batch["text"], 0
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        while start < len(texts):  # in pieces, so that long texts do not add up
            stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + CHUNK * 4)))
            hashes, offsets = word_hashes(texts.slice(start, stop - start), lower=True)
            np.maximum(hashes, END + np.uint64(1), out=hashes)
            held.append((np.insert(hashes, offsets[1:], END), np.diff(offsets) + 1, batch["doc_id"].slice(start, stop - start),
                         batch["learn"].slice(start, stop - start).to_numpy(zero_copy_only=False).astype(bool)))
            start = stop
            if sum(len(h[0]) for h in held) >= CHUNK:
                yield chunk()
    if held:
        yield chunk()


_CHUNK_ARROW = pa.schema([("chunk", pa.int64()), ("n_words", pa.int64()), ("n_tokens", pa.int64()), ("n_learnt", pa.int64()), ("ids", pa.list_(pa.int64())),
                          ("words", pa.binary()), ("tokens", pa.binary())])
_CHUNK = "chunk long, n_words long, n_tokens long, n_learnt long, ids array<long>, words binary, tokens binary"


# ---------------------------------------------------------------- the table of words


def _word_requests(parts: int):
    """Cuts each chunk's sorted hashes at the bounds of the table's parts."""
    bounds = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words in zip(batch["chunk"].to_pylist(), batch["words"].to_pylist()):
                known, counts = unpack(words)
                at = np.concatenate([[0], np.searchsorted(known, bounds), [len(known)]])
                filled = [p for p in range(parts) if at[p] < at[p + 1]]
                rows = [pack(known[at[p] : at[p + 1]], counts[at[p] : at[p + 1]]) for p in filled]
                yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array([chunk] * len(filled), pa.int64()), pa.array(rows, pa.binary())],
                                                 ["part", "chunk", "words"])

    return cut


def _count_words(parts: int):
    """Numbers and counts the words of one part; answers each chunk in the order of its request."""

    def count(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        asked = [unpack(x) for x in group["words"].to_pylist()]
        known, places = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
        totals = np.bincount(places, np.concatenate([a[1] for a in asked]), len(known)).astype(np.int64)
        number = np.empty(len(known), np.int64)
        number[np.argsort(-totals, kind="stable")] = np.arange(len(known)) * parts + part + 1
        ends = np.cumsum([len(a[0]) for a in asked])
        answers = [pack(number[places[e - len(a[0]) : e]], totals[places[e - len(a[0]) : e]]) for a, e in zip(asked, ends)]
        facts = [int(totals.sum()), int((totals > 0).sum()), *count_histogram(totals).tolist()]
        n = len(asked)
        return pa.table({"part": pa.array([part] * n, pa.int32()), "chunk": group["chunk"], "words": pa.array(answers, pa.binary()),
                         "facts": pa.array([facts] + [None] * (n - 1), pa.list_(pa.int64()))})

    return count


# ---------------------------------------------------------------- the table of pairs


def _pair_requests(parts: int, starts: int, words: Words):
    """Sorts a chunk's pairs by part, first and second word, with the documents that hold them."""

    def pairs(_, chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = chunks["chunk"][0].as_py()
        places, rank, lengths, learn = unpack(chunks["tokens"][0].as_py())
        order = np.argsort(answers["part"].to_numpy())
        found = [unpack(answers["words"][int(k)].as_py()) for k in order]
        number, counts = (np.empty(len(rank), np.int64) for _ in range(2))
        number[rank], counts[rank] = (np.concatenate([f[k] for f in found]) for k in range(2))
        docs = np.repeat(np.arange(len(lengths)), lengths)
        # Pairs by place: the start of a text is the place after the last word's.
        first = np.concatenate([[0], places[:-1]]).astype(np.int64)
        first[np.cumsum(lengths) - lengths] = len(number)
        key = first * len(number) + places
        order = np.argsort(key, kind="stable")
        key, docs = key[order], docs[order]
        at = changes(key)
        times = np.diff(np.append(at, len(key)))
        learnt = np.add.reduceat(learn[docs].astype(np.int64), at)
        first, second = np.divmod(key[at], len(number))
        seconds = counts[second]
        shares = np.minimum(parts, -(-np.append(counts, starts) * parts // max(1, words.total)))[first]
        first, second = np.append(number, START)[first], number[second]
        part = part_of(first, second, shares, parts)
        order = np.lexsort((second, first, part))
        # Each pair's documents move along with it.
        where = np.repeat(at[order] - np.cumsum(times[order]) + times[order], times[order]) + np.arange(len(docs))
        docs, ends = docs[where], np.cumsum(times[order])
        columns = [x[order] for x in (first, second, learnt, seconds, shares > 1, times)]
        cuts = np.append(changes(part[order]), len(order))
        rows = {"part": [], "chunk": [], "pairs": [], "ids": []}
        for a, b in zip(cuts, cuts[1:]):
            rows["part"].append(int(part[order[a]]))
            rows["chunk"].append(chunk)
            rows["pairs"].append(pack(*(x[a:b] for x in columns), docs[ends[a - 1] if a else 0 : ends[b - 1]]))
            rows["ids"].append(None if a else {"id": chunks["ids"][0].as_py(), "learn": learn.astype(bool).tolist()})
        return pa.table(rows, _PAIR_ARROW)

    return pairs


def part_of(first: np.ndarray, second: np.ndarray, shares: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds a pair: the first word's, or one of the ``shares`` that follow it, by the second word."""
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return ((mixed + (second % shares).astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


_IDS_ARROW = pa.struct([("id", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_()))])
_PAIR_ARROW = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("pairs", pa.binary()), ("ids", _IDS_ARROW)])
_IDS = "ids struct<id: array<long>, learn: array<boolean>>"
_PAIR = f"part int, chunk long, pairs binary, {_IDS}"


def _join_pairs(words: Words):
    """Counts the pairs of one part; keeps, for each chunk, which of them its documents hold."""

    def join(group: pa.Table) -> pa.Table:
        asked = [unpack(x) for x in group["pairs"].to_pylist()]
        first, second, learnt, seconds, split = (np.concatenate([a[k] for a in asked]) for k in range(5))
        order = np.lexsort((second, first))
        new = np.concatenate([[True], (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)])
        places = np.empty(len(order), np.int64)
        places[order] = np.cumsum(new) - 1
        at = order[new]
        counts = np.bincount(places, learnt, len(at)).astype(np.int64)
        uses, start = [], 0
        for a in asked:
            # Pairs are sorted in each chunk too, so the steps between them are small.
            uses.append(pack(np.diff(places[start : start + len(a[0])], prepend=0), a[5], a[6]))
            start += len(a[0])
        first, split = first[at], split[at].astype(bool)
        heads = changes(first)
        sums = context_sums(np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(first)))), counts, words.probability(seconds[at]))
        shared = split[heads]
        return pa.table(
            {"part": [group["part"][0].as_py()], "chunks": [group["chunk"].to_pylist()], "uses": [uses], "ids": [group["ids"].to_pylist()],
             "pairs": [pack(first, second[at], counts, seconds[at])], "seen": [count_histogram(counts).tolist()],
             "split": [[{"first": int(f), "sums": s.tolist()} for f, s in zip(first[heads][shared], sums[shared])]]}, _TABLE_ARROW)

    return join


_TABLE_ARROW = pa.schema([("part", pa.int32()), ("chunks", pa.list_(pa.int64())), ("uses", pa.list_(pa.binary())), ("ids", pa.list_(_IDS_ARROW)),
                          ("pairs", pa.binary()), ("seen", pa.list_(pa.int64())),
                          ("split", pa.list_(pa.struct([("first", pa.int64()), ("sums", pa.list_(pa.float64()))])))])
_TABLE = (f"part int, chunks array<long>, uses array<binary>, ids array<{_IDS.split(' ', 1)[1]}>, pairs binary, seen array<long>, "
          "split array<struct<first: long, sums: array<double>>>")


def context_sums(context: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """For each first word: all counts made of 1, 2, up to DISCOUNTED, all counts, and its seen successors' own probability."""
    n = int(context[-1]) + 1
    columns = [np.bincount(context, np.where(counts == r, r, 0), n) for r in range(1, DISCOUNTED + 1)]
    return np.stack([*columns, np.bincount(context, counts, n), np.bincount(context, np.where(counts > 0, lower, 0), n)], axis=1)


def log_probabilities(context: np.ndarray, counts: np.ndarray, lower: np.ndarray, sums: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Log10 probability of each pair's second word after its first.

    A seen pair has its own; any other has the second word's (``lower``), times the
    first word's backoff weight.
    """
    left, total, known = sums[:, :DISCOUNTED] @ (1 - share[1 : DISCOUNTED + 1]), sums[:, DISCOUNTED], sums[:, DISCOUNTED + 1]
    # Where no count is low enough for a discount, one more successor is made up that stands for all new ones.
    whole = np.where(left > 0, total, total + 1)
    weight = np.where(total > 0, np.where(left > 0, left, 1.0) / whole / (1 - np.where(total > 0, known, 0)), 1.0)
    own = share[np.minimum(counts, DISCOUNTED + 1)] * counts / whole[context]
    return np.log10(np.where(counts > 0, own, weight[context] * lower))


def _evaluate(words: Words, share: np.ndarray, split: dict[int, np.ndarray]):
    """Adds up the logarithms of each document's pairs in one part of the table."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, _, counts, seconds = unpack(batch["pairs"][row].as_py())
                heads = changes(first)
                context = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(first))))
                lower = words.probability(seconds)
                sums = context_sums(context, counts, lower)
                for k in np.flatnonzero(np.isin(first[heads], [*split])):
                    sums[k] = split[int(first[heads[k]])]
                values = np.stack([log_probabilities(context, counts, lower, sums, share), words.base(seconds), seconds > 0, np.ones(len(first))])
                out = {"chunk": batch["chunks"][row].as_py(), "sums": [], "ids": batch["ids"][row].as_py()}
                for uses in batch["uses"][row].as_py():
                    steps, times, docs = unpack(uses)
                    pairs = np.repeat(np.cumsum(steps), times)
                    named = np.flatnonzero(np.bincount(docs))
                    out["sums"].append(pack(named, *(np.bincount(docs, v[pairs])[named] for v in values[:2]),
                                            *(np.bincount(docs, v[pairs])[named].astype(np.int64) for v in values[2:])))
                yield pa.RecordBatch.from_pydict(out, _SUM_ARROW)

    return evaluate


_SUM_ARROW = pa.schema([("chunk", pa.int64()), ("sums", pa.binary()), ("ids", _IDS_ARROW)])


def _documents(group: pa.Table) -> pa.Table:
    """One row for each document of a chunk, from the sums of all parts."""
    ids = next(x for x in group["ids"].to_pylist() if x)
    totals = np.zeros((4, len(ids["id"])))
    for part in group["sums"].to_pylist():
        docs, *values = unpack(part)
        totals[:, docs] += values
    score, base, known, tokens = totals
    return pa.table({"doc_id": pa.array(ids["id"], pa.int64()), "learnt": pa.array(ids["learn"]), "n_tokens": tokens.astype(np.int64),
                     "n_known": known.astype(np.int64), "base_score": base, "score": score})


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those for which ``learn`` is true.

    ``documents`` has columns doc_id (long) and text; others are ignored. Words are
    what white space divides, A-Z taken as a-z; the end of a text counts as one
    more. Returns a row for each row: doc_id, learnt, n_tokens, n_known (those that
    the model has learnt), base_score (single words, with one added to each count),
    score, and train_tokens, the number of words learnt from.

    A null text is an empty one: its end alone is scored. Null and repeated ids and
    repeated rows each keep their row. A null ``learn`` is false. Without texts to
    learn from, all words are new and score 0. An empty table gives none. Texts of
    any length are scored whole; one text must fit a task's memory.
    """
    spark = documents.sparkSession
    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    chunks, chunk_path = stored(read.mapInArrow(_chunks, _CHUNK), "texts")
    size = chunks.agg(F.sum("n_words").alias("words"), F.sum("n_tokens").alias("tokens"), F.sum("n_learnt").alias("learnt")).first()

    parts = -(-(size.words or 1) // PART)
    asked = chunks.select("chunk", "words").mapInArrow(_word_requests(parts), "part int, chunk long, words binary")
    answers, answer_path = stored(asked.groupBy("part").applyInArrow(_count_words(parts), "part int, chunk long, words binary, facts array<long>"), "words")
    facts = answers.where("facts is not null").agg(*(F.sum(F.col("facts")[k]).cast("long") for k in range(DISCOUNTED + 4))).first()
    total, distinct, *seen = (x or 0 for x in facts)
    words = Words(total, distinct, np.array(seen))

    parts = -(-(size.tokens or 1) // PART)
    used = chunks.select("chunk", "ids", "tokens").groupBy("chunk").cogroup(answers.select("chunk", "part", "words").groupBy("chunk"))
    pairs = used.applyInArrow(_pair_requests(parts, size.learnt or 0, words), _PAIR).groupBy("part").applyInArrow(_join_pairs(words), _TABLE)
    pairs, _ = stored(pairs, "pairs")
    for path in (chunk_path, answer_path):
        remove_stored(spark, path)

    seen = pairs.agg(*(F.sum(F.col("seen")[k]).cast("long") for k in range(DISCOUNTED + 2))).first()
    share = discounts(np.array([x or 0 for x in seen]))
    # Only words that make up more than a whole part are split, so there are fewer of them than parts.
    split: dict[int, np.ndarray] = {}
    for row in pairs.select(F.explode("split").alias("s")).select("s.*").collect():
        split[row["first"]] = split.get(row["first"], 0) + np.array(row["sums"])
    sums = pairs.select("chunks", "uses", "ids", "pairs").mapInArrow(_evaluate(words, share, split), f"chunk long, sums binary, {_IDS}")
    scored = sums.groupBy("chunk").applyInArrow(
        _documents, "doc_id long, learnt boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def scores_report(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents, a seventh of them held out by the checksum of their id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(table(spark, base, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
