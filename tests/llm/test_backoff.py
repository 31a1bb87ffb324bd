"""The backing-off language model against one that spells out every probability."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import backoff
from quarry.llm.common import pack, unpack


def _tokens(text):
    spaces = " \t\n\x0b\x0c\r"
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return "".join(" " if c in spaces else c for c in lowered).split(" ") if lowered.strip(spaces) else []


def _words(text):
    return [w for w in _tokens(text) if w] + [None]


def _remaining(counts):
    """Share kept of each count from 1 to 5, by Good and Turing, or r / (r + 1)."""
    n, kept = Counter(counts), {}
    for r in range(1, 6):
        try:
            top = 6 * n[6] / n[1]
            kept[r] = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top)
        except ZeroDivisionError:
            kept[r] = 0
        if not 0 < kept[r] < 1:
            kept[r] = r / (r + 1)
    return kept


def _share_out(counts, kept):
    """Probabilities of what was counted, and what is left for the rest."""
    total = sum(counts.values())
    if all(c > 5 for c in counts.values()):
        total += 1
    own = {w: kept.get(c, 1) * c / total for w, c in counts.items()}
    return own, 1 - sum(own.values())


def _brute_force(rows):
    """For each row: tokens, known ones, base score and score; also sums over all words after each word."""
    one, two = Counter(), defaultdict(Counter)
    for _, text, learn in rows:
        if learn:
            words = _words(text)
            one.update(words)
            for a, b in zip(["<start>", *words], words):
                two[a][b] += 1
    single, new = _share_out(one, _remaining(one.values()))
    kept = _remaining([c for after in two.values() for c in after.values()])
    after = {}
    for word, counts in two.items():
        own, left = _share_out(counts, kept)
        weight = left / (1 - sum(single[w] for w in counts))
        after[word] = lambda w, own=own, weight=weight: own.get(w) or weight * single.get(w, new)
        assert math.isclose(sum(after[word](w) for w in [*single, "a word never seen"]), 1)
    out = []
    for _, text, _ in rows:
        words = _words(text)
        base = sum(math.log10((one[w] + 1) / (sum(one.values()) + len(one) + 1)) for w in words)
        chances = [after[a](b) if a in after else single.get(b, new) for a, b in zip(["<start>", *words], words)]
        out.append((len(words), sum(w in one for w in words), base, sum(map(math.log10, chances))))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [a + b for a in ("ka", "Lo", "mé", "", " ") for b in ("ri", "su", "to", "ß")]
    draw = lambda n: " ".join(rng.choices(words, [1 / k for k in range(1, len(words) + 1)], k=n))
    out = [draw(rng.randint(1, 60)) for _ in range(60)] + ["hot " * 900, "hot\ttub \n hot", " ", "", None, draw(2000), "never seen"]
    return out + out[:9]


@pytest.mark.parametrize("part", [4_000_000, 300])
def test_scores_equal_brute_force(spark, texts, part, monkeypatch):
    """Small parts split the table, and the frequent first words in it."""
    monkeypatch.setattr(backoff, "PART", part)
    rows = [(i if i % 9 else None, t, i % 4 != 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("chunk", F.lit("x")).withColumn("ids", F.lit(1))
    got = backoff.score_texts(documents.repartition(3), F.col("learn")).collect()
    want = sorted((i or -1, learn, *values) for (i, _, learn), values in zip(rows, _brute_force(rows)))
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {sum(n for n, (_, _, learn) in zip([w[0] for w in _brute_force(rows)], rows) if learn)}
    for g, w in zip(sorted((r.doc_id or -1, r.learnt, r.n_tokens, r.n_known, r.base_score, r.score) for r in got), want):
        assert g[:4] == w[:4] and np.allclose(g[4:], w[4:], rtol=1e-9), (g, w)


def test_nothing_to_learn_from_and_no_texts(spark, texts):
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    scored = backoff.score_texts(documents, F.lit(None).cast("boolean")).collect()
    assert len(scored) == len(texts) and all(r.score == r.base_score == 0 and not r.n_known for r in scored)
    assert backoff.score_texts(documents.where("false"), F.lit(True)).collect() == []


def test_report_scores_held_out_texts_better_than_single_words(spark, sf001):
    totals = backoff.scores_report(spark, sf001).groupBy("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.count("*").alias("n"))
    assert all(r.score > r.base and r.n for r in totals.collect())


@pytest.mark.parametrize("values", [[], [0], [255, 256], [-1, 3], [1 << 40, 2], [0.5, -2.0]])
def test_packed_arrays_come_back(values):
    a, b = unpack(pack(np.array(values), np.array([1 << 63], np.uint64)))
    assert a.tolist() == values and b.tolist() == [1 << 63]
