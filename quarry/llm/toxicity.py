"""Scores how toxic texts are by how well two dictionaries compress them.

One zstandard dictionary is made from toxic texts, one from ordinary texts. Each
holds the words that its kind of text uses more often, and more of a word the
more often that is. A text is cut into windows, and each window is compressed
with both. Where the toxic dictionary does better by some bytes, the window
speaks like toxic texts do. How much of that makes a text toxic is calibrated on
labelled texts that made no dictionary.

A word goes into windows as a 16-byte digest, so that long and short words count
alike. A dictionary holds the first bytes of the digest, as many as the word
weighs: all that it holds of a word costs about three bytes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import table

_WORD = re.compile(r"\w+")
#: Words to a window.
WINDOW = 8
#: Bytes that one window may gain by chance.
CHANCE = 3
#: Standard errors by which a word's weight is lowered, since few texts tell little.
DOUBT = 1.5


@dataclass
class ToxicityModel:
    """Two dictionaries, the words that the toxic one holds, and rising steps from gained bytes to a score."""

    telling: frozenset[str]
    toxic: bytes
    ordinary: bytes
    gains: np.ndarray
    scores: np.ndarray

    def gained(self, texts: Iterable[str | None]) -> Iterator[float]:
        """Per text the bytes by which the toxic dictionary compresses its windows better."""
        with_toxic, with_ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        telling = self.telling
        for text in texts:
            words = _WORD.findall((text or "").lower())
            gain = 0
            # A window without any word of the toxic dictionary gains nothing.
            for at in sorted({k // WINDOW * WINDOW for k, w in enumerate(words) if w in telling}):
                window = b"".join(map(xxhash.xxh3_128_digest, words[at : at + WINDOW]))
                gain += max(0, len(with_ordinary.compress(window)) - len(with_toxic.compress(window)) - CHANCE)
            yield gain

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text a number from 0 to 1, higher for texts that are likelier toxic."""
        between = (self.gains[1:] + self.gains[:-1]) / 2
        return self.scores[np.searchsorted(between, np.fromiter(self.gained(texts), float))]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    if len(content) < 8:
        return zstandard.ZstdCompressor(level=9, write_content_size=False)
    made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    made.precompute_compress(level=9)
    return zstandard.ZstdCompressor(level=9, dict_data=made, write_content_size=False)


def _rising(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising steps nearest to the weighted points: merges neighbours while they fall."""
    steps: list[list[float]] = []
    for value in np.unique(x):
        at = x == value
        steps.append([value, (y * weight)[at].sum(), weight[at].sum()])
        while len(steps) > 1 and steps[-2][1] / steps[-2][2] >= steps[-1][1] / steps[-1][2]:
            _, total, n = steps.pop()
            steps[-1][1] += total
            steps[-1][2] += n
    # One text more on either side keeps scores off 0 and 1 where few texts speak.
    return np.array([s[0] for s in steps]), np.array([(s[1] + np.average(y, weights=weight)) / (s[2] + 1) for s in steps])


def _dictionaries(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """The dictionaries of labelled texts, without a curve."""
    seen = (Counter(), Counter())
    for text, label in zip(texts, labels):
        seen[int(label)].update(set(_WORD.findall((text or "").lower())))
    words = sorted(seen[0].keys() | seen[1].keys())
    ordinary, toxic = (np.array([n[w] for w in words]) + 0.5 for n in seen)
    # How many times as often toxic texts use the word, as a logarithm.
    ratio = np.log(toxic / (labels.sum() + 1)) - np.log(ordinary / (len(labels) - labels.sum() + 1))
    weight = np.abs(ratio) - DOUBT * np.sqrt(1 / toxic + 1 / ordinary)
    held = np.minimum(16, 4 + 4 * weight).astype(int)

    def content(chosen: np.ndarray) -> bytes:
        # The heaviest last: what is near costs least.
        return b"".join(xxhash.xxh3_128_digest(words[k])[: held[k]] for k in chosen[np.argsort(weight[chosen], kind="stable")])

    telling, usual = (np.flatnonzero((weight > 0) & (ratio * sign > 0)) for sign in (1, -1))
    return ToxicityModel(frozenset(words[k] for k in telling), content(telling), content(usual), np.zeros(1), np.zeros(1))


def fit(texts: list[str | None], toxic: list[int], folds: int = 4, counts: tuple[int, int] | None = None) -> ToxicityModel:
    """A model from labelled texts.

    ``counts`` has how many ordinary and toxic texts there are where these come
    from, if a sample holds the two in other shares: a score tells how likely a
    text from there is toxic.

    The curve comes from what each text gains under dictionaries made without
    its fold. With one kind of text only, every text scores that kind's label;
    without any text, 0.
    """
    labels = np.array(toxic, float)
    if len(labels) == 0 or labels.min() == labels.max():
        return ToxicityModel(frozenset(), b"", b"", np.zeros(1), np.full(1, labels.mean() if len(labels) else 0.0))
    gains, fold = np.zeros(len(labels)), np.zeros(len(labels), int)
    for label in (0, 1):  # each fold gets its part of both kinds
        fold[labels == label] = np.arange((labels == label).sum()) % folds
    for k in range(folds):
        made = _dictionaries([t for t, f in zip(texts, fold) if f != k], labels[fold != k])
        gains[fold == k] = np.fromiter(made.gained(t for t, f in zip(texts, fold) if f == k), float)
    model = _dictionaries(texts, labels)
    sampled = np.bincount(labels.astype(int))
    weight = (np.array(counts or sampled) / sampled)[labels.astype(int)]
    model.gains, model.scores = _rising(gains, labels, weight / weight.mean())
    return model


def learn(documents: DataFrame, labels: DataFrame, per_label: int = 3000, longest: int = 20_000) -> ToxicityModel:
    """A model from a bounded sample of labelled documents.

    ``labels`` has doc_id and toxic (1 or 0). At most ``per_label`` documents of
    each label, chosen by a hash of the id, of at most ``longest`` characters
    each, come to the driver, and count for all of their label. Ids or labels that are null are left out; of
    repeated ids, the highest label counts.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {int(r.toxic): r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")))
    rows = (
        documents.select("doc_id", "text").join(sample, F.col("doc_id") == F.col("id"))
        .where(F.length("text") <= longest).orderBy(F.xxhash64("doc_id", "text")).select("text", "toxic").collect()
    )
    return fit([r.text for r in rows], [r.toxic for r in rows], counts=(counts.get(0, 0), counts.get(1, 0)))


def toxicity(model: ToxicityModel, text: str = "text") -> Column:
    """The score of a text column; a null text scores like an empty one."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    return scored(text)


def held_out() -> Column:
    """One document in four, by its id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Per document: whether it was held out from learning, its score, and the label this predicts."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    model = learn(documents, table(spark, base, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``documents`` that score below ``threshold``, in their own columns."""
    model = learn(documents, labels)
    return documents.where(toxicity(model) < threshold)
