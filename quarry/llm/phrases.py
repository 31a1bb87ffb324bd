"""Removes passages that have already occurred, in an earlier document or further up in the same one.

First the corpus tells which short runs of words recur. Documents that hold any
are dealt out to tasks, each of which compiles the recurring runs of its
documents into an Aho-Corasick automaton and streams the documents through it.
Around every run that the automaton locates, each window of 20 words is known by
a 96-bit digest, and a window is a repeat when its digest has an earlier place.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import row_key, table
from quarry.llm.repeats import repeated_anchors, shortened
from quarry.llm.words import changes, least_within, windows, word_hashes

#: Words to a window that counts as repeated, and to a run that the automaton looks for.
WINDOW, RUN = 20, 8
#: Documents to an automaton.
SHARD = 1000
#: Bytes of text whose runs are compared at a time.
COMPARED = 32_000_000


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the hashes of the runs that represent its windows, and which of them occur again in it."""
    words, offsets = word_hashes(texts)
    runs = windows(words, RUN)
    represented = least_within(runs, WINDOW - RUN + 1)
    for start, end in zip(offsets[:-1], offsets[1:]):
        least = np.unique(represented[start : max(start, end - WINDOW + 1)])
        own = np.sort(runs[start : max(start, end - RUN + 1)])
        twice = own[1:][own[1:] == own[:-1]]
        yield least, np.isin(least, twice) if len(twice) else np.zeros(len(least), bool)


def _located(parts: int):
    """(document, key_id, key_text, anchors) to the windows around recurring runs, a row for each.

    Of equal windows in a batch only the first has digests, to meet those of other
    batches. The later ones are known to be repeats; each document has them in one row.
    ``parts`` is the number that the anchors were shortened by.
    """

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), SHARD):
                # In document order, so that of equal windows in here only the first has to meet others.
                batch = whole.slice(at, SHARD)
                batch = batch.take(pc.sort_indices(batch.select(["key_id", "key_text"]), [("key_id", "ascending"), ("key_text", "ascending")], null_placement="at_start"))
                # Rows that repeat in id and text are one document, whose windows don't repeat themselves.
                ids, sums = batch["key_id"].dictionary_encode(null_encoding="encode").indices.to_numpy(), batch["key_text"].to_numpy()
                batch = batch.filter(pa.array(np.concatenate([[True], (ids[1:] != ids[:-1]) | (sums[1:] != sums[:-1])])))
                hashes, offsets = word_hashes(pc.struct_field(batch["document"], "text"))
                document = np.repeat(np.arange(len(batch)), np.diff(offsets))
                runs = windows(hashes, RUN)
                # The automaton reads one character for each word. Should words run out of characters
                # and share one, it locates too much, which the digests put right.
                number = np.unique(hashes, return_inverse=True)[1] % (sys.maxunicode + 1)
                spoken = number.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
                automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
                known, place = np.unique(runs, return_index=True)
                for k in place[np.isin(shortened(known, parts), batch["anchors"].flatten().to_numpy())].tolist():
                    automaton.add_word(spoken[k : k + RUN])
                automaton.make_automaton()
                last = np.fromiter((e for e, _ in automaton.iter(spoken)), np.int64) if len(automaton) else np.zeros(0, np.int64)
                located = np.full(len(runs), np.iinfo(np.uint64).max)
                located[last - RUN + 1] = runs[last - RUN + 1]
                # Of all windows inside a document, those whose representative is one of the located runs.
                size = WINDOW - RUN + 1
                starts = np.flatnonzero(least_within(located, size) == least_within(runs, size))
                starts = starts[document[starts] == document[starts + WINDOW - 1]]
                one, two = windows(hashes, WINDOW, 1)[starts].view(np.int64), windows(hashes, WINDOW, 2)[starts].astype(np.uint32).view(np.int32)
                later = pd.DataFrame({"one": one, "two": two}).duplicated().to_numpy()
                owner, within = document[starts], (starts - offsets[document[starts]]).astype(np.int32)
                first = changes(owner[later])
                others = pa.array(owner[later][first])
                of_each = pa.ListArray.from_arrays(pa.array(np.append(first, later.sum()), pa.int32()), pa.array(within[later]))
                new = pa.array(owner[~later])
                names = ["key_id", "key_text", "one", "two", "start", "later"]
                yield pa.RecordBatch.from_arrays(
                    [batch["key_id"].take(new), batch["key_text"].take(new), *map(pa.array, (one[~later], two[~later], within[~later])), pa.nulls(len(new), of_each.type)], names)
                # Dealt out by their text.
                sums = batch["key_text"].take(others)
                yield pa.RecordBatch.from_arrays([batch["key_id"].take(others), sums, sums, *(pa.nulls(len(others), pa.int32()) for _ in range(2)), of_each], names)

    return located


_CUT = T.StructType([T.StructField("kept", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])


@F.pandas_udf(_CUT)
def _cut(texts: pd.Series, copies: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    """The words of each text that no repeated window covers, joined by spaces."""
    rows = []
    for text, copy, starts in zip(texts, copies, repeats):
        words = (text or "").encode().split()
        gone = np.zeros(len(words) + 1, np.int64)
        if copy and len(words) >= WINDOW:
            gone[0] = 1
        elif starts is not None:
            np.add.at(gone, starts, 1)
            np.add.at(gone, np.asarray(starts) + WINDOW, -1)
        stay = np.cumsum(gone[:-1]) == 0
        rows.append((b" ".join(w for w, s in zip(words, stay) if s).decode(), len(words), len(words) - int(stay.sum())))
    return pd.DataFrame(rows, columns=_CUT.names)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` in a struct ``document``, with the text that no repeated window of 20 words covers.

    A window is repeated when the same words also start in a row with a smaller
    id (null first, then by text) or earlier in the same text. Also returns ``kept``
    (words joined by one space), ``n_words`` and ``n_removed``. A null text has
    no words. Of rows that repeat in id and text, all have the same result.
    """
    parts = -(-(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // COMPARED) or 1
    copies, anchors = repeated_anchors(documents, _runs, parts)
    # Both joins take whole rows, dealt out by the same key, so that Spark moves the texts once for the two.
    rows = documents.select(F.struct("*").alias("document"), *row_key())
    match = F.col("key_id").eqNullSafe(F.col("id")) & (F.col("key_text") == F.col("sum"))
    held = rows.join(anchors, match).select("document", "key_id", "key_text", "anchors")
    places = held.mapInArrow(_located(parts), f"key_id {documents.schema['doc_id'].dataType.simpleString()}, key_text long, one long, two int, start int, later array<int>")
    # A null id comes before all others.
    gone = places.withColumn("place", F.rank().over(Window.partitionBy("one", "two").orderBy("key_id", "key_text"))).where("later is not null or place > 1")
    found = gone.select("key_id", "key_text", F.coalesce("later", F.array("start")).alias("starts"), F.lit(False).alias("copy")).unionByName(
        copies.select("key_id", "key_text", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copy")))
    each = found.groupBy(F.col("key_id").alias("id"), F.col("key_text").alias("sum")).agg(F.flatten(F.collect_list("starts")).alias("starts"), F.max("copy").alias("copy"))
    return rows.join(each, match, "left").select("document", _cut("document.text", F.coalesce("copy", F.lit(False)), "starts").alias("cut")).select("document", "cut.*")


def repeated_passages_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those removed as repeated, and a digest of what stays."""
    return drop_repeated_passages(table(spark, base, "documents").select("doc_id", "text")).select(
        F.col("document.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
