"""Removes byte strings of 50 bytes or more that also stand in an earlier document.

Only places that may hold a repeated string take part: sampled hashes of short
runs tell which (see ``repeats``). A stretch that an earlier document has in full
is dropped at once, first among documents read together, then in each part of the
hash range. Of the stretches left, strings whose hash recurs are put in suffix
order column by column: each round puts the next symbols before all strings at
once, sorts them stably by these, and updates which neighbours still share their
whole prefix. After the last round, neighbours that share 50 bytes are the
repeats, the earliest document first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import pack, row_key, table, unpack
from quarry.llm.repeats import dealt_anchors, shortened, texts_beside
from quarry.llm.words import changes, least_within, windows

#: Bytes to a repeated string, and to the runs that represent it.
LENGTH, RUN = 50, 20
#: Strings put in order at a time, unless more are equal.
SORTED = 400_000
#: Bytes of text cut into stretches at a time, and to a part of the hash range.
READ, PART = 8_000_000, 4_000_000
#: Bytes of text whose samples are compared at a time.
SAMPLED = 32_000_000


def _represented(text: bytes) -> np.ndarray:
    """For each string of 50 bytes, by its start, the run that represents it."""
    return least_within(windows(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), RUN), LENGTH - RUN + 1)


def _runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for text in texts.cast(pa.binary()).to_pylist():
        least = np.unique(_represented(text or b""))
        yield least, np.zeros(len(least), bool)


def document_order(ids: pa.Array, sums: pa.Array) -> np.ndarray:
    """The place of each row key in document order, null ids first; equal keys share one."""
    keys = pa.RecordBatch.from_arrays([ids, sums], ["id", "sum"])
    order = pc.sort_indices(keys, [("id", "ascending"), ("sum", "ascending")], null_placement="at_start").to_numpy()
    codes, sums = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()[order], sums.to_numpy()[order]
    places = np.empty(len(order), np.int64)
    places[order] = np.cumsum(np.concatenate([[False], (codes[1:] != codes[:-1]) | (sums[1:] != sums[:-1])])[: len(order)])
    return places


def _cut_out(parts: int, ranges: int):
    """What ``dealt_anchors`` gives to the stretches whose strings a shared run represents, packed by part of the hash range.

    Where an earlier document of the same batch has a stretch in full, only its place goes on.
    ``ranges`` is the number of parts that the anchors were shortened by.
    """

    def packed(batch: pa.RecordBatch, recurring: np.ndarray) -> pa.RecordBatch:
        places = document_order(batch["key_id"], batch["key_text"])
        order = np.argsort(places, kind="stable")
        batch, places = batch.take(pa.array(order)), places[order].tolist()
        rows, runs, starts, ends, pieces, seen = [], [], [], [], [], {}
        for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            least = _represented(text or b"")
            first = changes(least)
            last = np.append(first, len(least))[1:] + LENGTH - 1
            short = shortened(least[first], ranges)
            shared = np.searchsorted(recurring, short, "right") > np.searchsorted(recurring, short)
            covered = False
            for run, start, end in zip(least[first][shared].tolist(), first[shared].tolist(), last[shared].tolist()):
                piece = text[start:end]
                if seen.setdefault(piece, places[row]) == places[row]:
                    covered = False
                elif covered and start <= ends[-1]:  # goes on where the last one ended
                    ends[-1] = end
                    continue
                else:
                    piece, covered = b"", True
                rows.append(row)
                runs.append(run)
                starts.append(start)
                ends.append(end)
                pieces.append(piece)
        part = (np.array(runs, np.uint64) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.append(changes(part[order]), len(order))
        row, start, end = (np.array(x, np.int64)[order] for x in (rows, starts, ends))
        held = pa.array(row)
        texts = [b"".join(pieces[k] for k in order[a:b]) for a, b in zip(cuts, cuts[1:])]
        known = np.array([not p for p in pieces], bool)[order]
        offsets = pa.array(cuts if len(order) else [0], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(part[order][cuts[:-1]], pa.int64()), *(pa.ListArray.from_arrays(offsets, batch[c].take(held)) for c in ("key_id", "key_text")),
             pa.array([pack(start[a:b], (end - start)[a:b], known[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
             pa.array([zstandard.compress(t, 3) for t in texts], pa.binary())],
            ["part", "key_id", "key_text", "places", "pieces"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, recurring in texts_beside(batches):
            sizes, start = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()), 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + READ)))
                yield packed(batch.slice(start, stop - start), recurring)
                start = stop

    return cut


def sort_by_columns(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of equally long strings, and which equal the one before them in it.

    ``strings`` is an array [string, symbol]. Works from the last symbol to the
    first; equal strings stay in the order given.
    """
    order, same = np.arange(len(strings)), np.arange(len(strings)) > 0
    for symbols in strings.T[::-1]:
        column = symbols[order]
        moved = np.argsort(column, kind="stable")
        # Two strings share what they have so far if no neighbours between them differ.
        group, column = np.cumsum(~same)[moved], column[moved]
        order = order[moved]
        same = np.concatenate([[False], (column[1:] == column[:-1]) & (group[1:] == group[:-1])])[: len(order)]
    return order, same


def string_hashes(flat: np.ndarray) -> np.ndarray:
    """A hash of the 50 bytes from each place on; equal strings have equal ones."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.full(len(flat), factor))
    inverse = np.cumprod(np.full(len(flat), np.uint64(pow(int(factor), -1, 1 << 64))))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * inverse)])
    return (total[LENGTH:] - total[:-LENGTH]) * powers[: max(0, len(flat) - LENGTH + 1)]


def repeated_strings(pieces: list[bytes], document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of the pieces also stand in one of an earlier document: the piece, and where in it.

    ``pieces`` are in the order of their numbers in ``document``.
    """
    sizes = np.array([len(p) for p in pieces], np.int64)
    flat = np.frombuffer(b"".join(pieces), np.uint8)
    if not len(flat):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    first = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
    hashes = string_hashes(flat)[first]
    order = np.argsort(hashes, kind="stable")
    alike = hashes[order][1:] == hashes[order][:-1]
    order = order[np.concatenate([[False], alike]) | np.concatenate([alike, [False]])]
    first, hashes = first[order], hashes[order]
    # Two bytes make one symbol.
    pairs = flat[:-1].astype(np.uint16) << 8 | flat[1:]
    new, found, start = changes(hashes), [np.zeros(0, np.int64)], 0
    while start < len(first):
        after = int(np.searchsorted(new, start + SORTED))
        stop = int(new[after]) if after < len(new) else len(first)
        strings = first[start:stop]
        moved, same = sort_by_columns(pairs[strings[:, None] + np.arange(0, LENGTH, 2)])
        owner = document[np.searchsorted(begins, strings[moved], "right") - 1]
        earliest = owner[np.maximum.accumulate(np.where(same, 0, np.arange(len(moved))))]
        found.append(strings[moved[owner != earliest]])
        start = stop
    places = np.sort(np.concatenate(found))
    piece = np.searchsorted(begins, places, "right") - 1
    return piece, places - begins[piece]


def _repeats(group: pa.Table) -> pa.Table:
    """The ranges of bytes that repeat an earlier document, in one part of the hash range."""
    ids, sums = (pa.concat_arrays([c.flatten() for c in group[n].chunks]) for n in ("key_id", "key_text"))
    start, size, known = (np.concatenate(x) for x in zip(*(unpack(p) for p in group["places"].to_pylist())))
    known = known.astype(bool)
    text = b"".join(zstandard.decompress(p) for p in group["pieces"].to_pylist())
    ends = np.cumsum(np.where(known, 0, size))
    document = document_order(ids, sums)
    order = np.argsort(document, kind="stable")
    rows, pieces, repeated, seen = [], [], [], {}
    for k in order[~known[order]].tolist():
        piece = text[ends[k] - size[k] : ends[k]]
        before = seen.setdefault(piece, k)
        if document[before] != document[k]:
            repeated.append(k)
        else:
            rows.append(k)
            pieces.append(piece)
    whole = np.concatenate([np.flatnonzero(known), np.array(repeated, np.int64)])
    rows = np.array(rows, np.int64)
    piece, within = repeated_strings(pieces, document[rows])
    new = np.flatnonzero(np.concatenate([[True], (np.diff(within) != 1) | (np.diff(piece) != 0)]))[: len(piece)]
    last = np.append(new[1:], len(piece))[: len(new)] - 1
    owner = np.concatenate([whole, rows[piece[new]]])
    begin = np.concatenate([start[whole], start[rows[piece[new]]] + within[new]])
    end = np.concatenate([start[whole] + size[whole], start[rows[piece[new]]] + within[last] + LENGTH])
    taken = pa.array(owner)
    return pa.table({"key_id": ids.take(taken), "key_text": sums.take(taken), "start": begin, "end": end})


_CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])


@F.pandas_udf(_CUT)
def _cut(texts: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """The bytes of each text outside the spans."""
    rows = []
    for text, copy, found in zip(texts, copies, spans):
        if copy and len(text) >= LENGTH:
            rows.append((b"", len(text), 1))
            continue
        parts, at, removed, runs = [], 0, 0, 0
        for start, end in sorted((s["start"], s["end"]) for s in found) if found is not None else ():
            if start > at or not runs:
                parts.append(text[at:start])
                runs += 1
                at = start
            removed += max(0, end - at)
            at = max(at, end)
        rows.append((b"".join([*parts, text[at:]]), removed, runs))
    return pd.DataFrame(rows, columns=_CUT.names)


def drop_repeated_strings(documents: DataFrame) -> DataFrame:
    """``documents`` in a struct ``document``, with the bytes that no repeated string covers.

    A string of 50 bytes of UTF-8 is repeated when it also starts in a row with a
    smaller id (null first, then by a hash of the text). Also returns ``kept``
    (binary: a cut may divide a character), ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of unbroken runs removed. A null text is empty. Rows
    that repeat in id and text count as one and have the same result. An empty table
    gives an empty result. Texts of any length are taken whole; one text must fit a
    task's memory.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, ranges = (-(-size // each) or 1 for each in (PART, SAMPLED))
    copies, held = dealt_anchors(documents, _runs, ranges)
    match = F.col("key_id").eqNullSafe(F.col("id")) & (F.col("key_text") == F.col("sum"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = held.mapInArrow(_cut_out(parts, ranges), f"part long, key_id array<{kind}>, key_text array<long>, places binary, pieces binary")
    spans = pieces.groupBy("part").applyInArrow(_repeats, f"key_id {kind}, key_text long, start long, end long")
    # Dealt out as they are, which takes less room than lists of them.
    found = spans.repartition("key_id", "key_text").groupBy("key_id", "key_text").agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumn("copy", F.lit(False)).unionByName(
        copies.withColumn("copy", F.lit(True)), allowMissingColumns=True).select(F.col("key_id").alias("id"), F.col("key_text").alias("sum"), "spans", "copy")
    text = F.coalesce(F.col("document.text"), F.lit("")).cast("binary")
    joined = documents.select(F.struct("*").alias("document"), *row_key()).join(found, match, "left")
    return joined.select("document", F.octet_length(text).cast("long").alias("n_bytes"), _cut(text, F.coalesce("copy", F.lit(False)), "spans").alias("cut")).select(
        "document", "n_bytes", "cut.*")


def repeated_strings_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated, in how many runs, and a digest of what stays."""
    return drop_repeated_strings(table(spark, base, "documents")).select(
        F.col("document.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
