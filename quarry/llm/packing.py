"""Packs documents into token sequences that all hold the same mix of sources.

Each source is a queue of documents. A sequence is filled by deficit round-robin:
with every sequence a source earns its share of the tokens, spends what it has
earned when its turn comes, and carries the rest, or its debt, to the next.

To do this in parallel, all queues are cut at the same shares into blocks of
about a million tokens. Where each block starts in the packed stream follows from
the blocks' sizes, so blocks are packed on their own, and the sequence that one
block leaves open is filled by the next. Only the very last sequence can need padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import broadcast_if_small, table
from quarry.session import checkpointed

#: The id that ends a document.
END = 1
#: Tokens that a source must have earned before it takes a turn, unless its queue ends sooner.
TURN = 64
#: Documents that are encoded, and documents whose ids are put together, at a time.
ENCODED, SLICE = 10_000, 1000
# Byte-level vocabularies write each byte as one character: itself if printable, else one of those after 255.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _splits_plainly(path: str) -> bool:
    """Whether the tokenizer takes letters in lower case and marks on their own, so that plain words can skip its text handling."""
    ids = lambda text: _tokenizer(path).encode(text, add_special_tokens=False).ids
    direct = [i for word in ("hexlin", ",", "qué", ".") for i in _direct(word, path)]
    return ids("Hexlin, QUÉ.") == direct == ids("hexlin,") + ids("qué.")


def _direct(part: str, path: str) -> list[int]:
    """The ids of lower-case letters or of marks, past the tokenizer's text handling."""
    return [t.id for t in _tokenizer(path).model.tokenize(part if part.isascii() else part.encode().decode("latin-1").translate(_BYTES))]


def _plain(word: str) -> tuple[str, str] | None:
    """Letters in lower case and the comma or full stop after them; None for words of any other kind."""
    letters, mark = (word[:-1], word[-1]) if word[-1:] in (",", ".") else (word, "")
    lower = letters.lower()
    if not letters.isalpha() or not letters.isascii() and ("Σ" in letters or not lower.isalpha() or not is_normalized("NFC", letters) or not is_normalized("NFC", lower)):
        return None
    return lower, mark


def _encoded(words: list[str], path: str) -> list[list[int]]:
    """The ids of each word."""
    tokenizer, found, out = _tokenizer(path), {"": []}, []
    for word in words:
        parts = _plain(word) if _splits_plainly(path) else None
        for part in parts or ():
            if part not in found:
                found[part] = _direct(part, path)
        out.append(None if parts is None else found[parts[0]] + found[parts[1]])
    rest = [k for k, known in enumerate(out) if known is None]
    for at in range(0, len(rest), 5000):
        some = rest[at : at + 5000]
        for k, encoding in zip(some, tokenizer.encode_batch_fast([words[k] for k in some], add_special_tokens=False)):
            out[k] = encoding.ids
    return out


def token_ids(texts: pa.Array, path: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of ``SLICE`` texts at a time, ``END`` after each text, and where each text starts in them.

    The tokenizer must drop white space and never join what it divides; then a
    word has the same ids wherever it stands, and each distinct word is encoded once.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    encoded = _encoded(coded.dictionary.to_pylist(), path) + [[END]]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    pool = np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())
    starts = np.cumsum(sizes) - sizes
    which, offsets = coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
    for at in range(0, len(texts), SLICE):
        bounds = offsets[at : at + SLICE + 1].astype(np.int64)
        part = np.insert(which[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], len(encoded) - 1)
        lengths = sizes[part]
        ends = np.cumsum(lengths)
        ids = pool[np.repeat(starts[part] - (ends - lengths), lengths) + np.arange(ends[-1])]
        yield ids, np.concatenate([[0], ends[bounds[1:] - bounds[0] + np.arange(len(bounds) - 1)]])


def _queued(path: str):
    """Encodes batches of (doc_id, source, text) and numbers the tokens of each source within the task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, totals = TaskContext.get().partitionId(), {}
        narrow = np.uint16 if _tokenizer(path).get_vocab_size() <= 1 << 16 else np.uint32
        for batch in (whole.slice(at, ENCODED) for whole in batches for at in range(0, len(whole), ENCODED)):
            at = 0
            for ids, offsets in token_ids(batch["text"].cast(pa.string()), path):
                n = len(offsets) - 1
                rows, tokens, starts = batch.slice(at, n), np.diff(offsets), np.zeros(n, np.int64)
                for k, (source, size) in enumerate(zip(rows["source"].to_pylist(), tokens)):
                    starts[k] = totals.get(source, 0)
                    totals[source] = int(starts[k] + size)
                data = ids.astype(narrow)
                blobs = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((offsets * data.itemsize).astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["source"], pa.array(np.full(n, task)), pa.array(starts), pa.array(tokens), blobs],
                    ["doc_id", "source", "task", "start", "tokens", "ids"])
                at += n

    return encode


def _before(size: str, order: str, within: Column | None = None) -> Column:
    """The running total of ``size`` before each row."""
    window = (Window.partitionBy(within) if within is not None else Window).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size).over(window), F.lit(0))


def _packed(length: int):
    """Packs one block of queued pieces by deficit round-robin."""

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["queue", "position"], kind="stable")
        queues = [g.index.to_numpy() for _, g in block.groupby("queue", sort=True)]
        size, left = block["length"].to_dict(), [int(block.loc[q, "length"].sum()) for q in queues]
        share = np.array(left) / sum(left)
        earned = [float(block.loc[q[0], "carried"]) for q in queues]
        head, used = [0] * len(queues), [0] * len(queues)
        at, out, first = int(block["block_start"].iloc[0]), [], 0

        def take(s: int, n: int) -> None:
            """Moves the next ``n`` tokens of queue ``s`` into the open sequence."""
            nonlocal at
            left[s] -= n
            earned[s] -= n
            while n:
                row = queues[s][head[s]]
                piece = min(n, size[row] - used[s])
                out.append((row, used[s], piece, at))
                at, n, used[s] = at + piece, n - piece, used[s] + piece
                if used[s] == size[row]:
                    head[s], used[s] = head[s] + 1, 0

        while any(left):
            room = min(length - at % length, sum(left))
            for s in range(len(queues)):
                earned[s] += share[s] * room
            while room:
                before = room
                for s in [*range(first, len(queues)), *range(first)]:
                    turn = min(int(earned[s]), room, left[s])
                    if turn > 0 and turn >= min(TURN, left[s]):
                        take(s, turn)
                        room -= turn
                if room == before:  # nobody has earned a turn: the one that has earned most goes into debt
                    s = max((s for s in range(len(queues)) if left[s]), key=lambda s: earned[s])
                    turn = min(TURN, room, left[s])
                    take(s, turn)
                    room -= turn
            first = (first + 1) % len(queues)
        rows, offsets, lengths, places = (np.array(x, np.int64) for x in zip(*out))
        docs = block.loc[rows]
        width = 4 if len(docs["ids"].iloc[0]) == 4 * docs["length"].iloc[0] else 2
        ids = [np.frombuffer(b, f"<u{width}", n, width * o).astype("<u4").tobytes() for b, o, n in zip(docs["ids"], offsets, lengths)]
        return pd.DataFrame({
            "doc_id": docs["doc_id"].array, "source": docs["source"].array, "start": docs["doc_start"].to_numpy() + offsets, "length": lengths,
            "doc_tokens": docs["tokens"].to_numpy(), "sequence_id": places // length, "offset": places % length, "ids": ids,
        })

    return pack


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048, proportions: dict[str, float] | None = None, block: int = 1 << 20) -> DataFrame:
    """Every token of ``documents`` in sequences of ``length`` tokens, one row for each piece of a document.

    ``proportions`` gives the share of each source (one without an entry, null
    included, gets none until the others are used up); by default sources share
    as they do in ``documents``, and all run dry together. Returns doc_id,
    source, start and length (of the piece, in its document), doc_tokens,
    sequence_id, offset (in the sequence) and ids (little-endian unsigned 32-bit).
    A null or empty text is the end token alone. Rows that repeat are packed
    as often as they occur. An empty table gives an empty result.
    """
    columns = documents.schema
    schema = f"doc_id {columns['doc_id'].dataType.simpleString()}, source string, task long, start long, tokens long, ids binary"
    queued = checkpointed(documents.select("doc_id", "source", "text").mapInArrow(_queued(tokenizer), schema))
    tasks = queued.groupBy("source", "task").agg(F.sum("tokens").alias("size")).withColumn("before", _before("size", "task", F.col("source")))
    totals = tasks.groupBy("source").agg(F.sum("size").alias("total"))
    weight = F.col("total").cast("double")
    if proportions is not None:
        weight = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for item in proportions.items() for x in item]), F.coalesce("source", F.lit(""))).cast("double"), F.lit(0.0))
    shares = totals.withColumn("weight", weight)
    # What a source gives to each block; never under one turn, so that small sources aren't cut to crumbs.
    rate = F.greatest(F.lit(float(TURN)), F.col("weight") / F.sum("weight").over(Window.partitionBy(F.lit(1))) * block)
    queues = tasks.join(shares.withColumn("rate", rate).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    placed = queued.join(
        broadcast_if_small(queues.select(F.col("source").alias("of"), F.col("task").alias("by"), "before", "rate")), F.col("source").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by"))
    ).withColumn("first", F.col("before") + F.col("start")).withColumn("last", F.col("first") + F.col("tokens"))
    blocks = F.sequence(F.greatest(F.lit(0).cast("long"), F.floor(F.col("first") / F.col("rate")) - 1), F.floor(F.col("last") / F.col("rate")) + 1)
    low = F.greatest("first", F.floor(F.col("block") * F.col("rate")))
    high = F.least("last", F.floor((F.col("block") + 1) * F.col("rate")))
    pieces = placed.withColumn("block", F.explode(blocks)).withColumns({"position": low, "length": high - low}).where("length > 0")
    sizes = pieces.groupBy("block").agg(F.sum("length").alias("size"))
    spans = sizes.groupBy(F.expr("block div 1000").alias("span")).agg(F.sum("size").alias("of_span")).withColumn("span_start", _before("of_span", "span"))
    starts = sizes.withColumn("span", F.expr("block div 1000")).join(spans, "span").select(
        "block", (F.col("span_start") + _before("size", "block", F.col("span"))).alias("block_start"))
    width = F.octet_length("ids") / F.col("tokens")
    cut = pieces.join(broadcast_if_small(starts), "block").select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("queue"), "position", "length", "tokens", "block", "block_start",
        (F.col("position") - F.col("first")).alias("doc_start"), (F.col("block") * F.col("rate") % 1).alias("carried"),
        F.substring("ids", ((F.col("position") - F.col("first")) * width + 1).cast("int"), (F.col("length") * width).cast("int")).alias("ids"),
    )
    out = schema.split(",")[0] + ", source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return cut.groupBy("block").applyInPandas(_packed(length), out)


def packing_report(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Per piece of a document: where it stands in the packed sequences, with a checksum of its ids.

    ``tokenizers`` is the folder of the vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(table(spark, base, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
