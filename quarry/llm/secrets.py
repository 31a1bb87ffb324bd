"""Finds credentials in texts, also where they are encoded.

A text is scanned as it stands. Then a worklist unwraps whatever looks encoded:
percent and Unicode escapes are replaced in place, base64 runs and compressed
data become texts of their own. Every text that this gives is scanned and
unwrapped in turn, until nothing new comes. A text met before is not taken up
again, so data that unpacks to itself ends too. Each find is mapped back to the
characters of the original text that it came from.
"""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import io
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import table

#: Kind, pattern, the group whose length counts, its least length. Their order sorts finds that start together.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]{12,}"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
_NAMES = ("pass", "secret", "token", "api")
#: Escapes of one code unit each: pattern of a run, prefix, encoding of the units, what keeps invalid ones as a character each, bytes to a unit.
ESCAPES = (
    (re.compile(r"(?:%[0-9A-Fa-f]{2})+"), "%", "utf-8", "surrogateescape", 1),
    (re.compile(r"(?:\\x[0-9A-Fa-f]{2})+"), "\\x", "utf-8", "surrogateescape", 1),
    (re.compile(r"(?:\\u[0-9A-Fa-f]{4})+"), "\\u", "utf-16-be", "surrogatepass", 2),
)
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
#: Lines of base64, by alphabet; the last one may be short.
_WRAPPED = tuple(re.compile(rf"(?<![{x}])[{x}]{{16,}}+(?:[ \t]*+\r?\n[ \t]*+[{x}]{{16,}}+)*[ \t]*+\r?\n[ \t]*+[{x}]++") for x in ("A-Za-z0-9+/", "A-Za-z0-9_-"))
#: What any find or encoded run in decoded data has at least: the shortest find is "token:" and 8 characters.
_TELLING = re.compile(rb"[ -~]{14}")
#: Bytes of unpacked data scanned at a time, and how many of them are scanned again with the next.
PIECE, OVERLAP = 1 << 26, 1 << 24
_FAULTS = (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError, zstandard.ZstdError)


class _Zlib:
    """Reads zlib streams in a row, as the readers of the other formats do."""

    def __init__(self, source: io.BufferedIOBase):
        self.source, self.stream, self.rest = source, zlib.decompressobj(), b""

    def read1(self, size: int) -> bytes:
        while True:
            if self.stream.eof:
                self.rest, self.stream = self.stream.unused_data, zlib.decompressobj()
            self.rest = self.rest or self.source.read(1 << 16)
            ended = not self.rest
            got = self.stream.decompress(self.rest, size)
            self.rest = self.stream.unconsumed_tail
            if got or ended:
                return got


class _Unpacked(io.RawIOBase):
    """What a reader of compressed data gives, up to the first fault."""

    def __init__(self, reader):
        self.reader = reader

    def readable(self) -> bool:
        return True

    def readinto(self, into) -> int:
        try:
            got = self.reader.read1(len(into))
        except _FAULTS:
            return 0
        into[: len(got)] = got
        return len(got)


#: How compressed data starts, and what reads all its streams.
PACKED = (
    (b"\x1f\x8b", lambda source: gzip.GzipFile(fileobj=source)),
    (b"\x78\x01", _Zlib), (b"\x78\x5e", _Zlib), (b"\x78\x9c", _Zlib), (b"\x78\xda", _Zlib),
    (b"BZh", bz2.BZ2File), (b"\xfd7zXZ\x00", lzma.LZMAFile), (b"\x28\xb5\x2f\xfd", lambda source: zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True)),
)


class Layer(NamedTuple):
    """A text and, for each of its characters, the original characters it came from; None: it is the original."""

    text: str
    first: np.ndarray | None = None
    end: np.ndarray | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.first is None else (int(self.first[start]), int(self.end[end - 1]))


def _scan(text: str) -> Iterator[tuple[int, int, int]]:
    lower = text.lower()
    for kind, (_, pattern, group, least) in enumerate(KINDS):
        if kind or any(name in lower for name in _NAMES):
            for m in pattern.finditer(text):
                if m.end(group) - m.start(group) >= least:
                    yield kind, m.start(), m.end()


def _unescaped(layer: Layer, run: re.Pattern, prefix: str, encoding: str, errors: str, unit: int) -> Layer | None:
    """The layer with all runs of one kind of escape replaced, or None if it has none."""
    parts, first, end, at = [], [], [], 0
    width = len(prefix) + 2 * unit
    for m in run.finditer(layer.text):
        text = bytes.fromhex(m[0].replace(prefix, "")).decode(encoding, errors)
        ends = m.start() + width * np.cumsum([len(c.encode(encoding, errors)) // unit for c in text])
        parts += [layer.text[at : m.start()], text]
        first += [np.arange(at, m.start()), np.concatenate([[m.start()], ends[:-1]])]
        end += [np.arange(at, m.start()) + 1, ends]
        at = m.end()
    if not parts:
        return None
    rest = np.arange(at, len(layer.text))
    starts, ends = np.concatenate([*first, rest]), np.concatenate([*end, rest + 1])
    if layer.first is not None:
        starts, ends = layer.first[starts], layer.end[ends - 1]
    return Layer("".join([*parts, layer.text[at:]]), starts, ends)


def _text(data: bytes) -> str | None:
    """The data as text, each invalid byte as one character, or None if it is too short for any find."""
    return data.decode("utf-8", "surrogateescape") if _TELLING.search(data) else None


def _reader(head: bytes):
    """What reads data that starts like this, or None if it isn't compressed."""
    for magic, opened in PACKED:
        if head.startswith(magic):
            try:
                # Text may start like zlib data, and even give some bytes.
                if opened is _Zlib and not zlib.decompressobj().decompress(head, PIECE):
                    continue
                opened(io.BytesIO(head)).read1(1)
            except EOFError:  # the head alone is too short to tell
                pass
            except _FAULTS:
                continue
            return opened
    return None


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What compressed data holds, also if it was compressed repeatedly, in pieces that overlap; none if it isn't compressed."""
    source, heads = io.BufferedReader(io.BytesIO(data)), set()
    # Data that unpacks to itself starts as it did before.
    while (head := source.peek()) not in heads and (opened := _reader(head)):
        heads.add(head)
        source = io.BufferedReader(_Unpacked(opened(source)))
    before = b""
    while heads and (new := source.read(PIECE)):
        yield before + new
        before = (before + new)[-OVERLAP:]


def _runs(text: str) -> Iterator[tuple[np.ndarray, int]]:
    """The places of the characters of each base64 run, and how many of them a last line holds if it is wrapped."""
    for run in _BASE64.finditer(text):
        alphabets = [r"[A-Za-z0-9+/]{16,}"] + [r"[A-Za-z0-9_-]{16,}"] * bool(re.search("[_-]", run[0]))
        for m in (m for alphabet in alphabets for m in re.finditer(alphabet, run[0])):
            yield np.arange(run.start() + m.start(), run.start() + m.end()), 0
    for wrapped in _WRAPPED:
        for run in wrapped.finditer(text):
            lines = [np.arange(run.start() + m.start(), run.start() + m.end()) for m in re.finditer(r"[^\s]+", run[0])]
            places, phases = np.concatenate(lines), set()
            # What stands before the data may end like a line of it. So each of the four ways to
            # divide the characters is tried, and each line that starts like compressed data.
            for line, at in zip(lines, np.cumsum([0, *map(len, lines[:-1])]).tolist()):
                head = _bytes(text[line[0] : line[0] + 8]) if len(line) >= 8 else b""
                if at % 4 not in phases or any(head.startswith(magic[:6]) for magic, _ in PACKED):
                    phases.add(at % 4)
                    yield places[at:], len(lines[-1]) if line is not lines[-1] else 0


def _bytes(body: str) -> bytes:
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body.translate({45: 43, 95: 47}) + "=" * (-len(body) % 4))


def _decoded(layer: Layer) -> Iterator[Layer]:
    """What the base64 runs of a layer hold, unpacked where it is compressed."""
    for places, last in _runs(layer.text):
        data = _bytes("".join(layer.text[places[0] : places[-1] + 1].split()))
        packed = False
        for piece in _unpacked(data):
            packed = True
            if text := _text(piece):
                first, end = layer.span(int(places[0]), int(places[len(places) - (len(places) % 4 == 1) - 1]) + 1)
                yield Layer(text, np.broadcast_to(first, len(text)), np.broadcast_to(end, len(text)))
        if packed:
            continue
        if last:
            # A last line that gives no text is what follows the data, such as a word.
            before = (len(places) - last) * 6 // 8
            try:
                data[before:].lstrip(bytes(range(128, 192))).decode()
            except UnicodeDecodeError:
                data = data[:before]
        text = _text(data)
        if text is None:
            continue
        ends = np.cumsum([len(c.encode("utf-8", "surrogateescape")) for c in text])
        starts = np.concatenate([[0], ends[:-1]])
        firsts, lasts = places[starts * 8 // 6], places[(ends * 8 - 1) // 6]
        yield Layer(text, firsts if layer.first is None else layer.first[firsts], lasts + 1 if layer.end is None else layer.end[lasts])


def _inner(layer: Layer) -> Iterator[Layer]:
    """What a layer holds in encoded form."""
    for escape in ESCAPES:
        if escape[1] in layer.text and (new := _unescaped(layer, *escape)):
            yield new
    yield from _decoded(layer)


def find_secrets(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it was encoded, by start and then kind; positions in code points."""
    found: dict[tuple[int, int, int], bool] = {}
    # One layer of each depth is held at a time.
    work, seen = [iter([Layer(text)])], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        digest = hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest() + str(layer.span(0, len(layer.text))[0]).encode()
        if digest in seen:
            continue
        seen.add(digest)
        for kind, start, end in _scan(layer.text):
            first, last = layer.span(start, end)
            found.setdefault((first, kind, last), layer.first is not None)
        work.append(_inner(layer))
    return [(KINDS[kind][0], start, end, encoded) for (start, kind, end), encoded in sorted(found.items())]


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                   T.StructField("end", T.LongType()), T.StructField("encoded", T.BooleanType())]))


@F.pandas_udf(_SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """Per text its secrets (see ``find_secrets``); a null text has none."""
    return texts.map(lambda text: [dict(zip(("kind", "start", "end", "encoded"), x)) for x in find_secrets(text)] if text else [])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` in a struct ``document`` and ``secrets``, the spans of each text.

    Every row gives one row. Null and empty texts have no secrets.
    """
    return documents.select(F.struct("*").alias("document"), secret_spans("text").alias("secrets"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: plain finds by kind, a digest of them, and all finds, the encoded ones too."""
    found = scan_secrets(table(spark, base, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: ~s.encoded)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in KINDS]
    return found.select(F.col("document.doc_id").alias("doc_id"), *counts, F.sha2(_written(plain), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
