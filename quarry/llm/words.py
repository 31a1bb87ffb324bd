"""Turns batches of texts into arrays of word hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text starts in them.

    Words are what space, tab, line feed, vertical tab, form feed and return
    divide. ``lower`` takes A-Z as a-z. A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = words.flatten().dictionary_encode()
    known = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in known), np.uint64, len(known))
    which, offsets = coded.indices.to_numpy(), words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
    if "" in known:  # stands before leading and after trailing white space
        real = which != known.index("")
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        which = which[real]
    return hashes[which], offsets


def windows(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash for each run of ``size`` hashes, by the position of its first."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * factor + hashes[k : k + n]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(29))


def least_within(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values, by the position of the first.

    Two equal stretches of text have equal values here. Where two stretches
    overlap in most of their length, they mostly share it, so that a text has
    few distinct ones.
    """
    done = 1
    while done < size:
        step = min(done, size - done)
        hashes = np.minimum(hashes[: len(hashes) - step], hashes[step:]) if len(hashes) > step else hashes[:0]
        done += step
    return hashes


def changes(values: np.ndarray) -> np.ndarray:
    """Where a new value starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
