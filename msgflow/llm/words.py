"""Words, word hashes and word n-grams of Arrow text columns, computed with NumPy.

A word is a longest run of characters other than the ASCII white space
``[\\x20\\x09-\\x0D]``.  White space is single bytes in UTF-8, so words are cut and
hashed on the column's bytes, for a whole slice of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[SPACE] = 0
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_POWERS: dict[int, np.ndarray] = {}

#: Words hashed at once; bounds the memory that a very long text takes.
_HASH_WORDS = 1 << 18


class Words(NamedTuple):
    """Words of a slice of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _POWERS[int(base)] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, pa.Array]]:
    """(index of the first text, texts) for runs of texts of about ``max_bytes``; null becomes empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if texts.type != pa.string():
        texts = texts.cast(pa.string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array) -> Words:
    """The words of a slice of non-null texts."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    low = offsets[0]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[low:offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - low
    letter = ~SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = letter[:-1], letter[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(letter & ~before)
    end = np.flatnonzero(letter & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word; with ``lower``, A-Z count as a-z."""
    codes = _LOWER_CODES if lower else _CODES
    out = np.empty(len(words.start), np.uint64)
    for i in range(0, len(out), _HASH_WORDS):
        start = words.start[i:i + _HASH_WORDS]
        low, high = int(start[0]), int(words.end[min(i + _HASH_WORDS, len(out)) - 1])
        values = codes[words.data[low:high]] * _powers(_BASE, high - low)
        sums = np.add.reduceat(values, start - low)
        out[i:i + _HASH_WORDS] = sums * _powers(_INVERSE, high - low)[start - low]
    return mix(out)


def grams(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie within one text, and where each starts."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, n), out=sums[1:])
    last = np.repeat(first[1:], np.diff(first)) - size
    at = np.flatnonzero(np.arange(n) <= last)
    return mix((sums[at + size] - sums[at]) * _powers(_INVERSE, n)[at]), at
