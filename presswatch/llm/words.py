"""Words of whole texts as arrays: where each stands, and a 64-bit hash of it.

Texts are cut at separator bytes.  Every byte of a character outside ASCII
counts as part of a word, so cutting bytes and cutting characters agree.  A
word's hash is a polynomial over its bytes modulo 2**64, read off prefix sums
of the whole buffer, so hashing costs the same however long the words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:0x80] = True
for _first, _last in ("09", "AZ", "az"):
    NOT_ALPHANUMERIC[ord(_first) : ord(_last) + 1] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_rng = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        grown = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(max(n, CHUNK_BYTES + CHUNK_BYTES // 4), base, dtype=np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        _powers = (grown[0], grown[1])
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so every bit depends on all."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """A few whole texts in one byte buffer, each followed by a line feed."""

    data: np.ndarray
    bounds: np.ndarray  # first byte of each text, and the end of the last

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """The words of some texts, in order of appearance."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive rows ``[lo, hi)`` with their texts, about ``size`` bytes at a
    time and no more than CHUNK_ROWS; a longer text is a chunk of its own.  NULL reads as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    ends = np.cumsum(lengths)
    lo = 0
    while lo < len(column):
        before = ends[lo - 1] if lo else 0
        hi = min(lo + CHUNK_ROWS, max(lo + 1, int(np.searchsorted(ends, before + size, side="right"))))
        part = pc.fill_null(column.slice(lo, hi - lo).cast(pa.large_binary()), b"")
        part = pc.binary_join_element_wise(part, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
        data = np.frombuffer(part.buffers()[2], dtype=np.uint8) if part.buffers()[2] else np.zeros(0, np.uint8)
        bounds = np.concatenate([[0], ends[lo:hi] - before])
        yield lo, hi, Texts(data[: bounds[-1]], bounds)
        lo = hi


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of each ``data[start:end]``; ``lower`` folds A-Z first."""
    forward, backward = _power_tables(len(data) + 1)
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * forward[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * backward[start])


def words(texts: Texts, separators: np.ndarray, lower: bool = True) -> Words:
    """Words between separator bytes; ``lower`` folds A-Z before hashing."""
    inside = ~separators[texts.data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        change = np.concatenate([[0], change])
    start, end = change[0::2], change[1::2]  # every text ends in a separator
    return Words(start, end, span_hashes(texts.data, start, end, lower), np.searchsorted(start, texts.bounds))


def windows(words_: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``size`` consecutive words within one text: the index of its
    first word, and a hash of the run.  A text with fewer words, but not none,
    has one run of all of them."""
    counts = words_.counts()
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.repeat(words_.first[:-1] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
    length = np.repeat(np.minimum(counts, size), runs)
    out = np.full(len(first), 0x51ED270B, dtype=np.uint64)
    padded = np.concatenate([words_.hash, np.zeros(size, np.uint64)])
    for k in range(size):
        step = out * np.uint64(0xBF58476D1CE4E5B9) + padded[first + k]
        step ^= step >> np.uint64(29)
        out = np.where(k < length, step, out) if len(length) and length.min() <= k else step
    return first, mixed(out)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each text ``i``."""
    running = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return running[bounds[1:]] - running[bounds[:-1]]
