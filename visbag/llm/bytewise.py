"""Words and shingles of whole Arrow columns with NumPy, inside Spark tasks.

A column of texts is one run of UTF-8 bytes with offsets, so words are found
and hashed for many documents at once rather than one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1000

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[int(base)] = known
    return known[:n]


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    h = h + np.uint64((salt * 0x632BE59BD9B4E019 + 0x2545F4914F6CDD1D) % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of runs of rows, about ``BLOCK_BYTES``
    long; a longer text is a run by itself. Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, row + 1), row + BLOCK_ROWS, len(column))
        yield row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document, start, end)`` of each white-space separated word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    start = np.flatnonzero(first)
    return np.searchsorted(offsets, start, "right") - 1, start, np.flatnonzero(last) + 1


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * powers(BASE_INVERSE, len(data) + 1)[start])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(document, shingle hash)`` of the distinct ``k``-word shingles, sorted.

    A to Z are lower-cased. Fewer words than ``k`` make one shingle together;
    no words make none. Hashes have 54 bits.
    """
    data = LOWER[data]
    doc, start, end = find_words(data, offsets)
    if not len(doc):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = hash_words(data, start, end)
    n = len(word)
    whole, sums = np.ones(n, bool), np.zeros(n, np.uint64)
    for t in range(k):
        same = np.zeros(n, bool)
        last = max(n - t, 0)
        same[:last] = doc[t:] == doc[:last]
        sums[:last] += np.where(same[:last], word[t:] * powers(BASE, k + 1)[t + 1], np.uint64(0))
        whole = same
    counts = np.bincount(doc, minlength=len(offsets) - 1)
    opens = np.r_[True, doc[1:] != doc[:-1]]
    keep = whole | (opens & (counts[doc] < k))
    packed = np.sort((doc[keep].astype(np.uint64) << np.uint64(54)) | (mix(sums[keep]) >> np.uint64(10)))
    packed = packed[np.r_[True, packed[1:] != packed[:-1]]]
    return (packed >> np.uint64(54)).astype(np.int64), (packed & np.uint64((1 << 54) - 1)).astype(np.int64)
