"""Words of many texts at once, straight from the buffers of an Arrow column.

A whole batch is handled by a few numpy passes over its bytes, with no Python
object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: A random odd base, invertible modulo 2**64, and a random value for every byte.
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)


def chunks(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits a text column into runs of rows of about `size` UTF-8 bytes.

    Yields the first row, the bytes, and the offset of every row with the end. A
    text is never split; null has no bytes.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return up(_BASE), up(pow(_BASE, -1, 1 << 64))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of each row's first word.
    Words are separated by ASCII white space and never run over a row's end."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z taken as lower case."""
    up, down = _powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[_LOWER[data]] * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words of a row, and the number of each
    row's first shingle. A row of fewer words has all of them as one shingle."""
    counts = np.diff(first)
    shingles = np.where(counts >= n, counts - (n - 1), np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(out[-1]) + np.repeat(first[:-1] - out[:-1], shingles)
    end = np.repeat(first[1:], shingles)
    padded = np.concatenate((words, np.zeros(n, np.uint64)))
    hashes = np.zeros(len(at), np.uint64)
    for i in range(n):
        hashes = hashes * np.uint64(_BASE) + np.where(at + i < end, padded[at + i], np.uint64(i))
    return mixed(hashes), out
