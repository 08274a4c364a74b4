"""Vectorised hashing of words and byte ranges in UTF-8 text.

A range of bytes hashes to a polynomial over 2**64 with a random value for each byte,
so that the hash of any range follows from two running sums, without Python objects
for single words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
#: A random value for each byte, and for each byte with A-Z read as a-z.
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


class RangeHashes:
    """Hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``, the same wherever the bytes stand."""
        h = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mixed(h + (end - start).astype(np.uint64))


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column's values one after another, and where each begins
    (one more offset than values). Null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word (bytes between ASCII white space, A-Z read as a-z).

    Returns the hashes in text order and the index of each text's first word
    (one more than texts).
    """
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a word never runs on into the next text
    start = np.flatnonzero(solid[1:] & (~solid[:-1] | first))
    end = np.flatnonzero(solid[:-1] & (~solid[1:] | first))
    return RangeHashes(data, FOLDED_VALUES).of(start, end), np.searchsorted(start, offsets)


def gram_buckets(data: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """The bucket of the ``n`` bytes (at most 7) that start at each byte, where as many are left."""
    size = max(0, len(data) - n + 1)
    code = np.full(size, n, np.uint64)
    for i in range(n):
        code = code << np.uint64(8) | data[i : i + size]
    return ((code * np.uint64(BASE)) >> np.uint64(40)).astype(np.int64) % buckets
