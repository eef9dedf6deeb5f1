"""Numpy views of Arrow text columns: word bounds and hashes for many texts at once.

Texts are handled in blocks of a quarter of a megabyte, so that memory depends on the
block size and the longest single text, not on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
# Rows that functions over single values handle at a time.
SLICE_ROWS = 500
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Byte-wise lower case of ASCII letters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240501).integers(1, 1 << 63, 256).astype(np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = BLOCK_BYTES + 1
    while size < n:
        size *= 2
    return _powers(size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes modulo 2**64 of the ranges ``[starts, ends)`` of ``codes``."""
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Block:
    """Some consecutive texts: their UTF-8 bytes and the bounds of each text in them."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word; words never cross texts."""
        solid = ~SPACE[self.data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        cut = self.offsets[1:-1]
        cut = cut[cut < len(solid)]
        begins[cut] = solid[cut]
        stops = solid.copy()
        stops[:-1] &= ~solid[1:]
        cut = cut[cut > 0] - 1
        stops[cut] = solid[cut]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of byte ranges, of their lower-case form if asked."""
        return rolling(_BYTE_CODE[LOWER[self.data] if lower else self.data], starts, ends)

    def per_text(self, text: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count, or sum of weights, of items by the number of their text."""
        return np.bincount(text, weights, minlength=self.size)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
        np.cumsum(values, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks, in order; NULL counts as empty.  No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        begin = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + block_bytes, side="right")))
        # Only the block's own rows are copied.
        part = pa.concat_arrays([texts.slice(first, last - first).fill_null("").cast(pa.large_string())])
        _, bounds, data = part.buffers()
        offsets = np.frombuffer(bounds, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        yield Block(data[offsets[0]:offsets[-1]], offsets - offsets[0])
        first = last


def sliced(batches: Iterator, rows: int = SLICE_ROWS) -> Iterator:
    """The same columns, one array or a tuple of them at a time, in batches of at most so many rows."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for first in range(0, len(columns[0]), rows):
            part = tuple(c.slice(first, rows) for c in columns)
            yield part if isinstance(batch, tuple) else part[0]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def ngram_keys(word_hash: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every n-gram of words; n-grams never cross texts."""
    if len(word_hash) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:])
    return first, rolling(word_hash, first, first + n)


def covered(n_words: int, first: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-gram beginning at one of the given words."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + n, -1)
    return np.cumsum(edge[:-1]) > 0
