"""Whole columns of texts cut into hashed words with array operations, inside Arrow batches.

Texts are handled a slice at a time, so memory follows the slice (or the one longest text), not
the batch. Hashes depend on the words alone: every task, retry and run gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_ROWS = 1024
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection, so it adds no collisions)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _known_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    up, down = ones * _BASE, ones * _INVERSE
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _known_powers(1 << max(18, int(size).bit_length()))
    return up[:size], down[:size]


def joined_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers ``start, ..., start + count - 1`` of every pair, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:stop]`` for each pair of bounds, in constant time each."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))


@lru_cache(maxsize=8)
def _byte_tables(separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = np.ones(256, bool)
    inside[np.frombuffer(separators, np.uint8)] = False
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return inside, mixed(codes + np.uint64(1))


@dataclass
class Words:
    """The words of consecutive rows; ``first[r]:first[r + 1]`` are those of row ``row + r``."""

    row: int
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and row of each run of ``size`` words that lies within one row."""
        counts = np.diff(self.first)
        rows = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
        begins = np.cumsum(np.maximum(counts - size + 1, 0)) - np.maximum(counts - size + 1, 0)
        return np.arange(len(rows)) - begins[rows] + self.first[:-1][rows], rows


def text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as (first row, row bounds, bytes); NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(column))
        yield row, bounds[row : end + 1] - bounds[row], data[bounds[row] : bounds[end]]
        row = end


def hashed_words(
    column: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Iterator[Words]:
    """Cut texts at separator bytes and hash each word; ``lower`` folds A-Z only."""
    inside_of, code_of = _byte_tables(separators, lower)
    for row, bounds, data in text_slices(column):
        inside = inside_of[data]
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        begin[edges] = inside[edges]
        end[edges - 1] = inside[edges - 1]
        starts, stops = np.flatnonzero(begin), np.flatnonzero(end) + 1
        hashes = span_hashes(code_of[data], starts, stops)
        yield Words(row, np.searchsorted(starts, bounds), hashes, starts, stops, data)
