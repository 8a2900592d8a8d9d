"""Words of whole texts as flat numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are read straight from the Arrow buffers
as UTF-8 bytes, so no Python string is made per text or word. Work proceeds in
slices of whole texts, which keeps memory near a fixed multiple of the slice
or of the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts of about ``limit`` bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of its text."""
    inside = ~SPACE[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], stops[last] = inside[first], inside[last]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(offsets, starts, "right") - 1


@lru_cache
def byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value for each byte; with ``fold_case`` A-Z share those of a-z."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same on every machine. Spans must not be empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = stops - starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), BASE))
    letters = byte_values(fold_case)[data[place + np.repeat(starts, lengths)]]
    return mixed(np.add.reduceat(letters * powers[place], begins))


def windows(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of ``size`` words within one text, and the number of its first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * BASE + words[i:i + count]
    first = np.flatnonzero(text[:count] == text[size - 1:])
    return mixed(total[first]), first
