"""Vectorised text kernels that tasks run on slices of an Arrow column.

A slice of texts is one byte buffer with offsets, so NumPy handles all its
words at once instead of looping over them in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; it bounds a task's memory (a single longer text is handled alone).
SLICE_BYTES = 1 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, offsets)`` slices; null counts as empty.

    ``offsets`` has one entry more than the slice has rows.  ``bytes`` is a
    read-only view of the column.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    rows = len(column)
    if not rows:
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word (one entry more than texts)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    white = _WHITE[data]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins = ~white
    begins[1:] &= white[:-1]
    begins[text_starts] = ~white[text_starts]
    ends = ~white
    ends[:-1] &= white[1:]
    text_ends = offsets[1:][offsets[1:] > 0] - 1
    ends[text_ends] = ~white[text_ends]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=2)
def _powers(size: int, inverse: bool) -> np.ndarray:
    factors = np.full(size, _BASE_INVERSE if inverse else _BASE, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers of the hash base, or of its inverse, for places from 0 to ``size``."""
    return _power_table(size, inverse)[:size + 1]


def _power_table(size: int, inverse: bool = False) -> np.ndarray:
    return _powers(1 << max(20, int(size).bit_length()), inverse)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes (mod 2**64): entry i covers the first i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(len(data) + 1)[:len(data)], out=sums[1:])
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * np.uint64(_BASE)
    return values ^ (values >> np.uint64(32))


def range_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges that depend on their content alone."""
    back = _power_table(len(prefixes), inverse=True)
    return mixed((prefixes[ends] - prefixes[starts]) * back[starts])


def window_hashes(prefixes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` bytes, equal to what :func:`range_hashes` gives for them."""
    back = _power_table(len(prefixes), inverse=True)
    return mixed((prefixes[size:] - prefixes[:-size]) * back[:len(prefixes) - size])


def shingle_hashes(words: np.ndarray, first_words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a text, and the number of each run's first word."""
    total = len(words) - size + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(total, np.uint64)
    for i in range(size):
        hashes = hashes * _STEP + words[i:i + total]
    inside = np.ones(total, bool)
    for back in range(1, size):  # runs that would reach into the next text
        reach = first_words[1:] - back
        inside[reach[(reach >= 0) & (reach < total)]] = False
    return mixed(hashes[inside]), np.flatnonzero(inside)
