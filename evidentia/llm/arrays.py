"""Texts of an Arrow batch as flat numpy arrays: slices, words and fingerprints of token ranges.

Working on one flat array for many texts keeps Python out of the per-word
loop. Slices bound the memory; a single text longer than a slice is handled
whole. A fingerprint is a 64-bit polynomial hash modulo 2**64 with random byte
values, read from prefix sums, so any range of tokens costs three operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C17
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 2**64)
        _inverses = np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Tokens:
    """A flat run of tokens of several texts; ``first[i]:first[i + 1]`` are the tokens of text i."""

    def __init__(self, values: np.ndarray, first: np.ndarray, begin: np.ndarray | None, end: np.ndarray | None):
        _grow_powers(len(values) + 1)
        self.first = first
        self.count = len(values)
        self._begin, self._end = begin, end
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers[: len(values)], out=self._sums[1:])

    def prints(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Fingerprints of the token ranges start:stop."""
        return mix((self._sums[stop] - self._sums[start]) * _inverses[start])

    def all_prints(self, length: int) -> np.ndarray:
        """Fingerprints of every range of ``length`` tokens."""
        n = max(0, self.count - length + 1)
        return mix((self._sums[length : length + n] - self._sums[:n]) * _inverses[:n])

    def byte_range(self, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte bounds of non-empty token ranges."""
        if self._begin is None:
            return start, stop
        return self._begin[start], self._end[stop - 1]


def _give_back() -> None:
    """Return freed memory to the system, as workers live on through later tasks and stages."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, text offsets) of consecutive texts of at most ``limit`` bytes together; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
    _give_back()


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Every byte a token."""
    return Tokens(_BYTE_VALUES[data], offsets, None, None)


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and the first word of each text.

    Words are runs without the bytes in ``blank``; by default space, tab and line breaks.
    """
    word = ~blank[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Every word a token."""
    start, end, first = word_bounds(data, offsets)
    return Tokens(byte_tokens(data, offsets).prints(start, end), first, start, end)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(group, place in group) of every member of groups of the given sizes."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def cut_out(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The byte ranges start:stop as a binary column."""
    size = stop - start
    group, place = spread(size)
    ends = np.concatenate(([0], np.cumsum(size))).astype(np.int64)
    body = data[start[group] + place]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(body)]).cast(pa.binary())


def order_within(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Order by group, then value. Few groups sort faster as short numbers."""
    order = np.argsort(values)
    group = group[order]
    if not len(group) or group.max() < 1 << 16:
        group = group.astype(np.uint16)
    return order[np.argsort(group, kind="stable")]
