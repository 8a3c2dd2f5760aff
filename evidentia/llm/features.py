"""Numeric features of whole texts, counted on flat byte arrays."""

from __future__ import annotations

import numpy as np

from evidentia.llm.arrays import Tokens, byte_tokens, order_within, word_bounds, word_tokens

_CLASSES = {
    "digits": range(0x30, 0x3A),
    "capitals": range(0x41, 0x5B),
    "marks": b"#$%&*+<=>@\\^_`{|}~",
    "shouts": b"!?",
    "stops": b".,;:",
    "lines": b"\n",
    "foreign": range(0x80, 0x100),
}
STYLE = ("length", "word_length", *_CLASSES, "distinct", "doubled", "short", "short_lines", "repeated_lines")


def _table(codes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(codes)] = True
    return out


_TABLES = [_table(codes) for codes in _CLASSES.values()]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
NO_LETTER = ~(_table(range(0x61, 0x7B)) | _table(range(0x41, 0x5B)) | _table(range(0x80, 0x100)))


def _sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[first[1:]] - total[first[:-1]]


def distinct_counts(prints: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of distinct fingerprints in each text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = order_within(text, prints)
    new = np.ones(len(prints), bool)
    new[1:] = (np.diff(prints[order]) != 0) | (np.diff(text[order]) != 0)
    return np.bincount(text[order][new], minlength=len(first) - 1)


def letter_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of lower-cased runs of letters, and the first of each text."""
    data = LOWER[data]
    start, end, first = word_bounds(data, offsets, NO_LETTER)
    return byte_tokens(data, offsets).prints(start, end), first


def style(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STYLE`` features a text; an empty text has zeros."""
    words: Tokens = word_tokens(data, offsets)
    size = np.maximum(1, np.diff(offsets))
    n = np.diff(words.first)
    some = np.maximum(1, n)
    prints = words.all_prints(1)
    same = np.zeros(words.count, bool)
    same[1:] = prints[1:] == prints[:-1]
    begin, end = words.byte_range(np.arange(words.count), np.arange(1, words.count + 1))
    length = end - begin
    start, stop, line = word_bounds(data, offsets, _TABLES[list(_CLASSES).index("lines")])
    lines = byte_tokens(data, offsets).prints(start, stop)
    n_lines = np.diff(line)
    columns = [
        np.log1p(n),
        _sums(length, words.first) / some,
        *(_sums(t[data], offsets) / size for t in _TABLES),
        distinct_counts(prints, words.first) / some,
        _sums(same, words.first) / some,
        _sums(length <= 3, words.first) / some,
        _sums(stop - start < 40, line) / np.maximum(1, n_lines),
        1 - distinct_counts(lines, line) / np.maximum(1, n_lines) * (n_lines > 0) - (n_lines == 0),
    ]
    return np.stack(columns, axis=1).astype(float)
