"""Words and word windows of whole Arrow text columns as 64-bit hashes, in array code."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Words(NamedTuple):
    """One entry per word, in text order. ``begin`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the position where each begins (and the last ends)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(at) == 0 or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Cut each text into runs of non-space bytes; ``lower`` maps A-Z to a-z first."""
    data, at = text_bytes(column)
    if lower:
        data = LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, np.zeros(0, np.uint64))
    # Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = at[1:] > at[:-1]
    first, last = at[:-1][filled], at[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(begin):
        return Words(data, begin, end, begin, np.zeros(0, np.uint64))
    # A byte counts times a power of its position; the division makes that its place in the word.
    values = np.cumprod(np.full(len(data), BASE))
    values *= data + np.uint64(1)
    values *= inside
    sums = np.add.reduceat(values, begin)
    return Words(data, begin, end, np.searchsorted(at, begin, side="right") - 1,
                 mixed(sums * np.cumprod(np.full(len(data), INVERSE))[begin]))


def window_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``n`` words of one text, and the index of its first word."""
    if len(words.hash) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # The window of 2k words is that of its first k plus the shifted one of its last k.
    total, span, width = None, words.hash, 1
    step, done, left = BASE, 0, n
    with np.errstate(over="ignore"):
        while left:
            if left & 1:
                if total is None:
                    total = span
                else:
                    size = len(span) - done
                    total = total[:size] + np.uint64(pow(int(BASE), done, 1 << 64)) * span[done:]
                done += width
            left >>= 1
            if left:
                span = span[:-width] + step * span[width:]
                step, width = step * step, width * 2
    total = total[:len(words.hash) - n + 1]
    at = np.flatnonzero(words.row[:len(total)] == words.row[n - 1:])
    return mixed(total[at]), at
