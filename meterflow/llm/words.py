"""Words of whole texts as 64-bit hashes, computed on Arrow batches.

A word is a run of bytes outside a set of ASCII separators, with A-Z lowered
unless the caller wants words as they are.
Hashes depend only on the word's bytes, so every task and every run agrees on
them.  Texts are taken in pieces of a few megabytes and a single text of any
length in blocks, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 17
PIECE = 4 << 20
_RADIX = 0x9E3779B97F4A7C15  # odd, so invertible modulo 2**64

BLANKS = bytes([32, *range(9, 14)])
"""Separators of words that keep their punctuation."""

NON_ALNUM = bytes([*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)])
"""Separators of words made of ASCII letters, digits and all other characters beyond ASCII."""


class Words(NamedTuple):
    """Words of rows ``row`` to ``row + len(splits) - 2``; row i's are ``hashes[splits[i]:splits[i + 1]]``.

    ``starts`` holds the byte where each word begins in ``data``, and ``tail``
    the bytes from the last word's begin to the end of its row.
    """

    row: int
    hashes: np.ndarray
    splits: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    tail: int


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits depend on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def table(x: int) -> np.ndarray:
        steps = np.full(BLOCK, x, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(_RADIX), table(pow(_RADIX, -1, 1 << 64))


@cache
def _byte_values(separators: bytes, lowered: bool = True) -> np.ndarray:
    """A random-looking value for each byte; 0 for separators, equal for both cases of a letter if ``lowered``."""
    byte = np.arange(256, dtype=np.uint64)
    if lowered:
        byte[65:91] += np.uint64(32)
    values = mix(byte + np.uint64(0x51ED270B)) | np.uint64(1)
    values[list(separators)] = 0
    return values


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(len(column) + 1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return offsets.astype(np.int64), np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)


def pieces(offsets: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes, or of one row that is longer."""
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, min(end, last)
        row = end


def words_of(column: pa.Array, separators: bytes, lowered: bool = True) -> Iterator[Words]:
    """The words of every row, piece by piece."""
    offsets, data = _buffers(column)
    for lo, hi in pieces(offsets):
        hashes, starts = _hash_range(data, offsets[lo : hi + 1], _byte_values(separators, lowered))
        splits = np.searchsorted(starts, offsets[lo : hi + 1])
        tail = 0
        if len(starts):
            last = int(np.searchsorted(splits, len(starts) - 1, side="right")) - 1
            tail = int(offsets[lo + last + 1] - starts[-1])
        yield Words(lo, hashes, splits, starts, data, tail)


def _hash_range(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start bytes of the words between ``bounds``, where rows also end words."""
    powers, inverse = _powers()
    hashes, starts = [], []
    inside = 0  # bytes of a word that the previous block left open
    for at in range(int(bounds[0]), int(bounds[-1]), BLOCK):
        value = values[data[at : min(at + BLOCK, int(bounds[-1]))]]
        word = value != 0
        first = word.copy()
        first[1:] &= ~word[:-1]
        edges = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, at + len(value))] - at
        first[edges] = word[edges]
        if len(edges) and edges[0] == 0:
            inside = 0
        begin = np.flatnonzero(first)
        if len(begin):
            value *= powers[: len(value)]
            h = np.add.reduceat(value, begin) * inverse[begin]
            if inside and begin[0] == 0:
                hashes[-1][-1:] += h[:1] * np.uint64(pow(_RADIX, inside, 1 << 64))
                h, rest = h[1:], begin[1:]
            else:
                rest = begin
            if len(rest):
                hashes.append(h)
                starts.append(rest + at)
        if not word[-1]:
            inside = 0
        elif len(begin) == 1 and begin[0] == 0 and word.all():
            inside += len(value)
        else:
            inside = len(value) - int(begin[-1])
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return mix(np.concatenate(hashes)), np.concatenate(starts)


def hash_text(text: str, separators: bytes) -> np.ndarray:
    """The word hashes of one text."""
    found = [w.hashes for w in words_of(pa.array([text], pa.string()), separators)]
    return found[0] if found else np.zeros(0, np.uint64)
