"""A compressed full-text index over words that are given as small integers.

The Burrows-Wheeler transform of the text is kept as a wavelet matrix: one row
of packed bits for each bit of a word's number, with a running count of ones
for every 64 of them.  Backward search extends many patterns by one word at a
time, all at once.
"""

from __future__ import annotations

import numpy as np


def _suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` in the order of the words that follow, at least the first ``depth`` of them."""
    rank = text.astype(np.int64)
    order, known = np.argsort(rank, kind="stable"), 1
    while known < depth:
        after = np.zeros_like(rank)
        after[:-known] = rank[known:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(sorted_key[1:] != sorted_key[:-1])))
        known *= 2
    return order


class _Bits:
    """A row of bits that counts its ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool))), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FmIndex:
    """Finds how often sequences of at most ``depth`` words stand in ``text``.

    Words are integers from 1; a 0 ends each passage, the last one included.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.size = len(text)
        last = text[_suffixes(text, depth) - 1].astype(np.int64)
        symbols = int(text.max()) + 1 if len(text) else 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))[:-1]
        self.levels = []
        for shift in reversed(range(max(1, (symbols - 1).bit_length()))):
            one = (last >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(one), len(one) - int(one.sum())))
            last = np.concatenate((last[~one], last[one]))
        self.first = self.first - self._sink(np.arange(symbols), np.zeros(symbols, np.int64))

    def _sink(self, words: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(place)
            place = np.where(words >> shift & 1, zeros + ones, place - ones)
        return place

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that begin with each word followed by what the ranges given begin with."""
        first = self.first[words]
        return first + self._sink(words, low), first + self._sink(words, high)

    def matching_statistics(self, text: np.ndarray, ends: np.ndarray, most: int, times: int = 2) -> np.ndarray:
        """For each place of ``ends``, how many words up to and with it stand in the index ``times`` times or more.

        Counting stops at ``most`` words.
        """
        length = np.zeros(len(ends), np.int64)
        open_, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for n in range(most):
            low, high = self.extend(text[ends[open_] - n], low, high)
            found = high - low >= times
            open_, low, high = open_[found], low[found], high[found]
            length[open_] += 1
            if not len(open_):
                break
        return length
