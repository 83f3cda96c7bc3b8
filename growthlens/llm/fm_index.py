"""A compressed FM-index over word codes that finds all runs of a fixed number of words."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with the number of ones before any position in constant time."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(ones, dtype=np.int32) - ones

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of codes with the number of times a code occurs before any position."""

    def __init__(self, codes: np.ndarray, highest: int):
        self.levels = []
        for shift in range(int(highest).bit_length() - 1, -1, -1):
            ones = (codes >> shift) & 1 == 1
            self.levels.append((shift, BitVector(ones), int(len(codes) - ones.sum())))
            codes = np.concatenate([codes[~ones], codes[ones]])
        every = np.arange(highest + 1, dtype=np.int64)
        self.start = self._follow(every, np.zeros(highest + 1, dtype=np.int64))

    def _follow(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((code >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def count(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(code, at) - self.start[code]


class RunIndex:
    """An index of a sequence of codes for runs of up to `length` of them.

    Code 0 separates texts and is never searched for. Suffixes are sorted by their first
    words only, as deep as a search can look.
    """

    def __init__(self, codes: np.ndarray, length: int):
        codes = np.r_[codes, 0]  # the text before the first one, as it were
        n = len(codes)
        rank, depth, self.seed = codes.astype(np.int64), 1, 1
        order = np.argsort(rank, kind="stable")
        rank, self.first, self.last = self._group(rank[order], order)
        while depth < length:
            ahead = np.zeros(n, dtype=np.int64)
            ahead[:max(0, n - depth)] = rank[depth:] + 1
            key = rank * (n + 1) + ahead
            order = np.argsort(key, kind="stable")
            depth *= 2
            rank, first, last = self._group(key[order], order)
            if depth <= length:
                self.first, self.last, self.seed = first, last, depth
        self.order = order
        highest = int(codes.max(initial=0))
        self.smaller = np.r_[0, np.cumsum(np.bincount(codes, minlength=highest + 1))]
        self.wavelet = WaveletMatrix(codes[order - 1].astype(np.int64), highest)
        self.codes, self.length = codes, length

    @staticmethod
    def _group(keys: np.ndarray, order: np.ndarray):
        """Per position, the range of sorted suffixes that agree with it so far."""
        new = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.zeros(0, bool)
        begin = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        first, last = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        first[order] = begin[group]
        last[order] = np.r_[begin[1:], len(keys)][group]
        return first, first, last

    def search(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with the run of `length` codes at each start.

        The last words of a run are looked up in the table of seeds; the rest is searched
        backwards, one word at a time.
        """
        at = starts + self.length - self.seed
        low, high = self.first[at], self.last[at]
        for _ in range(self.length - self.seed):
            at = at - 1
            code = self.codes[at]
            low = self.smaller[code] + self.wavelet.count(code, low)
            high = self.smaller[code] + self.wavelet.count(code, high)
        return low, high
