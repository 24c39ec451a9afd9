"""A compressed full-text index over word numbers: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of numbers held bit by bit, with sampled counts, that counts a number's occurrences before any place."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = max(1, int(symbols - 1).bit_length())
        self.words, self.ones, self.zeros = [], [], []
        for level in range(self.levels - 1, -1, -1):
            bit = (sequence >> level & 1).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            words = np.r_[packed, np.zeros(16 - len(packed) % 8, np.uint8)].view(np.uint64)
            self.words.append(words)
            self.ones.append(np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int32)[:-1]].astype(np.int32))
            self.zeros.append(len(bit) - int(bit.sum()))
            sequence = np.concatenate([sequence[~bit], sequence[bit]])
        self.start = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level in range(self.levels):
            block = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.ones[level][block] + np.bitwise_count(self.words[level][block] & below)
            place = np.where(symbol >> (self.levels - 1 - level) & 1, self.zeros[level] + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before its ``place``."""
        return self._descend(symbol, place) - self.start[symbol]


def sorted_places(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``text`` ordered by their next ``depth`` numbers, and whether each starts a new group of equals."""
    rank, width = text.astype(np.int64), 1
    order = np.argsort(rank)
    while width < depth:
        step = min(width, depth - width)
        key = rank * (int(rank.max(initial=0)) + 2)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        width += step
    ordered = rank[order]
    return order, np.r_[True, ordered[1:] != ordered[:-1]][: len(order)]


class Index:
    """Finds sequences of up to ``depth`` numbers in ``text``, and the least ``owner`` of the places that hold one.

    ``text`` holds numbers from 0 to ``symbols`` - 1; 0 ends each passage and is never searched.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, symbols: int, depth: int):
        self.depth = depth
        order, opens = sorted_places(text, depth)
        self.before = WaveletMatrix(text[order - 1], symbols)
        self.bounds = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self.least = np.minimum.reduceat(owner[order], np.flatnonzero(opens)) if len(order) else owner
        self.group = np.cumsum(opens) - 1

    def statistics(self, text: np.ndarray, ends: np.ndarray, others: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of the places ``ends`` of a streamed ``text``.

        For each, how many numbers up to and with it, ``depth`` at most, stand together
        at ``others`` places of the index or more, and where their interval of the index starts.
        """
        length, found = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        live = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.bounds[-1])
        for step in range(self.depth):
            symbol = text[ends[live] - step]
            low = self.bounds[symbol] + self.before.count(symbol, low)
            high = self.bounds[symbol] + self.before.count(symbol, high)
            more = high - low >= others
            live, low, high = live[more], low[more], high[more]
            length[live], found[live] = step + 1, low
        return length, found

    def least_owner(self, found: np.ndarray) -> np.ndarray:
        """The least owner over an interval that ``statistics`` found for a whole sequence of ``depth``."""
        return self.least[self.group[found]]
