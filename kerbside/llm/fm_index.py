"""An FM-index over short runs of symbols, searched for many phrases at once.

The runs are stored one after the other, each ended by a terminator that equals no
other, so no match crosses two runs.  Every operation takes arrays and answers for all
their elements together.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class BitRanks:
    """Bits packed in 64-bit words with running counts, for the number of ones before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletTree:
    """Ranks of symbols in a sequence: one bit vector per bit of the symbols, high bits first."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for bit in range(int(symbols.max(initial=1)).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def _down(self, ranks: BitRanks, zeros: int, one: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = ranks.ones(at)
        return np.where(one, zeros + ones, at - ones)

    def rank(self, symbol: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """How often each symbol stands before each of the ends."""
        at = [np.zeros(len(symbol), np.int64), *ends]
        for bit, ranks, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = [self._down(ranks, zeros, one, x) for x in at]
        return [x - at[0] for x in at[1:]]

    def get(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(at), np.int64)
        for bit, ranks, zeros in self.levels:
            one = ranks.get(at)
            symbol |= one.astype(np.int64) << bit
            at = self._down(ranks, zeros, one, at)
        return symbol


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling; each 0 is a terminator of its own."""
    ends = symbols == 0
    rank = symbols.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(ends.sum())
    width = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-width] = rank[width:]
        key = np.where(ends, rank, rank * (rank.max(initial=0) + 1) + following)
        order = np.argsort(key, kind="stable")
        step = np.ones(len(key), np.int64)
        step[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(step) - 1
        if step.all() or width >= len(rank):
            return order
        width *= 2


class FMIndex:
    """``symbols`` are positive numbers; runs end with 0, the last one too."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.tree = WaveletTree(symbols[order - 1])
        starts = np.flatnonzero(np.concatenate([[True], symbols[:-1] == 0]))
        place = np.arange(len(symbols))
        offset = place - starts[np.searchsorted(starts, place, "right") - 1]
        sampled = offset[order] % SAMPLE_EVERY == 0  # a run's first place is sampled, so no walk leaves its run
        self.sampled, self.places = BitRanks(sampled), order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index range of each phrase; phrases are rows aligned to the right, their words known to the index or not."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[live, -back]
            known = symbol < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            before, until = self.tree.rank(symbol, low[live], high[live])
            low[live], high[live] = self.smaller[symbol] + before, self.smaller[symbol] + until
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places in the text of index rows, by walking back to a sampled one."""
        places, steps = np.zeros(len(rows), np.int64), 0
        todo, rows = np.arange(len(rows)), rows.copy()
        while len(todo):
            found = self.sampled.get(rows)
            places[todo[found]] = self.places[self.sampled.ones(rows[found])] + steps
            todo, rows, steps = todo[~found], rows[~found], steps + 1
            symbol = self.tree.get(rows)
            (before,) = self.tree.rank(symbol, rows)
            rows = self.smaller[symbol] + before
        return places
