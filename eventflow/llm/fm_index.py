"""An FM-index over a sequence of symbols: count and locate many phrases at once.

The Burrows-Wheeler transform of the sequence is kept in a wavelet matrix, so
the rank of any symbol takes one step per bit.  Positions are kept only for
every ``SAMPLE``-th place of the sequence; others are reached by stepping back.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        if new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        width *= 2


class FmIndex:
    """Index of ``symbols`` (positive integers; 0 separates passages)."""

    def __init__(self, symbols: np.ndarray):
        text = np.concatenate([symbols + 1, [0]]).astype(np.int64)  # ends in the smallest symbol
        order = suffix_order(text)
        self.last = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        row = self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (row >> bit) & 1
            self.levels.append((bit, len(row) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)])))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.sampled = order % SAMPLE == 0
        self.position = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for bit, zeros, ones in self.levels:
            up = (symbol >> bit) & 1 == 1
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all phrases (rows of ``phrases``, filled from the right): phrase number and start."""
        found = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for step in range(phrases.shape[1]):
            symbol = phrases[found, -1 - step] + 1
            more = lengths[found] > step
            known = symbol < len(self.smaller) - 1
            symbol = np.where(known, symbol, 0)
            low = np.where(more, self.smaller[symbol] + self.rank(symbol, low), low)
            high = np.where(more, self.smaller[symbol] + self.rank(symbol, high), high)
            left = (low < high) & (known | ~more)
            found, low, high = found[left], low[left], high[left]
        count = high - low
        phrase = np.repeat(found, count)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return phrase, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Position in the sequence of the suffix in each row."""
        row, place, steps = row.copy(), np.full(len(row), -1), 0
        open_ = np.arange(len(row))
        while len(open_):
            at = self.sampled[row[open_]]
            place[open_[at]] = self.position[self.sample_rank[row[open_[at]]]] + steps
            open_ = open_[~at]
            symbol = self.last[row[open_]]
            row[open_] = self.smaller[symbol] + self.rank(symbol, row[open_])
            steps += 1
        return place
