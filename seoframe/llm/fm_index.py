"""A full-text index over word numbers: count and locate phrases by backward search.

The index keeps the text's Burrows-Wheeler transform as a wavelet matrix, so
that the number of occurrences of a symbol before any row is a few array reads
per bit, and every ``sample``-th text position of the suffix order.  All
phrases of a batch are searched together as array operations.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, bits: int) -> np.ndarray:
    """Start positions of all suffixes of a text that isn't empty, sorted; symbols are below ``2**bits``."""
    n, width = len(text), max(1, 62 // (bits + 1))
    padded = np.concatenate([text + 1, np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(width):
        key = key << (bits + 1) | padded[k:n + k]
    order = np.argsort(key, kind="stable")
    sorted_key = key[order]
    new_group = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
    group = np.flatnonzero(new_group)[np.cumsum(new_group) - 1]
    rank = np.empty(n, np.int64)
    rank[order] = group
    tied = np.flatnonzero(~(new_group & np.append(new_group[1:], True)))
    while len(tied):  # sort what is still equal by the ranks ``width`` symbols further on
        at = order[tied]
        next_rank = np.where(at + width < n, rank[np.minimum(at + width, n - 1)] + 1, 0)
        pair = group[tied] * (n + 1) + next_rank
        by = np.argsort(pair, kind="stable")
        order[tied] = at[by]
        pair = pair[by]
        fresh = np.concatenate([[True], pair[1:] != pair[:-1]])
        group[tied] = tied[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        rank[order[tied]] = group[tied]
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        width *= 2
    return order


class PhraseIndex:
    """Index of one text of symbols ``0 .. symbols - 1``."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 8):
        self.size, self.bits = len(text) + 1, max(1, int(symbols).bit_length())
        ended = np.append(text.astype(np.int64) + 1, 0)  # 0 ends the text and sorts first
        order = suffix_order(ended, self.bits)
        last = ended[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(ended, minlength=1 << self.bits))])
        self.last, self.ones, self.zeros = last, [], []
        level = last
        for bit in reversed(range(self.bits)):
            one = (level >> bit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(one, dtype=np.int32)]).astype(np.int32))
            self.zeros.append(self.size - int(self.ones[-1][-1]))
            level = np.concatenate([level[~one], level[one]])
        self.origin = self._descend(np.arange(1 << self.bits), np.zeros(1 << self.bits, np.int64))
        marked = order % sample == 0
        self.marked, self.sampled = marked, order[marked]
        self.marks_before = np.concatenate([[0], np.cumsum(marked)])

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for level, bit in enumerate(reversed(range(self.bits))):
            ones = self.ones[level][row]
            row = np.where(symbol >> bit & 1, self.zeros[level] + ones, row - ones)
        return row

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows of suffixes starting with ``symbol`` followed by those before ``row``."""
        return self.smaller[symbol] + self._descend(symbol, row) - self.origin[symbol]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, text position) of every occurrence; row ``i`` holds ``lengths[i]`` symbols."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        done = []
        for back in range(1, phrases.shape[1] + 1 if len(phrases) else 0):
            ended = lengths[alive] < back
            if ended.any():
                done.append((alive[ended], low[ended], high[ended]))
                alive, low, high = alive[~ended], low[~ended], high[~ended]
            symbol = phrases[alive, lengths[alive] - back] + 1
            low, high = self._step(symbol, low), self._step(symbol, high)
            some = high > low
            alive, low, high = alive[some], low[some], high[some]
        done.append((alive, low, high))
        phrase, low, high = (np.concatenate(x) for x in zip(*done))
        count = high - low
        row = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        return np.repeat(phrase, count), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk back to a sampled position, then add the steps."""
        place, steps, at = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(at):
            hit = self.marked[row]
            place[at[hit]] = self.sampled[self.marks_before[row[hit]]] + steps
            at, row = at[~hit], row[~hit]
            row, steps = self._step(self.last[row], row), steps + 1
        return place
