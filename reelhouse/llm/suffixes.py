"""Suffix arrays over many short sequences at once, in numpy."""

from __future__ import annotations

import numpy as np


class SuffixArray:
    """The sorted suffixes of several sequences put end to end.

    ``symbols`` holds the sequences, ``ends`` for each place where its
    sequence ends.  A suffix ends with its sequence, and what ends there is
    unlike any other, so no match reaches beyond a sequence.  Sorting
    doubles the compared length each round and goes on only with suffixes
    that still tie.
    """

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        n = len(symbols)
        self._ends = ends
        self.order = np.argsort(symbols, kind="stable")
        ordered = symbols[self.order]
        same = np.zeros(n, bool)
        same[1:] = ordered[1:] == ordered[:-1]
        rank = np.empty(n, np.int64)
        rank[self.order] = np.maximum.accumulate(np.where(same, 0, np.arange(n)))
        self._levels = [rank]
        same[:-1] |= same[1:].copy()
        places = np.flatnonzero(same)
        length = 1
        while len(places):
            who = self.order[places]
            after = who + length
            inside = after < ends[who]
            second = np.where(inside, rank[np.minimum(after, n - 1)] + n, 0)
            # Suffixes that have ended differ from each other by where they stand.
            second[~inside] = who[~inside]
            by = np.argsort(rank[who] * (2 * n) + second)
            who, first, second = who[by], rank[who][by], second[by]
            new = np.ones(len(who), bool)
            new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
            starts = np.flatnonzero(new)
            self.order[places] = who
            rank = rank.copy()
            rank[who] = places[starts][np.cumsum(new) - 1]
            self._levels.append(rank)
            length *= 2
            still = ~new
            still[:-1] |= ~new[1:]
            places = places[still]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the longest common prefixes of pairs of suffixes."""
        total, last = np.zeros(len(a), np.int64), len(self._ends) - 1
        ends_a, ends_b = self._ends[a], self._ends[b]
        for level in range(len(self._levels) - 1, -1, -1):
            rank, length = self._levels[level], 1 << level
            at_a, at_b = np.minimum(a, last), np.minimum(b, last)
            fits = (a + length <= ends_a) & (b + length <= ends_b)
            same = fits & (rank[at_a] == rank[at_b])
            step = same * length
            a, b, total = a + step, b + step, total + step
        return total


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the spans."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0
