"""A trie over letter-group counts that finds all words one edit away, for blocks of words inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GROUPS = 16
#: Order of the trie's levels: letters by code point modulo 16, the commonest first (e and u, a, i, t, n, s).
LEVELS = [5, 1, 9, 4, 14, 3, 2, 15, 12, 0, 6, 7, 8, 10, 11, 13]
#: A node of so few words is a leaf: its words are compared at once.
LEAF_WORDS = 32
#: Pairs of words that a leaf compares at a time.
LEAF_PAIRS = 1 << 22


class Letters:
    """Words as one array of code points, with their letter-group counts."""

    def __init__(self, words: list[str]):
        self.points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(words)), self.sizes)
        self.counts = np.bincount(owner * GROUPS + self.points % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)[:, LEVELS].astype(np.int32)
        # One bit per letter (modulo 64): set where the letter occurs an odd number of times.
        self.parity = np.zeros(len(words), np.uint64)
        filled = np.flatnonzero(self.sizes)
        if len(filled):
            bits = np.uint64(1) << (self.points % 64).astype(np.uint64)
            self.parity[filled] = np.bitwise_xor.reduceat(bits, self.starts[filled])


def one_edit_apart(a: Letters, i: np.ndarray, b: Letters, j: np.ndarray) -> np.ndarray:
    """True where word ``i`` of ``a`` and word ``j`` of ``b`` differ by one inserted, deleted or replaced code point."""
    shorter, longer = np.minimum(a.sizes[i], b.sizes[j]), np.maximum(a.sizes[i], b.sizes[j])
    same = np.zeros((2, len(i)), np.int64)  # code points that agree at the start and at the end
    for from_end in (0, 1):
        first = [x.starts[k] + (x.sizes[k] - 1) * from_end for x, k in ((a, i), (b, j))]
        step, going, at = 1 - 2 * from_end, np.flatnonzero((longer - shorter <= 1) & (shorter > 0)), 0
        while len(going):
            going = going[a.points[first[0][going] + step * at] == b.points[first[1][going] + step * at]]
            at += 1
            same[from_end, going] = at
            going = going[shorter[going] > at]
    equal = (same[0] == shorter) & (shorter == longer)
    return (longer - shorter <= 1) & ~equal & (same.sum(axis=0) >= longer - 1)


class LetterTrie:
    """Words arranged by the counts of their successive letter groups.

    Words one edit apart have at most one letter too many in one group and at
    most one too few in another, so a search goes down, depth first, only
    while it keeps to that budget.
    """

    def __init__(self, words: list[str]):
        letters = Letters(words)
        order = np.lexsort(letters.counts.T[::-1])
        self.order, self.letters = order, letters
        self.counts, self.parity = letters.counts[order], letters.parity[order]

    def near(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (position in ``words``, position in the trie's words) of words one edit apart."""
        asked = Letters(words)
        everyone, budget = np.arange(len(words)), np.ones(len(words), np.int32)
        yield from self._descend(0, len(self.order), 0, asked, everyone, budget, budget)

    def _descend(self, low: int, high: int, group: int, asked: Letters, who: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if group == GROUPS or high - low <= LEAF_WORDS:
            yield from self._verify(low, high, asked, who)
            return
        column = self.counts[low:high, group]
        edges = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1, [high - low]])
        wanted = asked.counts[who, group]
        for start, end in zip(edges[:-1], edges[1:]):
            more = wanted - column[start]
            left, right = surplus - np.maximum(more, 0), deficit + np.minimum(more, 0)
            on = (left >= 0) & (right >= 0)
            if on.any():
                yield from self._descend(low + start, low + end, group + 1, asked, who[on], left[on], right[on])

    def _verify(self, low: int, high: int, asked: Letters, who: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = max(LEAF_PAIRS // (high - low), 1)
        for at in range(0, len(who), step):
            some = who[at : at + step]
            differ = np.bitwise_count(asked.parity[some][:, None] ^ self.parity[low:high][None, :])
            i, j = np.nonzero(differ <= 2)
            i, j = some[i], self.order[low + j]
            near = one_edit_apart(asked, i, self.letters, j)
            yield i[near], j[near]
