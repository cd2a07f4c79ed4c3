"""A compressed full-text index over words: how often any passage occurs, read backwards word by word."""

from __future__ import annotations

import numpy as np


def _passage_order(words: np.ndarray, longest: int) -> np.ndarray:
    """Places of a sequence, ordered by the next ``longest`` words or more."""
    rank, known = words.astype(np.int64), 1
    while True:
        following = np.concatenate([rank[known:] + 1, np.zeros(min(known, len(rank)), np.int64)])
        pairs = rank * (len(rank) + int(rank.max(initial=0)) + 2) + following
        order = np.argsort(pairs)
        pairs = pairs[order]
        rank[order] = np.cumsum(np.concatenate([[0], pairs[1:] != pairs[:-1]]))
        known *= 2
        if known >= longest:
            return order


class WordIndex:
    """FM-index of a sequence of word numbers (0 separates texts), for passages of up to ``longest`` words.

    The word before each ordered place is kept in a wavelet tree: one row of bits for each
    binary digit of the word numbers, with a running count for every 64 bits.
    """

    def __init__(self, words: np.ndarray, longest: int):
        before = words[_passage_order(words, longest) - 1]
        self.size, kinds = len(words), int(words.max(initial=0)) + 1
        self.digits = range(max(kinds - 1, 1).bit_length())[::-1]
        self.bits, self.counts, self.zeros = [], [], []
        smaller = np.cumsum(np.bincount(words, minlength=kinds)) - np.bincount(words, minlength=kinds)
        for digit in self.digits:
            ones = (before >> digit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(len(ones) - int(ones.sum()))
            before = np.concatenate([before[~ones], before[ones]])
        self.offsets = np.zeros(kinds, np.int64)
        self.offsets = smaller - self._descend(np.arange(kinds), np.zeros(kinds, np.int64))

    def _descend(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the rows before each place lead at the bottom of the tree, going by the digits of a word."""
        for digit, bits, counts, zeros in zip(self.digits, self.bits, self.counts, self.zeros):
            block = places >> 6
            inside = bits[block] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
            ones = counts[block] + np.bitwise_count(inside)
            places = np.where(words >> digit & 1, zeros + ones, places - ones)
        return places

    def prepend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ordered places that begin with a word followed by the passage of another range."""
        ends = self._descend(np.concatenate([words, words]), np.concatenate([low, high]))
        low, high = np.split(ends, 2)
        return low + self.offsets[words], high + self.offsets[words]

    def repeated_back_to(self, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each stretch of ``words``, the place from which all words up to its end occur at least twice in the index."""
        reached = ends.copy()
        active = np.flatnonzero(ends > begins)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), self.size)
        while len(active):
            low, high = self.prepend(words[reached[active] - 1], low, high)
            found = high - low >= 2
            reached[active[found]] -= 1
            found &= reached[active] > begins[active]
            active, low, high = active[found], low[found], high[found]
        return reached


def repeated_passages(index: WordIndex, words: np.ndarray, first: np.ndarray, last: np.ndarray,
                      length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, begin, end): stretches made of passages of ``length`` words that occur at least twice in the index.

    ``first`` and ``last`` say where the passages of each text in ``words`` begin. Each round reads
    one stretch back as far as it is repeated. The word where that ends tells which passages it
    settles: those after the word are repeated, and of those that hold it the earliest is read next.
    """
    text, alone = np.arange(len(first)), np.zeros(len(first), bool)
    found = [(text[:0], text[:0], text[:0])]
    while len(text):
        top = np.where(alone, first, last)
        reached = index.repeated_back_to(words, first, top + length)
        repeated = reached <= top
        found.append((text[repeated], reached[repeated], top[repeated] + length))
        # What stood alone leaves the passages after it, or after the word that ended its repetition.
        after = np.maximum(reached, first + 1)
        stop = reached - 1
        upper = np.where(repeated, stop, last - 1)
        open_ranges = [
            (text[alone], after[alone], last[alone], False),
            (text[~alone], first[~alone], np.minimum(stop - length, upper)[~alone], False),
            (text[~alone], np.maximum(first, stop - length + 1)[~alone], upper[~alone], True)]
        open_ranges = [(t[a <= b], a[a <= b], b[a <= b], np.full((a <= b).sum(), single)) for t, a, b, single in open_ranges]
        text, first, last, alone = (np.concatenate(column) for column in zip(*open_ranges))
    return tuple(np.concatenate(column) for column in zip(*found))
