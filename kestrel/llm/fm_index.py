"""A full-text index over numbers: the Burrows-Wheeler transform in a wavelet tree."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of `text`, sorted by their first `depth` numbers at least."""
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1, 1
    while length < depth:
        further = np.zeros_like(rank)
        further[:-length] = rank[length:]
        rank = np.unique(rank * (len(rank) + 2) + further, return_inverse=True)[1].astype(np.int64) + 1
        length *= 2
    return np.argsort(rank, kind="stable")


class WaveletTree:
    """Answers how often a number stands before a position, one bit of the numbers at a time."""

    def __init__(self, numbers: np.ndarray):
        self.levels = []
        for bit in range(int(numbers.max(initial=1)).bit_length() - 1, -1, -1):
            ones = (numbers >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]).astype(np.int32)
            self.levels.append((bit, before, len(numbers) - int(before[-1])))
            # Zeros first, then ones, each in their old order.
            numbers = np.concatenate([numbers[ones == 0], numbers[ones == 1]])

    def rank(self, number: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Occurrences of each number before the position that goes with it."""
        start = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (number >> bit) & 1 == 1
            a, b = before[start], before[position]
            start = np.where(one, zeros + a, start - a)
            position = np.where(one, zeros + b, position - b)
        return position - start


class FmIndex:
    """Backward search for many patterns of one length at once."""

    def __init__(self, text: np.ndarray, depth: int):
        self.suffixes = suffix_array(text, depth)
        self.tree = WaveletTree(text[self.suffixes - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))]).astype(np.int32)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of `patterns`, the range of suffixes that start with it."""
        patterns = patterns.astype(np.int32)
        low = np.zeros(len(patterns), np.int32)
        high = np.full(len(patterns), len(self.suffixes), np.int32)
        for number in patterns.T[::-1]:
            low = self.smaller[number] + self.tree.rank(number, low)
            high = self.smaller[number] + self.tree.rank(number, high)
        return low, high

    def first_places(self, patterns: np.ndarray) -> np.ndarray:
        """Where in the text each pattern stands first; all must occur."""
        low, high = self.search(patterns)
        ranges, which = np.unique(np.stack([low, high], axis=1), axis=0, return_inverse=True)
        # Patterns of one length have ranges that do not overlap.
        ends = np.append(self.suffixes, len(self.suffixes))
        return np.minimum.reduceat(ends, ranges.ravel())[::2][which.ravel()]
