"""A suffix index of an integer sequence: sorted suffixes, ranks of dyadic blocks, a wavelet matrix.

All queries take and return whole numpy arrays, so one call answers for every block of a batch.
"""

from __future__ import annotations

import numpy as np


def block_ranks(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes`` and, for k = 0, 1, ..., the ranks of all blocks of 2**k codes.

    A block's rank is the place in the suffix array where the suffixes that start with it begin, so
    equal blocks have equal ranks. Each step sorts only those suffixes that still share their rank.
    The last ranks are all different: no longer block occurs twice.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    new = np.ones(n, bool)
    new[1:] = codes[order[1:]] != codes[order[:-1]]
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, width = [rank], 1
    while True:
        alone = new & np.append(new[1:], True)
        places = np.flatnonzero(~alone)
        if not len(places):
            return order, ranks
        suffix = order[places]
        after = suffix + width
        following = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
        key = rank[suffix].astype(np.int64) * (n + 1) + following + 1
        by_key = np.argsort(key, kind="stable")
        suffix, key = suffix[by_key], key[by_key]
        order[places] = suffix
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        new[places] = first
        rank = rank.copy()
        rank[suffix] = np.maximum.accumulate(np.where(first, places, 0))
        ranks.append(rank)
        width *= 2


def common_length(ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int = 1) -> np.ndarray:
    """How many codes from ``left`` and ``right`` on are equal; with step -1, how many just before them."""
    n = len(ranks[0])
    left, right = left.copy(), right.copy()
    length = np.zeros(len(left), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        size = 1 << k
        a, b = (left, right) if step > 0 else (left - size, right - size)
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) + size <= n)
        same = inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)])
        moved = np.where(same, size, 0)
        length += moved
        left += step * moved
        right += step * moved
    return length


class WaveletMatrix:
    """Order statistics over any range of an array of non-negative integers."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros_before, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            zero = (values >> bit) & 1 == 0
            before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(zero, out=before[1:])
            self.zeros_before.append(before)
            self.zeros.append(int(before[-1]))
            values = np.concatenate([values[zero], values[~zero]])

    def count_below(self, start: np.ndarray, stop: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each range [start, stop) are smaller than its ``limit``."""
        over = limit >> self.bits > 0
        found = np.where(over, stop - start, 0)
        for level, (before, zeros) in enumerate(zip(self.zeros_before, self.zeros)):
            one = (limit >> (self.bits - 1 - level)) & 1 == 1
            a, b = before[start], before[stop]
            found += np.where(one & ~over, b - a, 0)
            start, stop = np.where(one, zeros + start - a, a), np.where(one, zeros + stop - b, b)
        return found

    def smallest(self, start: np.ndarray, stop: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value at ``place`` (from 0) of each range's values in ascending order."""
        value = np.zeros(len(start), np.int64)
        for before, zeros in zip(self.zeros_before, self.zeros):
            a, b = before[start], before[stop]
            one = place >= b - a
            place = place - np.where(one, b - a, 0)
            value = value * 2 + one
            start, stop = np.where(one, zeros + start - a, a), np.where(one, zeros + stop - b, b)
        return value
