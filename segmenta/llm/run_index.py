"""Run-length compressed Burrows-Wheeler index of a few megabytes of repetitive text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from segmenta.llm.words import RangeHash

PACKED = 7  # bytes compared by the first sort


class RunIndex:
    """Index of several texts; no match reaches from one text into the next.

    Texts are sorted by their suffixes. The transform lists the byte before each
    suffix; in repetitive text it falls into few runs. Only where a run begins or
    ends are suffixes compared: along a run, the match of the next position in the
    text is one byte shorter than that of the position before it."""

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.stop = np.repeat(self.ends, lengths)
        self.text = np.repeat(np.arange(len(texts)), lengths)
        order = self._sorted_suffixes()
        before = np.where(order == self.ends[self.text[order]] - lengths[self.text[order]], -1 - order,
                          self.data[order - 1].astype(np.int64))
        runs = np.flatnonzero(np.diff(before)) + 1  # ranks at which a run begins
        self.run_starts, self.run_ends = order[runs], order[runs - 1]
        self.first, self.last = order[:1], order[-1:]
        self.common = self._common(self.run_starts, self.run_ends)

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffix order by repeated doubling of the compared length; suffixes that are
        already apart are left alone."""
        n, texts = len(self.data), len(self.ends)
        at = np.arange(n)
        packed = np.zeros(n, np.int64)
        for i in range(PACKED):
            inside = at + i < self.stop
            packed = (packed << 9) | np.where(inside, self.data[np.minimum(at + i, n - 1)].astype(np.int64) + 1, 0)
        order = np.argsort(packed, kind="stable")
        rank = np.empty(n, np.int64)
        head = np.maximum.accumulate(np.where(np.diff(packed[order], prepend=-1) != 0, at, 0))
        rank[order] = head
        width = PACKED
        tied = np.arange(n)
        while True:
            sizes = np.bincount(head, minlength=n)
            tied = tied[sizes[head] > 1]
            if not len(tied):
                return order
            own = order[tied]
            beyond = own + width
            after = np.where(beyond < self.stop[own], rank[np.minimum(beyond, n - 1)] + texts, self.text[own])
            key = (rank[own] << 32) | after
            new = np.argsort(key, kind="stable")
            order[tied], key = own[new], key[new]
            head = np.maximum.accumulate(np.where(np.diff(key, prepend=-1) != 0, tied, 0))
            rank[order[tied]] = head
            width *= 2

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of suffixes ``a`` and ``b``, by bisection."""
        hashed = RangeHash(self.data)
        low, high = np.zeros(len(a), np.int64), np.minimum(self.stop[a] - a, self.stop[b] - b)
        while (low < high).any():
            half = (low + high + 1) // 2
            same = hashed(a, a + half) == hashed(b, b + half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low

    def matches(self) -> np.ndarray:
        """For each position, the length of the longest match that starts elsewhere."""
        def streamed(where: np.ndarray, length: np.ndarray, outer: np.ndarray) -> np.ndarray:
            known = np.zeros(len(self.data), np.int64)
            sampled = np.zeros(len(self.data), bool)
            known[where], sampled[where], sampled[outer] = length, True, True
            at = np.arange(len(self.data))
            last = np.maximum.accumulate(np.where(sampled, at, 0))
            return known[last] - (at - last)

        return np.maximum(streamed(self.run_starts, self.common, self.first),
                          streamed(self.run_ends, self.common, self.last))
