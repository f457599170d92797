"""Vectorised view of the words of many texts at once.

Texts are joined into one byte buffer and every step works on whole arrays, so a
task spends no Python time per word. A word is a run of bytes other than space
and the control characters 0x09 to 0x0D; these are ASCII, so splitting UTF-8
bytes gives the same words as splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones((2, 1), np.uint64)  # powers of the base and of its inverse, grown on demand


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection, so nothing collides)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, 1 << 20)), np.uint64)
        steps[:, 0] = 1
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


class RangeHash:
    """64-bit hashes of any ranges of a buffer of bytes, or of 64-bit hashes, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.powers = _powers_to(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = _VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * self.powers[0, : len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.powers[1, starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of ``n`` texts: byte range, hash and text number of each, in order."""

    data: np.ndarray
    begins: np.ndarray  # first byte of each text
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    ranges: RangeHash

    @property
    def n(self) -> int:
        return len(self.begins)

    def count(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``k`` words that lies in one text."""
        if len(self.text) < k:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.text[: len(self.text) - k + 1] == self.text[k - 1:])
        h = np.zeros(len(first), np.uint64)
        for i in range(k):
            h = mixed(h * np.uint64(3) + self.hashes[first + i])
        return first, h


def split_words(texts: Sequence[str | None], lower: bool = False) -> Words:
    """Words of ``texts``; null counts as empty. ``lower`` folds A-Z only."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    if lower:
        data = LOWER[data]
    begins = np.cumsum(lengths) - lengths
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    ranges = RangeHash(data)
    text = np.repeat(np.arange(len(parts)), np.diff(np.searchsorted(starts, [*begins, len(data)])))
    return Words(data, begins, starts, ends, text, ranges(starts, ends), ranges)


def bounded(frames: Iterable[pd.DataFrame], column: str = "text", chars: int = 2_000_000) -> Iterator[pd.DataFrame]:
    """Cut incoming frames into pieces of about ``chars`` characters, so that a
    task's memory does not depend on how long the texts of one batch are."""
    for frame in frames:
        size = frame[column].str.len().fillna(0).to_numpy(np.int64)
        piece = (np.cumsum(size) - size) // chars
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(frame)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield frame.iloc[a:b]
