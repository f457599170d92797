"""Count byte-pair tokens without making any token ids.

A piece of text starts as one symbol per byte. The pair with the lowest merge rank
is merged again and again; the count is the number of bytes less the merges made.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.words import bounded

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class PairMerger(dict):
    """Tokens per piece of text, worked out once and then remembered.

    ``merges`` maps a pair of symbols to (rank, merged symbol)."""

    def __init__(self, vocabulary: str):
        super().__init__()
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        self.letters = byte_letters()
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        self.merges = {(a, b): (rank, a + b) for rank, (a, b) in enumerate(pairs)}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def __missing__(self, piece: str) -> int:
        n = self.merged([self.letters[b] for b in piece.encode("utf-8", "surrogatepass")])
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = n
        return n

    def merged(self, symbols: list[str]) -> int:
        """Symbols left after all merges: a heap gives the next pair (lowest rank,
        then leftmost), a doubly linked list its neighbours."""
        n, merges = len(symbols), self.merges
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(m[0], i, m[1]) for i in range(n - 1) if (m := merges.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(heap)
        count = n
        while heap:
            _, i, whole = heapq.heappop(heap)
            j = right[i]
            if symbols[i] is None or j >= n or symbols[i] + symbols[j] != whole:
                continue  # one of the two has been merged since
            symbols[i], symbols[j], right[i] = whole, None, right[j]
            count -= 1
            if right[j] < n:
                left[right[j]] = i
                if m := merges.get((whole, symbols[right[j]])):
                    heapq.heappush(heap, (m[0], i, m[1]))
            if left[i] >= 0 and (m := merges.get((symbols[left[i]], whole))):
                heapq.heappush(heap, (m[0], left[i], m[1]))
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token."""
        if self.special is None:
            return sum(map(self.__getitem__, PIECES.findall(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(p))) for p in parts)


@lru_cache(maxsize=2)
def merger(vocabulary: str) -> PairMerger:
    return PairMerger(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``vocabulary`` is the path of a byte-level BPE file on every machine. A null
    text counts as empty and has no tokens; repeated rows are each counted; other
    columns are ignored.
    """
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = merger(vocabulary)
        for f in bounded(frames):
            texts = [t or "" for t in f["text"]]
            yield pd.DataFrame({"doc_id": f["doc_id"], "n_tokens": [m.count(t) for t in texts],
                                "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts]})

    return (docs.select("doc_id", "text")
            .mapInPandas(counted, "doc_id long, n_tokens long, n_bytes long")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
