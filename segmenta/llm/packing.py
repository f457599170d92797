"""Pack documents into token sequences of equal attention cost.

Each task packs the documents it reads, a bounded shard at a time, so token ids
never cross the network and a lost task can be repeated on its own.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from segmenta.llm.token_counts import byte_letters
from segmenta.llm.words import bounded

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
REMEMBERED = 250_000  # words, of about 250 bytes each in every Python worker


# Words of these characters alone need no Unicode normalisation.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordIds(dict):
    """Little-endian 32-bit token ids of texts, for lower-case vocabularies that drop
    white space: each word is encoded once by the library and then looked up.

    Plain words go to the library's merge model piece by piece, which is several times
    faster than its full path; all others, and special tokens, take the full path."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model, self.letters = self.tokenizer.model, byte_letters()

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and "<|" not in word:
            pieces = PIECES.findall(word.lower())
            if pieces != [word]:
                ids = b"".join(map(self.__getitem__, pieces))
            else:
                symbols = word if word.isascii() else "".join(self.letters[b] for b in word.encode())
                tokens = self.model.tokenize(symbols)
                ids = struct.pack(f"<{len(tokens)}I", *(t.id for t in tokens))
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) >= REMEMBERED:  # the words met first are the frequent ones
            for rare in list(self)[REMEMBERED // 2:]:
                del self[rare]
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """Kept by the worker process, so that its next task finds the words encoded."""
    return WordIds(vocabulary)


def attention_cost(length: np.ndarray | int, linear: float = 1.0, quadratic: float = 1 / 2048):
    """Estimated cost of a piece: a part per token and a part per pair of tokens."""
    return linear * length + quadratic * length * length


def pack_shard(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of a shard.

    The sequences hold exactly the shard's tokens: full ones, then one for each
    binary digit of the rest, whose length is a power of two. Documents go in
    descending order to the cheapest sequence with room; one that fits nowhere
    whole is cut over the cheapest sequences that have room left.
    """
    total = int(lengths.sum())
    rest = total % capacity
    room = np.array([capacity] * (total // capacity) + [1 << b for b in range(rest.bit_length() - 1, -1, -1)
                                                        if rest >> b & 1], np.int64)
    size, cost, pieces = room.copy(), np.zeros(len(room)), []
    for doc in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[doc])
        while left:
            fits = room >= min(left, capacity)
            if not fits.any():
                fits = room > 0
            to = int(np.argmin(np.where(fits, cost, np.inf)))
            n = min(left, int(room[to]))
            pieces.append((int(doc), start, n, to, int(size[to] - room[to])))
            room[to] -= n
            cost[to] += attention_cost(n)
            start, left = start + n, left - n
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2,
                   shard_tokens: int = 3_000_000) -> DataFrame:
    """One row per piece of a document: where it starts in its document, where it
    lies in its sequence, and its token ids.

    A null text counts as empty and gives the end token alone; repeated rows are
    packed as often as they occur; other columns are ignored. Sequences have
    ``capacity`` tokens; the last ones of a shard have a power of two.
    """
    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = word_ids(vocabulary), np.array([end_id], "<u4").tobytes()
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
        names: list[int] = []
        ids: list[bytes] = []
        held = 0

        def shard() -> pd.DataFrame:
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            rows = pack_shard(lengths, capacity)
            return pd.DataFrame([(names[d], at, n, lengths[d], first + s, o, ids[d][4 * at: 4 * (at + n)])
                                 for d, at, n, s, o in rows],
                                columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for f in bounded(frames):
            for name, text in zip(f["doc_id"], f["text"]):
                names.append(name)
                ids.append(words.encode(text or "") + end)
                held += len(ids[-1]) // 4
                if held >= shard_tokens:
                    out = shard()
                    first = int(out["sequence_id"].max()) + 1
                    yield out
                    names, ids, held = [], [], 0
        if ids:
            yield shard()

    return docs.select("doc_id", "text").mapInPandas(packed, PIECE)
