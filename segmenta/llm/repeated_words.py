"""Cut passages of many words that occur more than once in a corpus.

A text is written as the hashes of its words, eight bytes each. A run of words repeats
exactly where its hashes do, whatever white space lies between the words, so the search
for repeated byte strings finds it. A string that starts within a hash repeats only along
with the whole words around it.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.llm.repeated_passages import encoded, repeated_passages, with_remaining
from segmenta.llm.storage import join_small, stored
from segmenta.llm.words import split_words

HASH_BYTES = 8


def word_hashes(texts: Iterable[str | None]) -> list[bytes]:
    """The hashes of the words of each text, one after the other."""
    w = split_words(list(texts))
    data, ends = w.hashes.tobytes(), np.cumsum(w.count()) * HASH_BYTES
    return [data[a:b] for a, b in zip([0, *ends], ends)]


@F.pandas_udf(T.BinaryType())
def without_words(text: pd.Series, cuts: pd.Series) -> pd.Series:
    """The UTF-8 bytes of each text without the words whose hashes ``cuts`` covers, and
    without the white space behind them."""
    def kept(t: str | None, ranges) -> bytes:
        data = encoded(t)
        if ranges is None:
            return data
        starts, at, parts = [*split_words([t]).starts, len(data)], 0, []
        for r in ranges:
            parts.append(data[at: starts[-(-r["start"] // HASH_BYTES)]])
            at = starts[r["end"] // HASH_BYTES]
        return b"".join([*parts, data[at:]])
    return pd.Series([kept(t, c) for t, c in zip(text, cuts)])


def without_repeated_runs(docs: DataFrame, count: int = 51) -> DataFrame:
    """The rows of ``docs`` with ``text``, and ``n_chars``, of what no run of ``count`` words
    covers that also starts anywhere else in ``docs``.

    Words are split at white space, which may differ between the places. Rows need no id:
    texts are named by their hash. A null text becomes empty, texts of fewer words stay as
    they are, and an empty table stays empty.
    """
    name = F.xxhash64("text").alias("doc_id")
    cuts = stored(repeated_passages(docs.select(name, "text"), count * HASH_BYTES, word_hashes))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("doc_id", F.xxhash64("doc.text"))
    return with_remaining(join_small(rows, cuts, "doc_id", "left").withColumn("kept", without_words("doc.text", "cuts")))
