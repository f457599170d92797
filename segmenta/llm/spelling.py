"""Group the spelling variants of a vocabulary around their most frequent forms.

Two words are near if one inserted, deleted or replaced letter turns one into the other. To
find them without comparing all words, letters are first reduced to a few symbols. Near
words then have reduced words that are equal or one edit apart, and over so small an
alphabet all reduced words one edit away can be listed: about 16 for each letter. They are
joined with the reduced words of the vocabulary, and what meets is compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.llm.repeated_lines import LOWER, UPPER
from segmenta.llm.storage import stored
from segmenta.llm.words import RangeHash, bounded, mixed

LETTERS = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 8
STEP = 50_000  # letters edited at once, so that memory doesn't depend on the length of a word


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of letters in each text, with A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


class Reduced:
    """The reduced words of ``words`` as hashes that change with each edit in constant time:
    a word is the sum of its symbols' values, each times a power that stands for its place."""

    def __init__(self, words: pd.Series):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.values = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
        symbols = self.values[(mixed(letters) % np.uint64(SYMBOLS)).astype(np.int64)]
        self.lengths = words.str.len().to_numpy(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        ranges = RangeHash(symbols)
        self.sums, (self.powers, self.inverse) = ranges.sums, ranges.powers
        self.symbols = np.append(symbols, np.uint64(0))
        self.totals = self._between(self.starts, self.starts + self.lengths)

    def _between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    @staticmethod
    def _key(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mixed(sums + lengths.astype(np.uint64)).astype(np.uint32).view(np.int32)

    def keys(self) -> np.ndarray:
        """Key of each reduced word."""
        return self._key(self.totals, self.lengths)

    def edited(self) -> Iterator[pd.DataFrame]:
        """``row, key`` of each reduced word at most one edit away from that of word ``row``."""
        slots = self.lengths + 1  # before each letter and at the end
        first = np.cumsum(slots) - slots
        for low in range(0, int(slots.sum()), STEP):
            slot = np.arange(low, min(low + STEP, slots.sum()))
            row = np.searchsorted(first, slot, "right") - 1
            place = slot - first[row]
            at, n, total = self.starts[row] + place, self.lengths[row], self.totals[row]
            before, power = self._between(self.starts[row], at), self.powers[place]
            letter, behind = self.symbols[at] * power, total - before
            inside = place < n
            found = [(row[inside], self._key(before + (behind - letter) * self.inverse[1], n - 1)[inside])]
            for value in self.values:
                found += [(row, self._key(before + value * power + behind * self.powers[1], n + 1)),
                          (row[inside], self._key(total - letter + value * power, n)[inside])]
            rows, keys = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({"row": rows, "key": keys}).drop_duplicates()


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    low, high = 0, min(len(a), len(b))  # their common beginning has at least and at most so many letters
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a[low + (len(a) >= len(b)):] == b[low + (len(b) >= len(a)):]


@F.pandas_udf(T.BooleanType())
def are_near(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([one_edit_apart(x, y) for x, y in zip(a, b)], dtype=bool)


def _own_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in bounded(frames, "word"):
        yield f.assign(key=Reduced(f["word"]).keys())


def _near_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in bounded(frames, "word"):
        for keys in Reduced(f["word"]).edited():
            yield pd.DataFrame({"name": f["name"].to_numpy()[keys["row"]], "key": keys["key"]}, dtype=np.int32)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for each ordered pair of near words in ``vocabulary`` (``word, n``).

    There are many edits, so they carry only a short hash of their word. Words that share it
    are told apart when the letters are compared, as are reduced words that share a key.
    Here and below joins are merge joins: a vocabulary may pass for small by the size of its
    file, but would fill the memory of the driver if it were broadcast from there.
    """
    named = vocabulary.select("word", "n", F.hash("word").alias("name"))
    own = vocabulary.mapInPandas(_own_keys, "word string, n long, key int").toDF("near", "near_n", "key")
    edits = named.select("word", "name").mapInPandas(_near_keys, "name int, key int")
    met = edits.join(own.hint("merge"), "key").select("name", "near", "near_n").join(named.hint("merge"), "name")
    return met.filter(are_near("word", "near")).select("word", "n", "near", "near_n").distinct()


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root``: where the chain ``word, form`` ends that starts at each word. Every
    round doubles the part of the chain that is behind; ``steps`` is the length of the longest."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        roots = stored(roots)
        further = roots.toDF("root", "further")
        roots = roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word of a table of ``word``s,
    one row for each occurrence.

    Words need ``least_length`` characters and ``least_count`` occurrences (``n``). ``form``
    is the most frequent near word, the first in code-point order among equals, if it is at
    least ``ratio`` (over 1) times as frequent as the word, else null. ``root`` is where the
    forms of forms end: the word itself if it has none. ``n_near`` counts near words. Null
    words don't count, and an empty table gives an empty table.
    """
    vocabulary = stored(words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                        .filter(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(vocabulary).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    largest = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = last_forms(near.filter("form IS NOT NULL"), int(math.log(largest, ratio)) + 1)
    return (vocabulary.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
