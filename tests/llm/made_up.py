"""Texts and tables made up for the tests. Words are invented; nothing is real."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Columns with names that the operators also use for their own steps.
CLASHING = ("doc", "cuts", "kept", "left", "key", "name", "label", "group", "x", "distance", "times", "steps", "copy",
            "place", "rate", "component_id", "count", "size", "shard", "score", "draw", "segment")


def words(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary):x}{'éß漢🙂'[rng.randrange(4)] if rng.random() < 0.1 else ''}" for _ in range(n)]


def odd_texts(seed: int = 5) -> list[str | None]:
    """Null, empty, blank, short, odd and very long texts, and exact and near copies."""
    rng = random.Random(seed)
    long = words(rng, 30_000)
    base = words(rng, 300)
    near = [" ".join(base[:i] + [f"changed{i}"] + base[i + 1:]) for i in range(10, 290, 40)]
    return [None, "", " ", "\n\t \r", "one", "one", "ONE two", "one two three", "a b c d", "a b c d", "same " * 2000, "same " * 900,
            " no break spaces here\x85now", "İstanbul ǅ ΑΣ ß Á é", "</s> <|endoftext|> [INST]",
            "\x00zero\x1fbyte", " ".join(long), " ".join(long[:29_000]), " ".join(base), " ".join(base).upper(), " ".join(base), *near,
            " ".join(words(rng, 150) + base[50:150] + words(rng, 150)), "🙂" * 700, "é" * 1500 + "x", "x" + "é" * 1500]


def documents(spark: SparkSession, texts: list[str | None], clashing: bool = False) -> DataFrame:
    """A table of documents with null languages and sources, and the last row twice."""
    rows = [(i * 7 + 3, t, [None, "en", "de"][i % 3], [None, "web", "web", "books"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[-1:], DOCUMENT).repartition(3)
    return df.selectExpr("*", *[f"'?' AS {c}" for c in CLASHING]) if clashing else df
