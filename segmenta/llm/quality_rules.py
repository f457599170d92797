"""Reject texts whose statistics lie far from those of their language and source.

Centre and spread come from a minimum-covariance-determinant estimate: the mean and
covariance of the most central part of each group, found by repeated aggregation
over all rows. Junk in a group therefore does not widen what the group accepts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.storage import join_small, stored
from segmenta.llm.words import bounded, mixed, split_words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Spread that each transformed statistic has at least, besides what the group shows.
LEAST_SPREAD = (0.12, 0.5, 0.5, 0.9)
GROUP = ["lang_key", "source_key"]


def text_counts(texts: list[str | None]) -> pd.DataFrame:
    """The columns ``COUNTS`` for each text; null counts as empty."""
    w = split_words(texts)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[[*w.begins, len(w.data)]])
    inside = np.zeros(len(w.data) + 1, np.int8)
    inside[w.starts], inside[w.ends] = 1, -1
    starts_char = (w.data & 0xC0) != 0x80

    first, window = w.windows(5)
    own = mixed(window + w.text[first].astype(np.uint64))
    _, group, times = np.unique(own, return_inverse=True, return_counts=True)
    edge = np.zeros(len(w.text) + 1, np.int64)
    again = first[times[group] > 1]
    np.add.at(edge, again, 1)
    np.add.at(edge, np.minimum(again + 5, len(w.text)), -1)
    repeated = np.cumsum(edge[:-1]) > 0

    line_ends = np.flatnonzero(w.data == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1]) if len(line_ends) else line_ends
    line_text = np.searchsorted(w.begins, line_starts, "right") - 1
    has_word = np.searchsorted(w.starts, line_ends) > np.searchsorted(w.starts, line_starts)
    lines = mixed(w.ranges(line_starts, line_ends) + line_text.astype(np.uint64))[has_word]
    _, earliest = np.unique(lines, return_index=True)
    later = np.ones(len(lines), bool)
    later[earliest] = False
    return pd.DataFrame({"n_words": w.count(), "word_chars": total((np.cumsum(inside[:-1]) > 0) & starts_char),
                         "n_symbols": total(SYMBOLS[w.data]),
                         "n_dup_lines": np.bincount(line_text[has_word][later], minlength=w.n),
                         "n_repeat_words": np.bincount(w.text[repeated], minlength=w.n)})


def count_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the columns ``COUNTS`` of every row."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in bounded(frames):
            yield pd.concat([f[["doc_id", "lang", "source"]].reset_index(drop=True), text_counts(list(f["text"]))], axis=1)

    return docs.select("doc_id", "lang", "source", "text").mapInPandas(
        counted, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def statistics() -> list[Column]:
    """Transformed statistics: word length, and the shares of symbols, repeated lines
    and repeated words. Adding a few typical words damps the noise of short texts."""
    n = F.col("n_words") + 20
    share = lambda c, of: F.log1p(100 * F.col(c) / of)
    return [F.log((F.col("word_chars") + 110) / n), share("n_symbols", n), share("n_dup_lines", F.sqrt(n)),
            share("n_repeat_words", n)]


def _inverted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Means and second moments of each group -> centre and inverse covariance."""
    d = len(LEAST_SPREAD)
    for f in frames:
        out = []
        for lang, source, moments in zip(f["lang_key"], f["source_key"], f["moments"]):
            mean, second = np.array(moments[:d]), np.array(moments[d:]).reshape(d, d)
            out.append((lang, source, mean, np.linalg.inv(second - np.outer(mean, mean) + np.diag(np.square(LEAST_SPREAD))).ravel()))
        yield pd.DataFrame(out, columns=[*GROUP, "centre", "inverse"])


def robust_distance(counts: DataFrame, central: float = 0.75, rounds: int = 4, prior_rows: int = 100) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each row from its group.

    A group is a language and source. Each round keeps the ``central`` part of every
    group by the last distance and estimates mean and covariance anew. An estimate
    counts its language as ``prior_rows`` further rows, and the language counts the whole
    table so. A few rows thus say little about their own spread and a large group is
    judged by itself, with no size at which one turns into the other. ``counts`` should
    be a stored table, as it is read once for each round.
    """
    d = len(LEAST_SPREAD)
    name = lambda column: F.coalesce(F.col(column), F.lit("\x1e")).alias(f"{column}_key")
    rows = counts.select("*", name("lang"), name("source"), F.array(*statistics()).alias("x"))

    def estimated(part: DataFrame) -> DataFrame:
        x = [F.col("x")[i] for i in range(d)]
        moments = [*x, *(a * b for a in x for b in x)]
        total = lambda values: [F.sum(v).alias(f"m{i}") for i, v in enumerate(values)]
        sums = stored(part.groupBy(*GROUP).agg(F.count("*").alias("n"), *total(moments)))
        columns = [f"m{i}" for i in range(len(moments))]
        n, *all_rows = sums.agg(F.sum("n"), *total(columns)).first()
        language = sums.groupBy("lang_key").agg(F.sum("n").alias("n"), *total(columns)).select("lang_key", F.array(*[
            (F.col(c) + prior_rows * (m / n if n else 0.0)) / (F.col("n") + prior_rows) for c, m in zip(columns, all_rows)]).alias("language"))
        own = [(F.col(c) + prior_rows * F.col("language")[i]) / (F.col("n") + prior_rows) for i, c in enumerate(columns)]
        return stored(join_small(sums, stored(language), "lang_key").select(*GROUP, F.array(*own).alias("moments"))
                      .mapInPandas(_inverted, "lang_key string, source_key string, centre array<double>, inverse array<double>"))

    def measured(model: DataFrame) -> DataFrame:
        gap = [F.col("x")[i] - F.col("centre")[i] for i in range(d)]
        total = sum((F.col("inverse")[i * d + j] * gap[i] * gap[j] for i in range(d) for j in range(d)), F.lit(0.0))
        return join_small(rows, model, GROUP).withColumn("distance", total).drop("centre", "inverse")

    middle = [F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(d)]
    plain = np.diag(1 / np.square(LEAST_SPREAD)).ravel()
    model = stored(rows.groupBy(*GROUP).agg(F.array(*middle).alias("centre"))
                   .withColumn("inverse", F.array(*[F.lit(float(v)) for v in plain])))
    for _ in range(rounds):
        now = measured(model)
        limit = stored(now.groupBy(*GROUP).agg(F.percentile_approx("distance", central, 1000).alias("limit")))
        model = estimated(join_small(now, limit, GROUP).filter("distance <= limit"))
    return measured(model).drop(*GROUP, "x")


def apply_quality_rules(docs: DataFrame, cutoff: float = 30.0) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``distance`` and ``kept`` of every row.

    A text fails the base rules with fewer than 10 words, or when repeated five-word
    runs cover over a fifth of it. Of the others, those farther than ``cutoff`` from
    their group are rejected. Null language and source form groups of their own, a
    null text counts as empty, repeated rows are each judged. An empty table gives
    an empty table.
    """
    counts = stored(count_texts(docs).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    return (robust_distance(counts).drop("lang", "source")
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= cutoff)))
