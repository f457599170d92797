"""Mix sources to target weights by repeating documents a random number of times.

A source that should make up a share ``w`` of the mix repeats its documents
``w * total / size`` times on average. Each document draws its own count from a
Poisson distribution with that mean, by inverting it at a number hashed from the
document, so a lost task draws the same counts again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.llm.storage import join_small, stored

MISSING = "(no source)"


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(mean: pd.Series) -> pd.Series:
    """Cumulative Poisson probabilities P(X <= 0), P(X <= 1), ... of each mean, up
    to where the tail no longer matters."""
    def steps(m: float) -> np.ndarray:
        k = np.arange(int(m + 12 * math.sqrt(m) + 20))
        if m <= 0:
            return np.ones(1)
        factorial = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
        return np.minimum(np.cumsum(np.exp(k * math.log(m) - m - factorial)), 1.0)
    return mean.map(steps)


def uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) hashed from the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7,
                     epochs: float = 1.0) -> DataFrame:
    """``source, rate``: mean repetitions that bring each source to its target.

    ``weights`` gives target shares (need not sum to 1; sources left out get 0).
    Without it a source weighs its size to the power ``flatten``, which lifts
    small sources. The mix has ``epochs`` times the characters of ``docs``. A null
    source is a source of its own.
    """
    sizes = (docs.groupBy(F.coalesce("source", F.lit(MISSING)).alias("source"))
             .agg(F.sum(F.length(F.coalesce("text", F.lit("")))).cast("double").alias("size")))
    if weights is None:
        weight = F.pow("size", F.lit(flatten))
    else:
        table = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))]) if weights else None
        weight = F.coalesce(F.try_element_at(table, F.col("source")), F.lit(0.0)) if weights else F.lit(0.0)
    sizes = sizes.withColumn("weight", weight)
    whole = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return sizes.join(F.broadcast(whole)).select("source", F.coalesce(F.try_divide(
        F.col("weight") * F.col("all_size") * epochs, F.col("all_weight") * F.col("size")), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7,
                epochs: float = 1.0, seed: int = 42) -> DataFrame:
    """The columns of ``docs`` for every repetition of every document, in random order.

    Rows need ``doc_id``, ``source`` and ``text``. Rows that share doc_id and text
    repeat equally often. An empty source (no characters) keeps no rows, as
    repeating it cannot bring it to any weight. An empty table stays empty.
    """
    rates = stored(repetition_rates(docs, weights, flatten, epochs).select("source", poisson_steps("rate").alias("steps")))
    drawn = (join_small(docs.select(F.struct("*").alias("doc"), F.coalesce("source", F.lit(MISSING)).alias("source"),
                                    uniform(seed, "doc_id", "text").alias("draw")), rates, "source")
             .select("doc", F.size(F.filter("steps", lambda p: p <= F.col("draw"))).alias("times")))
    copies = (drawn.filter("times > 0")
              .select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "doc.text", "copy")))
    return copies.repartition("place").sortWithinPartitions("place").select("doc.*")
