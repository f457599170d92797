"""Ordered sequences within a key that stay balanced when one key is hot.

A plain window partitioned by the key sends every row of a key to one task; a
key holding a third of the table would then stall one task. Here each key's
rows are first cut into chunks of a monotone, time-like column. A small summary
per (key, chunk) gives each chunk its row offset and the rows just before and
after it; the big rows are then windowed per (key, chunk), which spreads a hot
key over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunk_of(value: Column, width: float) -> Column:
    """Chunk number of a numeric or timestamp value: floor(value / width)."""
    if isinstance(width, (int, float)) and width <= 0:
        raise ValueError("chunk width must be positive")
    return F.floor(value.cast("double") / F.lit(float(width))).cast("bigint")


def with_neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                    carry: Sequence[str]) -> DataFrame:
    """Add, for every row, its 1-based position ``_seq`` within its key in ``order``
    order, and structs ``_prev`` / ``_next`` holding the ``carry`` columns of the
    rows just before and after it within the key (null at either end).

    ``order`` must be a total order within a key and ``chunk`` must never
    decrease along it (a floor of the leading order column, for example).
    """
    keys, order, carry = list(keys), list(order), list(carry)
    marked = df.withColumn("_chunk", chunk)
    entry = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                     F.struct(*carry).alias("c"))
    summary = (marked.groupBy(*keys, "_chunk")
               .agg(F.count(F.lit(1)).alias("_cnt"), F.min(entry).alias("_first"), F.max(entry).alias("_last")))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.select(
        *keys, "_chunk",
        F.coalesce(F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         .alias("_offset"),
        F.lag("_last").over(across).getField("c").alias("_prev_chunk"),
        F.lead("_first").over(across).getField("c").alias("_next_chunk"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    joined = marked.join(summary, [*keys, "_chunk"])
    row = F.struct(*carry)
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.row_number().over(within)).alias("_seq"),
        F.coalesce(F.lag(row).over(within), F.col("_prev_chunk")).alias("_prev"),
        F.coalesce(F.lead(row).over(within), F.col("_next_chunk")).alias("_next"))
