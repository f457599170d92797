"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.session import checkpoint_dir

BROADCAST_ROWS = 1_000_000
HOT_ROWS = 10_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.
    It cuts the lineage, and a lost executor takes nothing with it."""
    path = f"{checkpoint_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(df: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join with a stored table that is broadcast only while it has at most
    ``BROADCAST_ROWS`` rows; beyond that both sides are shuffled. Its rows must
    be narrow."""
    return df.join(F.broadcast(small) if small.count() <= BROADCAST_ROWS else small, on, how)


def hot_keys(counts: DataFrame, rows: str = "count") -> DataFrame:
    """The rows of ``counts`` (one for each key, with its number of rows) whose key is too
    frequent for one task. There are fewer than ``BROADCAST_ROWS`` of them, as each stands
    for more than that part of all rows, so they can always be broadcast."""
    total = counts.agg(F.sum(rows)).first()[0] or 0
    return counts.filter(F.col(rows) > max(HOT_ROWS, total // BROADCAST_ROWS))


def join_counted(df: DataFrame, counts: DataFrame, on: list[str], rows: str = "count") -> DataFrame:
    """Join a stored table with ``counts``, also stored: one row for each key wanted, with the
    key's number of rows in ``df``. Rows of hot keys stay where they are."""
    hot = hot_keys(counts, rows)
    others = df.join(F.broadcast(hot.select(on)), on, "left_anti").join(counts, on)
    return df.join(F.broadcast(hot), on).unionByName(others)
