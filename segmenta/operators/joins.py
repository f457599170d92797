"""Join helpers: broadcast a side only after checking its size, and attach labels by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension table broadcast to every task must stay small. Beyond this many rows
# the join is left to the planner (sort-merge, with adaptive skew splitting).
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check runs a count limited to ``max_rows + 1`` rows, so it stops early on
    a large table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_clusters(df: DataFrame, labels: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Add the label columns of ``labels`` to the rows of ``df`` by key (left join).

    Labels travel with their rows by key, never by position.
    """
    return df.join(labels, on, "left")
