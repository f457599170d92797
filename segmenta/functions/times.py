"""Time expressions that accept both timestamp flavours.

Catalogue times are stored without a time zone and mean UTC; sessions run with
``spark.sql.session.timeZone=UTC``, so a cast to ``timestamp`` keeps the instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(c.cast("timestamp"))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    diff = epoch_micros(end) - epoch_micros(start)
    return F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(-F.floor(-diff / 1_000_000)).cast("bigint")
