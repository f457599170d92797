"""Column expressions for missing values and typed-in numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True when a value is neither null nor NaN (NaN only exists for floating types)."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column | str) -> Column:
    """The value, or null when it is null or NaN."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def filled(c: Column | str, value: float = 0.0) -> Column:
    """The value, with null and NaN replaced by ``value``."""
    c = col_of(c)
    return F.coalesce(F.nanvl(c.cast("double"), F.lit(value)), F.lit(value))


# Typed-in numbers: optional sign, digits with at most one dot, e.g. "-1.5", "3.", ".5".
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_typed_number(text: Column | str) -> Column:
    """Parse a number as typed by a person: trimmed, one trailing unit ``g`` (with an
    optional space before it) removed, a single decimal comma read as a dot.

    Returns null when the rest is not an optionally signed decimal number, so
    ``NA``, an empty string or ``< 3`` give null.
    """
    t = F.trim(col_of(text))
    t = F.regexp_replace(t, r" ?g$", "")
    t = F.when(F.length(t) - F.length(F.regexp_replace(t, ",", "")) == 1,
               F.regexp_replace(t, ",", ".")).otherwise(t)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
