"""Text keys for matching names typed by different people.

Spark SQL has no Unicode compatibility normalisation, so the two keys below use a
small vectorised (Arrow-batched) pandas UDF; everything else is built-in.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _key_udf(collapse: bool):
    """A pandas UDF computing text keys. It is built as a closure so that it is
    shipped to the Python workers by value, with no need to install this
    package on every executor."""
    spaces = re.compile(r"\s+")

    def keys(values: pd.Series) -> pd.Series:
        def one(value: str) -> str:
            out = unicodedata.normalize("NFKC", value)
            if collapse:
                out = spaces.sub(" ", out)
            return out.strip().casefold()
        return values.map(one, na_action="ignore")

    return pandas_udf(keys, T.StringType())


_piece_key = _key_udf(False)
_name_key = _key_udf(True)


def piece_key(c: Column) -> Column:
    """NFKC-normalised, trimmed and case-folded text (a brand or tag piece)."""
    return _piece_key(c)


def name_key(c: Column) -> Column:
    """NFKC-normalised, case-folded text with runs of white space collapsed to one
    space and the ends trimmed (a product name)."""
    return _name_key(c)


def simple_key(c: Column) -> Column:
    """Trimmed, lower-cased text: the matching rule for account names and tags."""
    return F.lower(F.trim(c))


def split_pieces(c: Column, sep: str = ",") -> Column:
    """The pieces of a separated list as an array (empty for a null list)."""
    return F.coalesce(F.split(c, sep), F.array().cast("array<string>"))
