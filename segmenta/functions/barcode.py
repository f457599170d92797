"""EAN-13 barcode checks as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first twelve digits of an EAN-13 code, from the left.
EAN13_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3)


def strip_spaces(c: Column) -> Column:
    """The text without surrounding white space (tabs and line breaks included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def ean13_check_digit(code: Column) -> Column:
    """(10 - (weighted sum of the first 12 digits) mod 10) mod 10."""
    total = None
    for i, w in enumerate(EAN13_WEIGHTS):
        term = F.substring(code, i + 1, 1).cast("int") * w
        total = term if total is None else total + term
    return (F.lit(10) - total % 10) % 10


def ean13_status(code: Column) -> Column:
    """Null for a valid code; 'bad_format' unless exactly 13 ASCII digits;
    'bad_check_digit' when the 13th digit is not the check digit. Codes that lost
    leading zeros are bad_format: nothing is repaired."""
    well_formed = code.rlike(r"^[0-9]{13}$")
    check_ok = F.substring(code, 13, 1).cast("int") == ean13_check_digit(code)
    return (F.when(code.isNull() | ~well_formed, F.lit("bad_format"))
            .when(~check_ok, F.lit("bad_check_digit")))
