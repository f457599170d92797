"""Data-quality checks on export lines: values outside the catalogue range, energy
values whose kJ and kcal disagree, and macro-nutrient mixes.

All checks are per-row column expressions: they run inside the scan's stage with
no shuffle, and their outputs can be written as quarantine and clean tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.functions.values import filled, is_present
from segmenta.operators.profiles import ranged_values
from segmenta.operators.vectors import dominant_name, l1_shares
from segmenta.spec import FeatureSpec

KJ_PER_KCAL = 4.184


def out_of_range_values(df: DataFrame, spec: FeatureSpec, keys: Sequence[str]) -> DataFrame:
    """One row per present value below its feature's min_valid or above its max_valid
    (bounds inclusive): keys, feature, value, min_valid, max_valid."""
    values = ranged_values(df, spec, keys)
    bad = (F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))
    return values.where(bad).select(*keys, "feature", "value", F.col("lo").alias("min_valid"),
                                    F.col("hi").alias("max_valid"))


def any_out_of_range(spec: FeatureSpec) -> Column:
    """True when any present feature value of the row lies outside its range."""
    flag = F.lit(False)
    for f in spec.features:
        lo, hi = spec.valid_range[f]
        x = F.col(f).cast("double")
        flag = flag | (is_present(x) & ((x < F.lit(lo)) | (x > F.lit(hi))))
    return flag


def energy_mismatches(df: DataFrame, keys: Sequence[str], tolerance: float = 0.05,
                      kj: str = "energy_kj_100g", kcal: str = "energy_kcal_100g") -> DataFrame:
    """Rows whose kJ energy differs from 4.184 x kcal by more than ``tolerance``
    of that expected value (or is non-zero when the expected value is 0)."""
    expected = F.col(kcal) * KJ_PER_KCAL
    rows = df.where(is_present(kj) & is_present(kcal))
    flagged = rows.where((F.abs(F.col(kj) - expected) > tolerance * expected)
                         | ((expected == 0) & (F.col(kj) != 0)))
    return flagged.select(*keys, F.col(kj).alias("kj"), F.col(kcal).alias("kcal"),
                          F.when(expected != 0, F.col(kj) / expected).alias("ratio"))


def macro_shares(df: DataFrame, columns: Sequence[str], names: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Each row's nutrient vector (null and NaN as 0) as shares of the sum of absolute
    values, with the name of the largest share (first in list order on ties; null
    for a zero vector). Negative values keep their sign."""
    short = [f"{n.removesuffix('_100g')}_share" for n in names]
    values = df.select(*keys, *[filled(c).alias(f"_v{i}") for i, c in enumerate(columns)])
    shares = values.select(*keys, *[s.alias(n) for s, n in zip(
        l1_shares([F.col(f"_v{i}") for i in range(len(columns))]), short)])
    return shares.select(*keys, *short, dominant_name([F.col(n) for n in short], names).alias("dominant"))


def macro_mix(df: DataFrame, columns: Sequence[str], names: Sequence[str], group_col: str) -> DataFrame:
    """Per group: row count, the element-wise sum of the nutrient vectors, its L1
    shares, the largest share and the name of the dominant nutrient."""
    short = [n.removesuffix("_100g") for n in names]
    sums = df.groupBy(F.col(group_col).alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        *[F.sum(filled(c)).alias(f"{s}_sum") for c, s in zip(columns, short)])
    shares = sums.select("category", "n", *[f"{s}_sum" for s in short],
                         *[x.alias(f"{s}_share") for x, s in zip(l1_shares([F.col(f"{s}_sum") for s in short]),
                                                                  short)])
    share_cols = [F.col(f"{s}_share") for s in short]
    top = share_cols[0]
    for c in share_cols[1:]:
        top = F.greatest(top, c)
    return shares.select("category", "n", *[f"{s}_sum" for s in short], *[f"{s}_share" for s in short],
                         top.alias("top_share"), dominant_name(share_cols, names).alias("dominant"))
