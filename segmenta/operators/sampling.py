"""Row limits, rebalancing, train/test splits and stratified samples.

All of these are per-row decisions (a hash or a seeded random draw) evaluated
inside the scan's stage: no shuffle, no counting pass and no driver round trip.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Deal the rows over ``n`` partitions, by a hash of ``keys`` if given; contents are unchanged."""
    return df.repartition(n, *keys)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, or any ``n`` rows without one."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def keyed_hash_bucket(key: Column, seed: int = 42, buckets: int = 10_000) -> Column:
    """Bucket of a key: the first 8 hex digits of md5('<seed>:' || key), read as an
    unsigned integer, modulo ``buckets``. Stable across runs and partitionings."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def keyed_split_label(key: Column, train_fraction: float = 0.7, seed: int = 42) -> Column:
    """'train' or 'test' by a hash of the key: every row of a key lands on the same side."""
    return F.when(keyed_hash_bucket(key, seed) < int(round(train_fraction * 10_000)), F.lit("train")) \
        .otherwise(F.lit("test"))


def keyed_split(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 42):
    """Disjoint (train, test) frames chosen by a hash of ``key``."""
    label = keyed_split_label(F.col(key), train_fraction, seed)
    return df.where(label == "train"), df.where(label == "test")


def random_split_label(df: DataFrame, train_weight: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``split``: each row independently 'train' with probability ``train_weight``."""
    return df.withColumn("split", F.when(F.rand(seed) < train_weight, F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 42,
                 keys: Sequence[str] = ("file_id", "line_no")) -> list[DataFrame]:
    """Disjoint parts of about the given weights that cover every row.

    A row's part follows from a seeded hash of its ``keys`` (of all columns, if it lacks
    them), so it is the same however the rows are partitioned.
    """
    keys = keys if set(keys) <= set(df.columns) else df.columns
    draw = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1_000_000)) / F.lit(1_000_000 / sum(weights))
    limits = [sum(weights[:i]) for i in range(len(weights))] + [float("inf")]
    return [df.where((draw >= low) & (draw < high)) for low, high in zip(limits, limits[1:])]


def stratified_sample(df: DataFrame, stratum: str, fraction: float = 0.1, seed: int = 42,
                      fractions: Mapping[object, float] | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability (``fraction``
    unless ``fractions`` names the stratum); a null stratum is a stratum of its own."""
    p = F.lit(float(fraction))
    for value, f in (fractions or {}).items():
        match = F.col(stratum).isNull() if value is None else (F.col(stratum) == F.lit(value))
        p = F.when(match, F.lit(float(f))).otherwise(p)
    return df.where(F.rand(seed) < p)
