"""Projection and cleaning: rename, select, fill, cast and build the feature mart.

Every operator here is a single ``select`` of column expressions, so the whole
cleaning step stays inside one whole-stage-codegen span and the Parquet scan
reads only the listed columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.functions.values import filled
from segmenta.spec import FeatureSpec


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a map; entries naming absent columns are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_features(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Keep ``keys`` then ``columns`` in list order; a missing column is an error."""
    missing = [c for c in (*keys, *columns) if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*keys, *columns)


def fill_missing(df: DataFrame, columns: Iterable[str], value: float = 0) -> DataFrame:
    """Replace null and NaN by ``value`` in the numeric ``columns``; others are refused.

    Integer columns stay integers; keys are never touched unless listed.
    """
    columns = list(columns)
    types = dict(df.dtypes)
    bad = [c for c in columns if types[c] in ("string", "binary", "boolean")]
    if bad:
        raise TypeError(f"cannot fill non-numeric feature columns: {bad}")
    exprs = []
    for name in df.columns:
        if name not in columns:
            exprs.append(F.col(name))
        elif types[name] in ("float", "double"):
            exprs.append(filled(name, float(value)).cast(types[name]).alias(name))
        else:
            exprs.append(F.coalesce(F.col(name), F.lit(value).cast(types[name])).alias(name))
    return df.select(*exprs)


def to_storage_types(df: DataFrame, float32: bool = False) -> DataFrame:
    """Coerce columns to warehouse types: integers to bigint, floating values to
    double (or 32-bit float when ``float32``), text stays text."""
    exprs = []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            exprs.append(F.col(f.name).cast("bigint").alias(f.name))
        elif isinstance(t, (T.FloatType, T.DoubleType, T.DecimalType)):
            exprs.append(F.col(f.name).cast("float" if float32 else "double").alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name the columns of a fetched table by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def build_mart(df: DataFrame, spec: FeatureSpec, keys: Sequence[str] = ()) -> DataFrame:
    """The feature mart: ``keys`` followed by every spec feature in vector order,
    cast to its declared type with null and NaN replaced by the spec's fill value.

    Rows are kept as they are, repeats included: every row counts in later
    statistics, exactly as delivered.
    """
    renamed = rename_columns(df, spec.rename_map)
    exprs = [F.col(k) for k in keys]
    for f in spec.features:
        if spec.value_types.get(f) == "bigint":
            exprs.append(F.coalesce(F.col(f).cast("bigint"), F.lit(int(spec.fill_value))).alias(f))
        else:
            exprs.append(filled(F.col(f), spec.fill_value).alias(f))
    return renamed.select(*exprs)
