"""Feature vectors: assembling, scaling to unit variance, L1 normalising, maxima.

Scaling follows the classic unit-variance rule without centring: each feature is
multiplied by 1 / (sample standard deviation), and a constant feature becomes 0.
Keeping zeros at zero keeps sparse rows sparse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assembler(columns: Sequence[str], output: str = "raw_features") -> VectorAssembler:
    """Packs numeric columns into one vector of doubles; a null value is an error."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error")


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Pack numeric columns into one vector of doubles; a null value is an error."""
    return assembler(columns, output).transform(df)


def array_features(columns: Sequence[str]) -> Column:
    """The listed columns as one ``array<double>`` column."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def as_vector(array_col: Column | str) -> Column:
    """An ``array<double>`` as an ML vector (MLlib rejects plain arrays)."""
    return array_to_vector(array_col)


def standardize(df: DataFrame, input_col: str = "features", output_col: str = "standardized"):
    """Fit a unit-variance scaler (no centring) and apply it; returns (frame, model)."""
    model = StandardScaler(inputCol=input_col, outputCol=output_col,
                           withMean=False, withStd=True).fit(df)
    return model.transform(df), model


def scale_factors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: position, feature, n, stddev (sample; null when n < 2) and
    scale = 1 / stddev, or 0 when the deviation is 0 or undefined.

    The columns are packed into one vector and summarised by a single MLlib
    ``Summarizer`` aggregate, one pass with map-side merging.
    """
    packed = df.select(as_vector(array_features(columns)).alias("_v"))
    stats = packed.select(Summarizer.metrics("count", "variance").summary(F.col("_v")).alias("s"))
    var = vector_to_array(F.col("s.variance"))
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                                 F.sqrt(var[i]).alias("stddev"))
                        for i, c in enumerate(columns)])
    long = stats.select(F.col("s.count").alias("n"), F.inline(entries))
    sd = F.when(F.col("n") >= 2, F.col("stddev"))
    return long.select(
        F.col("position").cast("int").alias("position"), "feature",
        F.col("n").cast("bigint").alias("n"),
        sd.alias("stddev"),
        F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(F.lit(1.0) / sd).alias("scale"))


def collect_scales(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """The scale factor of each column, in column order (a model-sized result)."""
    rows = scale_factors(df, columns).orderBy("position").collect()
    return [float(r["scale"]) for r in rows]


def scaled_columns(df: DataFrame, columns: Sequence[str], scales: Sequence[float],
                   keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns followed by each feature multiplied by its scale factor."""
    return df.select(*keep, *[(F.col(c).cast("double") * F.lit(float(s))).alias(c)
                              for c, s in zip(columns, scales)])


def normalize_l1(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Divide each vector by the sum of its absolute values; a zero vector is unchanged."""
    return Normalizer(inputCol=input_col, outputCol=output_col, p=1.0).transform(df)


def l1_shares(values: Sequence[Column]) -> list[Column]:
    """Each value divided by the sum of absolute values; all 0 when that sum is 0."""
    total = sum((F.abs(v) for v in values[1:]), F.abs(values[0]))
    return [F.when(total == 0, F.lit(0.0)).otherwise(v / total) for v in values]


def vector_max(vector_col: Column | str) -> Column:
    """The largest component of an ML vector."""
    return F.array_max(vector_to_array(vector_col))


def dominant_name(values: Sequence[Column], names: Sequence[str]) -> Column:
    """Name of the largest value, the first in list order on ties; null when all are 0."""
    best = values[0]
    for v in values[1:]:
        best = F.greatest(best, v)
    pick = F.lit(None).cast("string")
    for v, n in reversed(list(zip(values, names))):
        pick = F.when(v == best, F.lit(n)).otherwise(pick)
    all_zero = F.lit(True)
    for v in values:
        all_zero = all_zero & (v == 0)
    return F.when(all_zero, F.lit(None).cast("string")).otherwise(pick)
