"""Jobs that need every value in order: how far a new delivery has drifted from earlier ones, and
the threshold curves of the nutrition-grade classifier.

Both count how many rows lie on one side of each value. Equal values are counted first, then
dealt over the tasks by range. Each range has its own running sums, to which the totals of the
ranges before it are added, so no task holds all values of a feature or grade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.functions.values import is_present
from segmenta.plans import classification
from segmenta.sources import catalog
from segmenta.sources.tables import write_new

RANGE_ROWS = 1_000_000  # distinct values of a range


def running_sums(counts: DataFrame, key: str, order: str, columns: Sequence[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """``counts`` with ``<column>_until``, the sum of a column over the key's rows up to and including
    this one in ascending ``order``, and ``<column>_all``, the sum over all of them.

    ``key`` and ``order`` together must be unique, and neither null."""
    spark = counts.sparkSession
    counts = write_new(counts, catalog.new_folder(spark, "counts"))
    ranges = counts.count() // range_rows + 1
    placed = write_new(counts.repartitionByRange(ranges, key, order).withColumn("_range", F.spark_partition_id()), catalog.new_folder(spark, "ranges"))
    totals = placed.groupBy(key, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    ranges_of_key = Window.partitionBy(key)
    before = totals.select(key, "_range", *[(F.sum(f"_{c}").over(ranges_of_key.orderBy("_range")) - F.col(f"_{c}")).alias(f"_before_{c}") for c in columns],
                           *[F.sum(f"_{c}").over(ranges_of_key).alias(f"{c}_all") for c in columns])
    within = Window.partitionBy(key, "_range").orderBy(order)
    return placed.join(before, [key, "_range"]).select(
        *counts.columns, *[(F.sum(c).over(within) + F.col(f"_before_{c}")).alias(f"{c}_until") for c in columns], *[f"{c}_all" for c in columns])


def drift(rows: DataFrame, features: Sequence[str], is_new: str) -> DataFrame:
    """``feature, earlier_filled, new_filled, distance`` for each feature: the shares of rows that
    have a value (neither null nor NaN), and the two-sample Kolmogorov-Smirnov distance between
    the values of both sides. A share is null without rows, a distance if a side has no value."""
    sides = [F.sum(F.when(side, 1).otherwise(0)) for side in (~F.col(is_new), F.col(is_new))]
    sizes = rows.agg(*[F.coalesce(s, F.lit(0)).alias(n) for s, n in zip(sides, ("earlier_rows", "new_rows"))])
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    values = rows.select(is_new, F.inline(entries)).where(is_present("value"))
    counts = values.groupBy("feature", "value").agg(*[s.alias(n) for s, n in zip(sides, ("earlier", "new"))])
    placed = running_sums(counts, "feature", "value", ["earlier", "new"])
    gap = F.abs(F.try_divide("earlier_until", "earlier_all") - F.try_divide("new_until", "new_all"))
    found = placed.groupBy("feature").agg(F.max(gap).alias("distance"), F.first("earlier_all").alias("earlier"), F.first("new_all").alias("new"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")

    def filled(side: str):
        return F.try_divide(F.coalesce(side, F.lit(0)), f"{side}_rows").alias(f"{side}_filled")

    return names.join(found, "feature", "left").join(F.broadcast(sizes)).select("feature", filled("earlier"), filled("new"), "distance")


def new_delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of the newest export file lies from all earlier files, to decide
    whether the models need a new fit."""
    export = catalog.export(spark, tables_dir)
    newest = export.agg(F.max("file_id")).first()[0]
    rows = export.withColumn("_is_new", F.col("file_id") == F.lit(newest))
    return drift(rows, catalog.feature_spec(spark, tables_dir).features, "_is_new")


def threshold_curves(scored: DataFrame, key: str, score: str, positive: str, **options) -> DataFrame:
    """For each key and distinct score, the rows that score at least as much: ``true_positives``
    and ``false_positives``, and their shares of all positive and all other rows of the key."""
    hits = F.sum(F.when(F.col(positive), 1).otherwise(0))
    counts = (scored.groupBy(key, F.col(score).alias("threshold")).agg(hits.alias("hits"), (F.count("*") - hits).alias("others"))
              .withColumn("_falling", -F.col("threshold")))
    placed = running_sums(counts, key, "_falling", ["hits", "others"], **options)
    return placed.select(key, "threshold", F.col("hits_until").alias("true_positives"), F.col("others_until").alias("false_positives"),
                         F.try_divide("hits_until", "hits_all").alias("true_positive_rate"),
                         F.try_divide("others_until", "others_all").alias("false_positive_rate"))


def grade_threshold_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many right and wrong test products each grade accepts at every probability threshold."""
    model, train, test = classification.grade_model(spark, tables_dir)
    learned = [int(r.label) for r in train.select("label").distinct().collect()]
    scores = F.posexplode(vector_to_array("probability")).alias("grade", "score")
    rows = model.transform(test).select("label", scores).where(F.col("grade").isin(learned))
    rows = rows.select(classification.grade_name(F.col("grade")).alias("grade"), "score", (F.col("grade") == F.col("label")).alias("right"))
    return threshold_curves(rows, "grade", "score", "right")
