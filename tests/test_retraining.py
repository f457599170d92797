"""The grade model before and after a new export file, and which of both is published."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import tables_dir
from segmenta.operators.sampling import keyed_split_label
from segmenta.plans.retraining import grade_lines, grades_by_published_model, retrain_grade_model
from segmenta.sources import catalog


def catalogue(spark, folder: str, change) -> str:
    """A copy of a small catalogue with ``change`` applied to its export."""
    for name in (catalog.EXPORT, catalog.FEATURE_CATALOG):
        df = catalog.read(spark, tables_dir("sf0.001"), name)
        (change(df) if name == catalog.EXPORT else df).write.parquet(catalog.table_path(folder, name))
    return folder


def results(spark, folder: str) -> dict:
    return {r["model"]: r for r in retrain_grade_model(spark, folder).collect()}


def test_the_better_model_is_published_and_used(spark):
    base = tables_dir("sf0.01")
    got = results(spark, base)
    lines = grade_lines(spark, base).where("label is not null").withColumn("split", keyed_split_label(F.col("code"))).toPandas()
    newest = catalog.export(spark, base).agg(F.max("file_id")).first()[0]
    train, judged = lines[lines["split"] == "train"], lines[(lines["split"] == "test") & (lines["file_id"] == newest)]
    assert got["refitted"]["n_train"] == len(train) and got["stored"]["n_train"] == (train["file_id"] < newest).sum()
    assert {r["n_test"] for r in got.values()} == {len(judged)}
    assert sum(r["published"] for r in got.values()) == 1
    best = next(r for r in got.values() if r["published"])
    assert best["accuracy"] == max(r["accuracy"] for r in got.values()) >= judged["label"].value_counts(normalize=True).max() - 0.05

    scored = grades_by_published_model(spark, base)
    assert scored.count() == catalog.export(spark, base).count()
    mine = scored.where((F.col("file_id") == newest) & (keyed_split_label(F.col("code")) == "test")).join(
        catalog.export(spark, base).select("file_id", "line_no", F.lower(F.trim("nutriscore_grade")).alias("declared")).distinct(), ["file_id", "line_no"])
    right, n = mine.where(F.col("declared").isin(*"abcde")).agg(F.count_if(F.col("grade") == F.col("declared")), F.count("*")).first()
    assert (n, right / n) == (len(judged), best["accuracy"])
    assert results(spark, base) == got


def test_new_grades_call_for_the_refitted_model(spark, scratch_dir):
    """Earlier files know one grade only, so the model that has seen the newest file wins."""
    newest = catalog.export(spark, tables_dir("sf0.001")).agg(F.max("file_id")).first()[0]
    fat = F.coalesce(F.nanvl("fat_100g", F.lit(0.0)), F.lit(0.0))
    grade = F.when(F.col("file_id") < newest, "a").when(fat > 5, " E").otherwise("a")
    got = results(spark, catalogue(spark, os.path.join(scratch_dir, "new"), lambda df: df.withColumn("nutriscore_grade", grade)))
    assert got["refitted"]["published"] and got["refitted"]["accuracy"] > got["stored"]["accuracy"]


def test_without_earlier_files_or_grades(spark, scratch_dir):
    one = results(spark, catalogue(spark, os.path.join(scratch_dir, "one"), lambda df: df.withColumn("file_id", F.lit(1).cast(df.schema["file_id"].dataType))))
    assert (one["stored"]["n_train"], one["stored"]["accuracy"], one["stored"]["published"]) == (0, None, False)
    assert one["refitted"]["published"]
    for name, change in {"none": lambda df: df.withColumn("nutriscore_grade", F.lit("unknown")), "empty": lambda df: df.limit(0)}.items():
        got = results(spark, catalogue(spark, os.path.join(scratch_dir, name), change))
        assert all((r["n_train"], r["n_test"], r["accuracy"], r["published"]) == (0, 0, None, False) for r in got.values())
