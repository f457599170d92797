"""Keep the nutrition-grade model current as export files arrive.

The model learned from earlier files and one refitted with the newest file are both judged
on lines of the newest file that neither has learned from. The better one is published,
and scoring jobs take whichever model was published last.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators import supervised
from segmenta.operators.prepare import build_mart
from segmenta.operators.sampling import keyed_split_label
from segmenta.operators.vectors import array_features, as_vector, vector_max
from segmenta.plans.classification import SCORES, grade_label, grade_name
from segmenta.sources import catalog
from segmenta.sources.models import publish_model, published_model, stored_model
from segmenta.spec import FeatureSpec

KIND = "published-grade"


def grade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, line_no, code, label, features`` of every export line, repeats included. The label
    is null unless the grade is one of a..e; missing nutrients are 0."""
    features = [f for f in catalog.feature_spec(spark, tables_dir).double_features if f not in SCORES]
    nutrients = FeatureSpec(features=tuple(features), value_types={f: "double" for f in features})
    lines = catalog.export(spark, tables_dir).withColumn("label", grade_label(F.col("nutriscore_grade")).cast("double"))
    keys = ["file_id", "line_no", "code", "label"]
    return build_mart(lines, nutrients, keys).select(*keys, as_vector(array_features(features)).alias("features"))


def retrain_grade_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per model, 'stored' and 'refitted': lines learned from and judged on, accuracy and
    whether it is now the published one.

    A product is learned from or judged on, never both. The stored model stays on a tie and where the
    newest file has no line to judge by; a model without training lines is never published.
    """
    newest = catalog.export(spark, tables_dir).agg(F.max("file_id")).first()[0]
    lines = grade_lines(spark, tables_dir).where(F.col("label").isNotNull())
    learned = keyed_split_label(F.col("code")) == "train"
    earlier = F.col("file_id") < F.lit(newest)
    judged = lines.where(~learned & ~earlier)
    n_stored, n_refitted = lines.where(learned).agg(F.count_if(earlier), F.count("*")).first()
    n_train = {"stored": n_stored, "refitted": n_refitted}

    def fitted(kind: str, rows: DataFrame) -> str:
        def fit(folder: str) -> None:
            with catalog.fit_rows(rows, values=len(rows.first().features)) as kept:
                supervised.logistic_regression("features", "label", max_iter=100, prediction_col="prediction").fit(kept).save(folder)

        sources = [catalog.table_path(tables_dir, t) for t in (catalog.EXPORT, catalog.FEATURE_CATALOG)]
        return stored_model(spark, kind, sources, fit)

    folders = {}
    if n_stored:
        folders["stored"] = fitted("grade-before-newest", lines.where(learned & earlier))
    if n_refitted:
        folders["refitted"] = fitted("grade-with-newest", lines.where(learned))
    scored = judged
    for name, folder in folders.items():
        model = LogisticRegressionModel.load(folder).setPredictionCol(name).setProbabilityCol("").setRawPredictionCol("")
        scored = model.transform(scored)
    n_test, *right = scored.agg(F.count("*"), *[F.count_if(F.col(name) == F.col("label")) for name in folders]).first()
    accuracy = {name: hits / n_test for name, hits in zip(folders, right) if n_test}

    better = "refitted" if accuracy.get("refitted", -1) > accuracy.get("stored", -1) else "stored"
    if better in folders:
        publish_model(spark, KIND, tables_dir, folders[better])
    return spark.createDataFrame([(name, n, n_test, accuracy.get(name), name == better and name in folders) for name, n in n_train.items()],
                                 "model string, n_train bigint, n_test bigint, accuracy double, published boolean")


def grades_by_published_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, line_no, code, grade, confidence`` of every export line by the model published last."""
    folder = published_model(spark, KIND, tables_dir)
    if folder is None:
        raise LookupError(f"no grade model has been published for {tables_dir}")
    return LogisticRegressionModel.load(folder).transform(grade_lines(spark, tables_dir)).select(
        "file_id", "line_no", "code", grade_name(F.col("prediction")).alias("grade"), vector_max("probability").alias("confidence"))
