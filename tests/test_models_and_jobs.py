"""Invariants of the fitted models and the end-to-end jobs, which have no exact
expected values: probabilities, losses, splits, restarts and round trips."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, tables_dir
from segmenta.plans import  products
from segmenta.plans.edit_reports import RESOLVE_FIELD_EDITS_SQL
from segmenta.sources import catalog, tables
from segmenta.streaming import edit_streams

SMALL = "sf0.001"


def test_split_laws(spark):
    base = tables_dir("sf0.01")
    split = products.random_train_test_split(spark, base)
    n = split.count()
    train = split.where(F.col("split") == "train").count()
    assert n == catalog.export(spark, base).count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1
    sample = products.stratified_category_sample(spark, base)
    per = {r["category"]: r["count"] for r in sample.groupBy("category").count().collect()}
    sizes = {r["categories_tags"]: r["count"] for r in catalog.export(spark, base).groupBy("categories_tags")
             .count().collect()}
    for cat, kept in per.items():
        assert abs(kept - 0.1 * sizes[cat]) <= 4 * math.sqrt(0.09 * sizes[cat]) + 1


def test_stream_upsert_survives_a_restart(spark, scratch_dir):
    base = tables_dir("odd")
    edits = catalog.edits(spark, base)
    landing, sink, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "sink", "ckpt"))
    cut = edits.approxQuantile("edit_id", [0.5], 0.0)[0]
    spec = catalog.feature_spec(spark, base)
    edits.where(F.col("edit_id") < cut).write.parquet(landing)
    edit_streams.start_latest_field_values(spark, landing, edits.schema, spec, sink, ckpt, 1).awaitTermination()
    edits.where(F.col("edit_id") >= cut).write.mode("append").parquet(landing)
    edit_streams.start_latest_field_values(spark, landing, edits.schema, spec, sink, ckpt, 1).awaitTermination()
    # A third run finds nothing new and must not change the table.
    edit_streams.start_latest_field_values(spark, landing, edits.schema, spec, sink, ckpt, 1).awaitTermination()
    got = edit_streams.read_current_values(spark, sink).toPandas()
    assert_same_rows(got, duck(base).execute(RESOLVE_FIELD_EDITS_SQL).df(), rel=1e-9)


def test_catalog_table_append_twice_doubles_rows(spark):
    df = spark.range(2000).select(F.col("id").alias("row_id"), (F.col("id") * 1.5).alias("x"))
    tables.ensure_table(spark, "append_twice", df.schema)
    tables.append_table(df, "append_twice")
    tables.append_table(df, "append_twice")
    assert tables.read_table(spark, "append_twice").count() == 4000
    assert tables.read_table(spark, "append_twice", limit=10, order_by=["row_id"]).count() == 10
    spark.sql("DROP TABLE append_twice")


def test_read_delimited_infers_types_and_missing_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "small.tsv")
    with open(path, "w", encoding="utf-8") as out:
        # Made-up export lines: a quoted tab and a doubled quote in a name, and NA / NaN / empty as missing.
        out.write('code\tproduct_name\tfat_100g\tcreated_t\n')
        out.write('0001\t"Tab\there ""quoted"""\t1.5\t1600000000\n')
        out.write('0002\tCrème\tNA\t\n')
        out.write('0003\tx\tNaN\t1600000001\n')
    df = tables.read_delimited(spark, path)
    types = dict(df.dtypes)
    assert types["fat_100g"] == "double" and types["created_t"] == "bigint" and types["code"] == "bigint"
    rows = df.orderBy("code").collect()
    assert rows[0]["product_name"] == 'Tab\there "quoted"'
    assert rows[1]["fat_100g"] is None and rows[1]["created_t"] is None and rows[2]["fat_100g"] is None


def _first_distinct_brute(rows, n):
    seen, out = set(), []
    for _, _, x, y in sorted(rows, key=lambda r: (r[0], r[1])):
        if (x, y) not in seen:
            seen.add((x, y))
            out.append([x, y])
    return out[:n]
