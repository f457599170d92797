"""Physical plan shape: scans read only the columns a job uses, winners are
aggregated map-side, top-k keeps only the top rows per task before the shuffle,
and scoring runs without Python or cartesian products."""

from __future__ import annotations

import re

from conftest import tables_dir
from segmenta.llm import spelling
from segmenta.operators import  versions
from segmenta.plans import catalog_reports, edit_reports, products
from segmenta.sources import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(plan: str) -> list[set[str]]:
    return [{c.split("#")[0] for c in cols.split(",")} for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_current_versions_aggregate_map_side(spark):
    plan = _plan(versions.current_versions(catalog.export(spark, tables_dir("sf0.001")), with_versions=True))
    assert "partial_max" in plan and "Exchange hashpartitioning(code" in plan


def test_one_copy_of_a_line_is_kept_as_a_whole(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(products, "write_new", lambda df, _: plans.append(_plan(df)))
    products.duplicate_line_report(spark, tables_dir("sf0.001"))
    assert len(re.findall(r"partial_first\(", plans[0])) == 1 and "Exchange hashpartitioning(file_id" in plans[0]


def test_texts_of_edits_are_read_before_the_shuffle(spark):
    plan = _plan(edit_reports.resolve_field_edits(spark, tables_dir("sf0.001")))
    compared = re.findall(r"partial_min\(struct\(([^)]*)\)", plan)
    assert [re.findall(r"[a-z_]+(?=#)", columns) for columns in compared] == [["received_at", "usable"]]
    assert _scanned_columns(plan) == [{"edit_id", "code", "field", "value_text", "action", "edited_at", "received_at"}]


def test_top_k_is_limited_before_the_shuffle(spark):
    df = catalog_reports.top_scanned_products(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_pieces_of_a_fit_are_small_however_well_files_are_compressed(spark, scratch_dir):
    columns, size, piece = [f"f{i}" for i in range(20)], "spark.sql.files.maxPartitionBytes", 1_000_000
    path = f"{scratch_dir}/same"
    spark.range(100_000).selectExpr("id AS line_no", *[f"1.5D AS {c}" for c in columns]).write.parquet(path)
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, piece)
        pieces = catalog.spread(spark.read.parquet(path)).rdd.getNumPartitions()
    finally:
        spark.conf.set(size, before)
    assert 100_000 * len(columns) * 8 / pieces <= piece


def test_vocabularies_are_not_broadcast(spark):
    words = spark.createDataFrame([(w,) for w in ["letter"] * 30 + ["leter"] * 5 + ["lettter"] * 5 + ["others"] * 5], "word string")
    found = spelling.spelling_variants(words, least_length=5)
    assert {r.word: r.root for r in found.collect()} == {"letter": "letter", "leter": "letter", "lettter": "letter", "others": "others"}
    near = spelling.near_words(words.groupBy("word").count().withColumnRenamed("count", "n"))
    assert "Broadcast" not in _plan(found) + _plan(near)
