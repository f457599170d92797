"""Export files that arrive one by one: delimited files with other headers, the product table,
stored models, and the tables that quality checks leave behind."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, tables_dir
from segmenta.plans import product_table, products
from segmenta.sources import catalog, tables

KEYS = ["code", "file_id", "line_no", "last_modified_t", "versions"]


def write_lines(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("".join(f"{line}\n" for line in lines))


def test_delimited_files_are_matched_by_column_name(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "an export")
    write_lines(f"{folder}/a [1].tsv", ["code\tfat_100g\tsalt_100g", "1\t10\t0.5", "2\t20\tNA"])
    write_lines(f"{folder}/b.tsv", ["salt_100g\tcode\tfat_100g\tname", "0.7\t3\t30\tx"])
    write_lines(f"{folder}/c.tsv", ["code\tfat_100g\tsalt_100g"])
    write_lines(f"{folder}/d.tsv", [])
    df = tables.read_delimited(spark, folder)
    assert sorted(map(tuple, df.select("code", "fat_100g", "salt_100g", "name").collect())) == [
        (1, 10, 0.5, None), (2, 20, None, None), (3, 30, 0.7, "x")]


def test_first_lines_of_files_read_in_pieces(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pieces")
    write_lines(f"{folder}/a.tsv", ["line\tname", *[f"{i}\t{'x' * (i % 50)}" for i in range(5000)]])
    write_lines(f"{folder}/b.tsv", ["name\tline", *[f"y\t{i}" for i in range(5000, 9000)]])
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "8k")
        for n in (0, 1, 1234, 5000, 7001, 20_000):
            found = tables.read_delimited(spark, folder, types={"line": "bigint"}, first=n)
            assert sorted(r.line for r in found.collect()) == list(range(min(n, 9000)))
    finally:
        spark.conf.set(size, before)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_product_table_takes_files_in_any_order(spark, scratch_dir, name):
    base = tables_dir(name)
    expected = duck(base).execute(products.UPSERT_PRODUCT_TABLE_SQL).df()
    assert_same_rows(product_table.product_table_resume(spark, base).toPandas(), expected)

    # The newest file comes first and twice, as after a broken commit; the others follow one by one.
    table, export = os.path.join(scratch_dir, "products"), catalog.export(spark, base)
    newest = export.agg(F.max("file_id")).first()[0]
    lines = export.where(F.col("file_id") == newest)
    for _ in range(2):
        product_table._commit(product_table.current_versions(lines, export.columns, with_versions=True), table, [newest])
    while len(product_table.merged_files(spark, table)) < export.select("file_id").distinct().count():
        product_table.merge_export_files(spark, base, table, at_most=1)
    result = products.upsert_product_table(spark, base, table)
    assert_same_rows(result.toPandas(), expected)
    whole = product_table.read_product_table(spark, table)
    assert set(whole.columns) == {*export.columns, "versions"}
    assert whole.select(export.columns).exceptAll(export).isEmpty()


def test_many_files_take_as_few_jobs_as_few_files(spark, scratch_dir):
    def jobs(files: int) -> int:
        base, name = os.path.join(scratch_dir, f"tables-{files}"), f"merge of {files} files"
        lines = spark.range(200).selectExpr(f"id % {files} AS file_id", "id AS line_no", "string(id % 50) AS code", "id AS last_modified_t")
        lines.write.parquet(catalog.table_path(base, catalog.EXPORT))
        spark.sparkContext.setJobGroup(name, name)
        try:
            table = product_table.merge_export_files(spark, base, os.path.join(scratch_dir, f"products-{files}"))
            assert sorted((r.code, r.line_no, r.versions) for r in table.collect()) == sorted((str(i % 50), i, 4) for i in range(150, 200))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert product_table.merged_files(spark, os.path.join(scratch_dir, f"products-{files}")) == set(range(files))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs(20) == jobs(4)


def test_one_copy_of_odd_lines(spark, scratch_dir):
    # Lines made up for this test: copies, also of a line without any values, and lines without a number or a file.
    rows = [("a", 1, 1, 5.0), ("a", 1, 1, 5.0), (None, 1, 2, None), (None, 1, 2, None), ("b", 1, None, 1.0), ("b", 1, None, 1.0),
            ("c", None, 1, None), ("", 2, 1, float("nan"))]
    lines = spark.createDataFrame(rows, "code string, file_id long, line_no long, salt_100g double")
    lines.write.parquet(catalog.table_path(scratch_dir, catalog.EXPORT))
    found = products.duplicate_line_report(spark, scratch_dir, os.path.join(scratch_dir, "lines"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, "a", 2), (1, 2, None, 2), (1, None, "b", 2)}
    kept = spark.read.parquet(os.path.join(scratch_dir, "lines"))
    assert kept.dtypes == lines.dtypes and kept.count() == 5 and kept.exceptAll(lines).isEmpty() and lines.distinct().exceptAll(kept).isEmpty()
