"""A product table that takes in export files one at a time, in any order.

Each file is reduced to the winning line of each of its products and written as a part of
the table; one row in the commit log then makes the part count. A run that stops leaves at
worst parts without a commit, which nobody reads, and the next run goes on with the files
that the log doesn't name. So late files and files that no list announced are merged too.
The parts of many small files are written by one job, as a job for each would scan the
export anew and cost more than the file itself.

The winner of a product is a maximum, so it doesn't matter in which order parts are merged.
Reading merges them on the fly; after each run they are written together as one part, so
that taking in a file costs as much as the file, not as much as the table.
"""

from __future__ import annotations

import uuid
from itertools import accumulate, groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators.versions import WINNER_ORDER, current_versions
from segmenta.sources import catalog

RUN_LINES = 20_000_000  # lines of files whose parts are written by one job, unless a single file has more
PIECE_LINES = 500_000  # lines of a file that one task reduces


def commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """``part, files``: folder of each committed part and the export files merged into it."""
    try:
        return spark.read.schema("part string, files array<bigint>").parquet(f"{table_dir}/commits")
    except AnalysisException:  # nothing has been committed yet
        return spark.createDataFrame([], "part string, files array<bigint>")


def _commit(rows: DataFrame, table_dir: str, files: list[int]) -> None:
    part = f"{table_dir}/part-{uuid.uuid4().hex}"
    rows.write.parquet(part)
    _log(rows.sparkSession, table_dir, [(part, files)])


def _log(spark: SparkSession, table_dir: str, entries: list[tuple[str, list[int]]]) -> None:
    log = spark.createDataFrame(entries, "part string, files array<bigint>")
    log.coalesce(1).write.mode("append").parquet(f"{table_dir}/commits")


def _commit_files(export: DataFrame, table_dir: str, lines: dict[int, int]) -> None:
    """A part and a commit for each of the files in ``lines``, which gives their numbers of lines.
    Rows are dealt by file and, in large files, by code, so one shuffle serves both the choice
    of the winners and the folders of the files."""
    part = f"{table_dir}/part-{uuid.uuid4().hex}"
    piece = F.pmod(F.hash("code"), F.lit(max(lines.values()) // PIECE_LINES + 1))
    rows = export.where(F.col("file_id").isin(list(lines))).withColumns({"_file": F.col("file_id"), "_piece": piece})
    winners = current_versions(rows.repartition("_file", "_piece"), export.columns, with_versions=True, within=["_file", "_piece"])
    winners.withColumn("file", F.col("file_id")).write.partitionBy("file").parquet(part)
    _log(export.sparkSession, table_dir, [(f"{part}/file={file_id}", [file_id]) for file_id in lines])


def _current_parts(spark: SparkSession, table_dir: str) -> dict[frozenset[int], str]:
    """The parts that make up the table, by their files. A part written together from
    others replaces them, and of two parts of the same files one counts."""
    parts: dict[frozenset[int], str] = {}
    for row in sorted(commits(spark, table_dir).collect(), key=lambda r: (-len(r.files), r.part)):
        merged = frozenset(row.files)
        if not any(merged <= files for files in parts):
            parts[merged] = row.part
    return parts


def merged_files(spark: SparkSession, table_dir: str) -> set[int]:
    return set().union(*_current_parts(spark, table_dir))


def read_product_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of the last commit: for each code all columns of its winning line and
    ``versions``, its number of distinct lines."""
    parts = list(_current_parts(spark, table_dir).values())
    if not parts:
        raise ValueError(f"no file has been merged into {table_dir}")
    rows = spark.read.parquet(*parts)
    if len(parts) == 1:
        return rows
    others = [c for c in rows.columns if c not in ("code", "versions", *WINNER_ORDER)]
    merged = rows.groupBy("code").agg(F.max(F.struct(*WINNER_ORDER, *others)).alias("line"), F.sum("versions").alias("versions"))
    return merged.select("code", "line.*", "versions").select(rows.columns)


def merge_export_files(spark: SparkSession, tables_dir: str, table_dir: str, at_most: int | None = None) -> DataFrame:
    """Merge the export's files that ``table_dir`` lacks, lowest ``file_id`` first, one commit
    each, and return the table. ``at_most`` limits the number of files of this run."""
    export = catalog.export(spark, tables_dir)
    merged = merged_files(spark, table_dir)
    lines = {r.file_id: r["count"] for r in export.groupBy("file_id").count().collect()}
    waiting = sorted(lines.keys() - merged)[:at_most]
    for _, files in groupby(zip(waiting, accumulate(lines[f] for f in waiting)), key=lambda f: f[1] // RUN_LINES):
        _commit_files(export, table_dir, {f: lines[f] for f, _ in files})
    if not merged and not waiting:
        return current_versions(export.limit(0), export.columns, with_versions=True)
    parts = _current_parts(spark, table_dir)
    if len(parts) > 1:
        _commit(read_product_table(spark, table_dir), table_dir, sorted(set().union(*parts)))
    return read_product_table(spark, table_dir)


def product_table_resume(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The product table built in two runs: the first stops after half of the listed files,
    the second goes on from what was committed."""
    table_dir = table_dir or catalog.new_folder(spark, "products")
    merge_export_files(spark, tables_dir, table_dir, at_most=catalog.export_files(spark, tables_dir).count() // 2)
    return merge_export_files(spark, tables_dir, table_dir).select("code", "file_id", "line_no", "last_modified_t", "versions")
