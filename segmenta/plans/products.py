"""Product table jobs: merge export files into current products, version history,
stale re-exports, repeated lines, file line counts, the upload cap and splits.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
like the catalogue files; the tests compare both on small catalogues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.operators import sampling, versions
from segmenta.plans import product_table
from segmenta.sources import catalog
from segmenta.sources.tables import write_new

# Upload cap of the ingest job: the first lines of the export, in delivery order.
UPLOAD_LIMIT = 50_000


def upsert_product_table(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """One row per product code: the winning line of all export files (newest
    last_modified_t, then later file, then greater line) and the number of distinct
    lines of that code. The table with all columns is kept in ``table_dir``, by default a
    new folder, and a run goes on after the files already merged there."""
    table = product_table.merge_export_files(spark, tables_dir, table_dir or catalog.new_folder(spark, "products"))
    return table.select("code", "file_id", "line_no", "last_modified_t", "versions")


UPSERT_PRODUCT_TABLE_SQL = """
WITH d AS (SELECT DISTINCT code, file_id, line_no, last_modified_t FROM product_export),
r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, file_id DESC,
                                   line_no DESC) AS rn,
             count(*) OVER (PARTITION BY code) AS versions FROM d)
SELECT code, file_id, line_no, last_modified_t, versions FROM r WHERE rn = 1
"""


def product_version_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every distinct line of a product as a version with its validity interval, written
    to ``target`` (by default a new folder)."""
    return write_new(versions.version_history(catalog.export(spark, tables_dir)), target or catalog.new_folder(spark, "history"))


PRODUCT_VERSION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT code, file_id, line_no, last_modified_t FROM product_export),
r AS (SELECT *, row_number() OVER w AS version, lead(last_modified_t) OVER w AS next_t
      FROM d WINDOW w AS (PARTITION BY code ORDER BY last_modified_t, file_id, line_no))
SELECT code, CAST(version AS INTEGER) AS version, file_id, line_no,
       make_timestamp(last_modified_t * 1000000) AS valid_from,
       make_timestamp(next_t * 1000000) AS valid_to, next_t IS NULL AS is_current
FROM r
"""

# The four nutrients whose changes between versions are reported, as (column, raw name).
TRACKED_NUTRIENTS = (("fat_100g", "fat_100g"), ("sugars_100g", "sugars_100g"),
                     ("salt_100g", "salt_100g"), ("proteins_100g", "proteins_100g"))


def reexport_nutrient_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of fat, sugars, salt and proteins changed between consecutive versions."""
    export = catalog.export(spark, tables_dir)
    cols = [c for c, _ in TRACKED_NUTRIENTS]
    return versions.nutrient_changes(export, cols, [n for _, n in TRACKED_NUTRIENTS])


REEXPORT_NUTRIENT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT code, file_id, line_no, last_modified_t,
                  CASE WHEN NOT isnan(fat_100g) THEN fat_100g END AS fat,
                  CASE WHEN NOT isnan(sugars_100g) THEN sugars_100g END AS sugars,
                  CASE WHEN NOT isnan(salt_100g) THEN salt_100g END AS salt,
                  CASE WHEN NOT isnan(proteins_100g) THEN proteins_100g END AS proteins
           FROM product_export),
r AS (SELECT *, row_number() OVER w AS version, lag(fat) OVER w AS p_fat, lag(sugars) OVER w AS p_sugars,
             lag(salt) OVER w AS p_salt, lag(proteins) OVER w AS p_proteins
      FROM d WINDOW w AS (PARTITION BY code ORDER BY last_modified_t, file_id, line_no)),
l AS (SELECT code, version, 'fat_100g' AS feature, p_fat AS old_value, fat AS new_value FROM r
      UNION ALL SELECT code, version, 'sugars_100g', p_sugars, sugars FROM r
      UNION ALL SELECT code, version, 'salt_100g', p_salt, salt FROM r
      UNION ALL SELECT code, version, 'proteins_100g', p_proteins, proteins FROM r)
SELECT code, CAST(version AS INTEGER) AS version, feature, old_value, new_value FROM l
WHERE version > 1 AND old_value IS DISTINCT FROM new_value
"""


def stale_reexports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in a later file carrying an older last_modified_t than one already delivered."""
    return versions.stale_lines(catalog.export(spark, tables_dir))


STALE_REEXPORTS_SQL = """
WITH d AS (SELECT DISTINCT code, file_id, line_no, last_modified_t FROM product_export),
f AS (SELECT code, file_id, max(last_modified_t) AS m FROM d GROUP BY 1, 2),
n AS (SELECT code, file_id, max(m) OVER (PARTITION BY code ORDER BY file_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM f)
SELECT d.code, d.file_id, d.line_no, d.last_modified_t, n.newest_before
FROM d JOIN n USING (code, file_id) WHERE d.last_modified_t < n.newest_before
"""


def duplicate_line_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """File lines delivered in several identical copies, with their copy count. The export
    with one copy of each line is written to ``target`` (by default a new folder)."""
    export = catalog.export(spark, tables_dir)
    write_new(versions.distinct_lines(export, export.columns).select(export.columns), target or catalog.new_folder(spark, "distinct-lines"))
    return versions.repeated_lines(export)


DUPLICATE_LINE_REPORT_SQL = """
SELECT file_id, line_no, any_value(code) AS code, count(*) AS copies
FROM product_export GROUP BY file_id, line_no HAVING count(*) > 1
"""


def file_row_count_check(spark: SparkSession, tables_dir: str, accepted: str | None = None) -> DataFrame:
    """Each delivered file's declared line count against the rows actually received.

    The lines of files that match are written to ``accepted`` (by default a new folder);
    those of the others are held back until the sender resolves them."""
    export = catalog.export(spark, tables_dir)
    checks = write_new(versions.file_line_counts(export, catalog.export_files(spark, tables_dir)), catalog.new_folder(spark, "file-checks"))
    matching = checks.where(F.col("status") == "ok").select("file_id")
    write_new(export.join(matching, "file_id", "left_semi"), accepted or catalog.new_folder(spark, "accepted"))
    return checks


FILE_ROW_COUNT_CHECK_SQL = """
WITH r AS (SELECT file_id, count(*) AS received_rows, count(DISTINCT line_no) AS distinct_lines
           FROM product_export GROUP BY file_id)
SELECT f.file_id, f.file_name, f.kind, f.declared_rows, coalesce(r.received_rows, 0) AS received_rows,
       coalesce(r.distinct_lines, 0) AS distinct_lines,
       CASE WHEN f.declared_rows = coalesce(r.received_rows, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM export_files f LEFT JOIN r USING (file_id)
"""


def _reached(lines: DataFrame, group: str, n: int) -> tuple[int, int] | None:
    """The value of ``group`` at which the running count of ``lines`` reaches ``n``, and
    the lines still missing before it; None when there are fewer lines."""
    running = F.sum("count").over(Window.orderBy(group))
    row = (lines.groupBy(group).count().withColumn("until", running).where(F.col("until") >= n)
           .orderBy(group).select(group, n - F.col("until") + F.col("count")).first())
    return tuple(row) if row else None


def export_head_rows(spark: SparkSession, tables_dir: str, limit: int = UPLOAD_LIMIT) -> DataFrame:
    """The first ``limit`` lines of the export in delivery order (file, then line), as the
    upload cap takes them; every copy of a repeated line counts.

    Lines are counted per file, then per block of the file in which the cap falls, so only
    about as many lines as asked for are sorted."""
    lines = catalog.export(spark, tables_dir).select("code", "file_id", "line_no")
    if file := _reached(lines, "file_id", limit):
        blocks = lines.where(F.col("file_id") == file[0]).select(F.expr("line_no div 1000").alias("block"))
        block, _ = _reached(blocks, "block", file[1])
        lines = lines.where((F.col("file_id") < file[0]) | (F.col("file_id") == file[0]) & (F.col("line_no") < 1000 * (block + 1)))
    return lines.orderBy("file_id", "line_no").limit(limit)


EXPORT_HEAD_ROWS_SQL = """
SELECT code, file_id, line_no FROM product_export ORDER BY file_id, line_no LIMIT 50000
"""


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic 70/30 assignment of each product code by a hash of the code."""
    codes = catalog.export(spark, tables_dir).select("code").distinct()
    return codes.select("code", sampling.keyed_split_label(F.col("code")).alias("split"))


KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT code, CASE WHEN ('0x' || substr(md5('42:' || code), 1, 8))::BIGINT % 10000 < 7000
                  THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT code FROM product_export)
"""


def random_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export line placed at random in train (weight 0.7) or test."""
    export = catalog.export(spark, tables_dir).select("file_id", "line_no")
    return sampling.random_split_label(export, train_weight=0.7, seed=42)


def stratified_category_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 10% sample of export lines drawn independently within each category."""
    export = catalog.export(spark, tables_dir).select(
        "file_id", "line_no", "code", F.col("categories_tags").alias("category"))
    return sampling.stratified_sample(export, "category", fraction=0.1, seed=42)
