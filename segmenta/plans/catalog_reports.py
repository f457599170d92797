"""Catalogue reports over current products: brands, countries, categories,
grades, creation months, most scanned products, likely duplicates, contributors
and approximate distinct counts.

"Current products" are the winners of the export merge (one row per code, see
``operators.versions.current_versions``); each report pulls only the columns it
needs through that merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenta.functions import text
from segmenta.functions.values import is_present, nan_to_null
from segmenta.operators import joins, versions
from segmenta.sources import catalog

# Relative standard error of HyperLogLog++ distinct counts; 5% error bounds sit
# several standard errors away.
APPROX_RSD = 0.01


def _current(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    return versions.current_versions(catalog.export(spark, tables_dir), columns)


def _brand_pieces(current: DataFrame, extra=()) -> DataFrame:
    pieces = current.select("code", *extra, F.explode(text.split_pieces(F.col("brands"))).alias("_piece"))
    keyed = pieces.select("code", *extra, text.piece_key(F.col("_piece")).alias("brand"))
    return keyed.where(F.col("brand") != "").distinct()


def brand_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products per normalised brand, multi-brand lists split on commas."""
    brands = _brand_pieces(_current(spark, tables_dir, ["brands"]))
    return brands.groupBy("brand").agg(F.count(F.lit(1)).cast("bigint").alias("products"))


BRAND_PRODUCT_COUNTS_SQL = """
WITH c AS (SELECT code, brands FROM (SELECT *, row_number() OVER (PARTITION BY code
           ORDER BY last_modified_t DESC, file_id DESC, line_no DESC) rn FROM product_export) WHERE rn = 1),
p AS (SELECT DISTINCT code, lower(trim(unnest(string_split(brands, ',')))) AS brand FROM c
      WHERE brands IS NOT NULL)
SELECT brand, count(*) AS products FROM p WHERE brand <> '' GROUP BY brand
"""


def brand_rank_in_category(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Top brands of each category by current products, dense-ranked so ties share a rank."""
    current = _current(spark, tables_dir, ["brands", "categories_tags"]).where(F.col("categories_tags").isNotNull())
    brands = _brand_pieces(current, ["categories_tags"])
    counts = brands.groupBy(F.col("categories_tags").alias("category"), "brand").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"))
    w = Window.partitionBy("category").orderBy(F.col("products").desc())
    return (counts.withColumn("rank", F.dense_rank().over(w).cast("int"))
            .where(F.col("rank") <= top))


BRAND_RANK_IN_CATEGORY_SQL = """
WITH c AS (SELECT code, brands, categories_tags FROM (SELECT *, row_number() OVER (PARTITION BY code
           ORDER BY last_modified_t DESC, file_id DESC, line_no DESC) rn FROM product_export) WHERE rn = 1),
p AS (SELECT DISTINCT code, categories_tags, lower(trim(unnest(string_split(brands, ',')))) AS brand FROM c
      WHERE brands IS NOT NULL AND categories_tags IS NOT NULL),
n AS (SELECT categories_tags AS category, brand, count(*) AS products FROM p WHERE brand <> '' GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY products DESC) AS INTEGER) AS rank FROM n)
SELECT category, brand, products, rank FROM r WHERE rank <= 10
"""


def _country_tags(df: DataFrame, extra=()) -> DataFrame:
    tags = df.select("code", *extra, F.explode(text.split_pieces(F.col("countries_tags"))).alias("_t"))
    return tags.select("code", *extra, text.simple_key(F.col("_t")).alias("country")).where(F.col("country") != "")


def country_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products sold in each country tag."""
    tags = _country_tags(_current(spark, tables_dir, ["countries_tags"])).distinct()
    return tags.groupBy("country").agg(F.count(F.lit(1)).cast("bigint").alias("products"))


COUNTRY_PRODUCT_COUNTS_SQL = """
WITH c AS (SELECT code, countries_tags FROM (SELECT *, row_number() OVER (PARTITION BY code
           ORDER BY last_modified_t DESC, file_id DESC, line_no DESC) rn FROM product_export) WHERE rn = 1),
p AS (SELECT DISTINCT code, lower(trim(unnest(string_split(countries_tags, ',')))) AS country FROM c
      WHERE countries_tags IS NOT NULL)
SELECT country, count(*) AS products FROM p WHERE country <> '' GROUP BY country
"""


def distinct_products_per_country_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct product codes per country tag over all export lines
    (HyperLogLog++ sketches merged map-side; the set of countries is exact)."""
    tags = _country_tags(catalog.export(spark, tables_dir).select("code", "countries_tags"))
    return tags.groupBy("country").agg(
        F.approx_count_distinct("code", APPROX_RSD).cast("bigint").alias("products"))


def catalog_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products by category and grade, with category subtotals and a total."""
    current = _current(spark, tables_dir, ["categories_tags", "nutriscore_grade"])
    rows = current.select(F.col("categories_tags").alias("category"),
                          F.lower(F.trim("nutriscore_grade")).alias("grade"))
    rolled = rows.rollup("category", "grade").agg(F.count(F.lit(1)).cast("bigint").alias("products"),
                                                  F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("category_grade"))
             .when(F.col("_gid") == 1, F.lit("category")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "category", "grade", "products")


CATALOG_ROLLUP_SQL = """
WITH c AS (SELECT categories_tags AS category, lower(trim(nutriscore_grade)) AS grade
           FROM (SELECT *, row_number() OVER (PARTITION BY code
           ORDER BY last_modified_t DESC, file_id DESC, line_no DESC) rn FROM product_export) WHERE rn = 1)
SELECT CASE grouping(category, grade) WHEN 0 THEN 'category_grade' WHEN 1 THEN 'category' ELSE 'total' END
       AS level, category, grade, count(*) AS products
FROM c GROUP BY ROLLUP (category, grade)
"""


def monthly_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New products per calendar month of creation, with a running total."""
    current = _current(spark, tables_dir, ["created_t"]).where(F.col("created_t").isNotNull())
    months = current.groupBy(F.trunc(F.timestamp_seconds("created_t"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("products"))
    # One row per month: a handful of rows, so an unpartitioned running sum is cheap.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("month", "products", F.sum("products").over(running).cast("bigint").alias("cumulative"))


MONTHLY_NEW_PRODUCTS_SQL = """
WITH c AS (SELECT created_t FROM (SELECT *, row_number() OVER (PARTITION BY code
           ORDER BY last_modified_t DESC, file_id DESC, line_no DESC) rn FROM product_export)
           WHERE rn = 1 AND created_t IS NOT NULL),
m AS (SELECT CAST(date_trunc('month', make_timestamp(created_t * 1000000)) AS DATE) AS month,
             count(*) AS products FROM c GROUP BY 1)
SELECT month, products, CAST(sum(products) OVER (ORDER BY month) AS BIGINT) AS cumulative FROM m
"""


def top_scanned_products(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most scanned current products of each category (ties broken by code).

    A row-number filter lets the planner keep only the top rows per category in
    each task before the shuffle, so a large category costs no more than a small one.
    """
    current = _current(spark, tables_dir, ["categories_tags", "product_name", "unique_scans_n"])
    rows = current.where(F.col("categories_tags").isNotNull() & is_present("unique_scans_n"))
    w = Window.partitionBy("categories_tags").orderBy(F.col("unique_scans_n").desc(), F.col("code").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(F.col("categories_tags").alias("category"), F.col("rank").cast("int").alias("rank"),
                         "code", "product_name", "unique_scans_n")


TOP_SCANNED_PRODUCTS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code
           ORDER BY last_modified_t DESC, file_id DESC, line_no DESC) rn FROM product_export) WHERE rn = 1),
r AS (SELECT categories_tags AS category, CAST(row_number() OVER (PARTITION BY categories_tags
             ORDER BY unique_scans_n DESC, code) AS INTEGER) AS rank, code, product_name, unique_scans_n
      FROM c WHERE categories_tags IS NOT NULL AND unique_scans_n IS NOT NULL AND NOT isnan(unique_scans_n))
SELECT * FROM r WHERE rank <= 10
"""


def normalized_name_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct current products sharing a normalised name and first brand."""
    current = _current(spark, tables_dir, ["product_name", "brands"])
    first_brand = F.split(F.col("brands"), ",").getItem(0)
    keyed = current.select(
        "code", text.name_key(F.col("product_name")).alias("name_key"),
        F.coalesce(text.name_key(first_brand), F.lit("")).alias("brand_key"))
    keyed = keyed.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    return (keyed.groupBy("name_key", "brand_key").agg(F.count(F.lit(1)).cast("bigint").alias("products"))
            .where(F.col("products") >= 2))


NORMALIZED_NAME_DUPLICATES_SQL = """
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code
           ORDER BY last_modified_t DESC, file_id DESC, line_no DESC) rn FROM product_export) WHERE rn = 1),
k AS (SELECT code,
             trim(regexp_replace(replace(lower(nfc_normalize(product_name)), 'ß', 'ss'), '\\s+', ' ', 'g'))
               AS name_key,
             coalesce(trim(regexp_replace(replace(lower(nfc_normalize(string_split(brands, ',')[1])), 'ß', 'ss'),
                                          '\\s+', ' ', 'g')), '') AS brand_key
      FROM c)
SELECT name_key, brand_key, count(*) AS products FROM k
WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY 1, 2 HAVING count(*) >= 2
"""


def _contributor_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = catalog.contributors(spark, tables_dir)
    return people.select("contributor", "kind", text.simple_key(F.col("contributor")).alias("_key"))


def contributor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered contributor: products created, edits made and their editing span."""
    export = catalog.export(spark, tables_dir)
    edits = catalog.edits(spark, tables_dir)
    created = (export.select(text.simple_key(F.col("creator")).alias("_key"), "code")
               .groupBy("_key").agg(F.count_distinct("code").alias("products_created")))
    made = (edits.select(text.simple_key(F.col("editor")).alias("_key"), "edit_id", "edited_at")
            .groupBy("_key").agg(F.count_distinct("edit_id").alias("edits"),
                                 F.min("edited_at").alias("first_edit_at"),
                                 F.max("edited_at").alias("last_edit_at")))
    people = _contributor_keys(spark, tables_dir)
    # Activity is pre-aggregated to one row per name before joining the accounts.
    out = people.join(created, "_key", "left").join(made, "_key", "left")
    return out.select("contributor", "kind",
                      F.coalesce("products_created", F.lit(0)).cast("bigint").alias("products_created"),
                      F.coalesce("edits", F.lit(0)).cast("bigint").alias("edits"),
                      "first_edit_at", "last_edit_at")


CONTRIBUTOR_ACTIVITY_SQL = """
WITH c AS (SELECT lower(trim(creator)) AS k, count(DISTINCT code) AS products_created FROM product_export
           GROUP BY 1),
e AS (SELECT lower(trim(editor)) AS k, count(DISTINCT edit_id) AS edits, min(edited_at) AS first_edit_at,
             max(edited_at) AS last_edit_at FROM product_edits GROUP BY 1)
SELECT p.contributor, p.kind, coalesce(c.products_created, 0) AS products_created,
       coalesce(e.edits, 0) AS edits, e.first_edit_at, e.last_edit_at
FROM contributors p LEFT JOIN c ON c.k = lower(trim(p.contributor)) LEFT JOIN e ON e.k = lower(trim(p.contributor))
"""


def contributor_kind_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products created and edits made per contributor kind; unmatched names form
    the kind 'unregistered'."""
    people = _contributor_keys(spark, tables_dir)
    kinds = joins.broadcast_if_small(people.select("_key", "kind"))
    current = _current(spark, tables_dir, ["creator"]).select(
        "code", text.simple_key(F.col("creator")).alias("_key"))
    edits = (catalog.edits(spark, tables_dir)
             .groupBy("edit_id").agg(F.first(text.simple_key(F.col("editor"))).alias("_key")))
    names = ("contributors", "products", "edits")

    def ones(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.coalesce("kind", F.lit("unregistered")).alias("kind"), *[F.lit(int(n == name)).alias(n) for n in names])

    rows = (ones(people, "contributors").union(ones(current.join(kinds, "_key", "left"), "products"))
            .union(ones(edits.join(kinds, "_key", "left"), "edits")))
    return rows.groupBy("kind").agg(*[F.sum(n).alias(n) for n in names])


CONTRIBUTOR_KIND_SUMMARY_SQL = """
WITH cur AS (SELECT code, lower(trim(creator)) AS k FROM (SELECT *, row_number() OVER (PARTITION BY code
             ORDER BY last_modified_t DESC, file_id DESC, line_no DESC) rn FROM product_export) WHERE rn = 1),
ppl AS (SELECT lower(trim(contributor)) AS k, kind FROM contributors),
p AS (SELECT coalesce(ppl.kind, 'unregistered') AS kind, count(*) AS products FROM cur LEFT JOIN ppl USING (k)
      GROUP BY 1),
ed AS (SELECT edit_id, any_value(lower(trim(editor))) AS k FROM product_edits GROUP BY 1),
e AS (SELECT coalesce(ppl.kind, 'unregistered') AS kind, count(*) AS edits FROM ed LEFT JOIN ppl USING (k)
      GROUP BY 1),
a AS (SELECT kind, count(*) AS contributors FROM contributors GROUP BY 1),
kinds AS (SELECT kind FROM a UNION SELECT kind FROM p UNION SELECT kind FROM e)
SELECT kinds.kind, coalesce(a.contributors, 0) AS contributors, coalesce(p.products, 0) AS products,
       coalesce(e.edits, 0) AS edits
FROM kinds LEFT JOIN a USING (kind) LEFT JOIN p USING (kind) LEFT JOIN e USING (kind)
"""


def unknown_creators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creator names (as written) matching no registered contributor, with row counts."""
    counts = (catalog.export(spark, tables_dir).groupBy("creator")
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    people = _contributor_keys(spark, tables_dir).select("_key")
    keyed = counts.withColumn("_key", text.simple_key(F.col("creator")))
    return keyed.join(people, "_key", "left_anti").select("creator", "rows")


UNKNOWN_CREATORS_SQL = """
SELECT creator, count(*) AS rows FROM product_export
WHERE lower(trim(creator)) NOT IN (SELECT lower(trim(contributor)) FROM contributors)
GROUP BY creator
"""


def monthly_active_editors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct editors (trimmed, lower-cased) per calendar month of editing."""
    edits = catalog.edits(spark, tables_dir)
    return (edits.groupBy(F.trunc("edited_at", "month").alias("month"))
            .agg(F.approx_count_distinct(text.simple_key(F.col("editor")), APPROX_RSD)
                 .cast("bigint").alias("editors")))


# Macro nutrients summarised per category, as (column, raw name).
MACRO_MEDIAN_NUTRIENTS = (("fat_100g", "fat_100g"), ("carbohydrates_100g", "carbohydrates_100g"),
                          ("proteins_100g", "proteins_100g"), ("sugars_100g", "sugars_100g"),
                          ("salt_100g", "salt_100g"))


def category_macro_medians_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact present counts and approximate medians of five macro nutrients per category."""
    export = catalog.export(spark, tables_dir)
    aggs = []
    for i, (c, _) in enumerate(MACRO_MEDIAN_NUTRIENTS):
        x = nan_to_null(F.col(c))
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, 0.5, accuracy).alias(f"m{i}")]
    wide = export.groupBy(F.col("categories_tags").alias("category")).agg(*aggs)
    entries = [F.struct(F.lit(n).alias("nutrient"), F.col(f"n{i}").cast("bigint").alias("n"),
                        F.col(f"m{i}").alias("median"))
               for i, (_, n) in enumerate(MACRO_MEDIAN_NUTRIENTS)]
    return wide.select("category", F.inline(F.array(*entries)))
