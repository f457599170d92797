"""Jobs over the field-edit feed: replay removal, code validation and quarantine,
value parsing, current field values, the overlay onto products, late edits,
editor sessions and edits naming unknown products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.operators import edits as ed
from segmenta.operators import versions
from segmenta.sources import catalog
from segmenta.sources.tables import write_new

# Shared SQL pieces: one row per edit id (d), then the trimmed code and its EAN-13 status (s).
_DEDUP_CTE = """
d AS (SELECT edit_id, min(received_at) AS received_at, count(*) AS arrivals,
             any_value(code) AS code, any_value(field) AS field, any_value(value_text) AS value_text,
             any_value(action) AS action, any_value(editor) AS editor, any_value(edited_at) AS edited_at
      FROM product_edits GROUP BY edit_id)
"""

_CODE_CTES = """
k AS (SELECT *, regexp_replace(code, '^\\s+|\\s+$', '', 'g') AS code_key FROM d),
s AS (SELECT *, CASE WHEN NOT regexp_matches(code_key, '^[0-9]{13}$') THEN 'bad_format'
                     WHEN CAST(substr(code_key, 13, 1) AS INTEGER) <> (10 - (
                        CAST(substr(code_key, 1, 1) AS INTEGER) + 3 * CAST(substr(code_key, 2, 1) AS INTEGER)
                      + CAST(substr(code_key, 3, 1) AS INTEGER) + 3 * CAST(substr(code_key, 4, 1) AS INTEGER)
                      + CAST(substr(code_key, 5, 1) AS INTEGER) + 3 * CAST(substr(code_key, 6, 1) AS INTEGER)
                      + CAST(substr(code_key, 7, 1) AS INTEGER) + 3 * CAST(substr(code_key, 8, 1) AS INTEGER)
                      + CAST(substr(code_key, 9, 1) AS INTEGER) + 3 * CAST(substr(code_key, 10, 1) AS INTEGER)
                      + CAST(substr(code_key, 11, 1) AS INTEGER) + 3 * CAST(substr(code_key, 12, 1) AS INTEGER)
                     ) % 10) % 10 THEN 'bad_check_digit' END AS code_status FROM k)
"""

_PARSED_SQL = """
p1 AS (SELECT s.*, c.feature, regexp_replace(trim(value_text), ' ?g$', '') AS t FROM s
       LEFT JOIN feature_catalog c ON c.raw_name = lower(trim(s.field))),
p2 AS (SELECT *, CASE WHEN length(t) - length(replace(t, ',', '')) = 1 THEN replace(t, ',', '.') ELSE t END AS t2
       FROM p1),
p AS (SELECT *, CASE WHEN feature IS NULL THEN 'not_a_feature' WHEN action = 'unset' THEN 'unset'
                     WHEN regexp_matches(t2, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN 'ok'
                     ELSE 'unparsable' END AS status,
             CASE WHEN feature IS NOT NULL AND action <> 'unset'
                   AND regexp_matches(t2, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
                  THEN CAST(t2 AS DOUBLE) END AS value
      FROM p2)
"""


def edit_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per edit id: its content, earliest arrival and number of arrivals."""
    return ed.dedup_replays(catalog.edits(spark, tables_dir))


EDIT_REPLAY_DEDUP_SQL = "WITH " + _DEDUP_CTE + """
SELECT edit_id, code, field, value_text, action, editor, edited_at, received_at, arrivals FROM d
"""


def edit_code_validation(spark: SparkSession, tables_dir: str, quarantine: str | None = None,
                         accepted: str | None = None) -> DataFrame:
    """Edits whose trimmed code is not a valid 13-digit barcode, with the reason.

    They are written to ``quarantine`` with all columns, the other edits to ``accepted`` (by
    default new folders)."""
    checked = ed.code_checks(ed.dedup_replays(catalog.edits(spark, tables_dir)))
    write_new(checked.where(F.col("code_status").isNull()).drop("code_key", "code_status"), accepted or catalog.new_folder(spark, "accepted"))
    failing = write_new(checked.where(F.col("code_status").isNotNull()).drop("code_key"), quarantine or catalog.new_folder(spark, "quarantine"))
    return failing.select("edit_id", "code", F.col("code_status").alias("status"))


EDIT_CODE_VALIDATION_SQL = "WITH " + _DEDUP_CTE + "," + _CODE_CTES + """
SELECT edit_id, code, code_status AS status FROM s WHERE code_status IS NOT NULL
"""


def edit_value_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edit's field as a catalogue feature and its typed value as a number."""
    spec = catalog.feature_spec(spark, tables_dir)
    parsed = ed.parse_values(ed.dedup_replays(catalog.edits(spark, tables_dir)), spec)
    return parsed.select("edit_id", "feature", "value", "status")


EDIT_VALUE_PARSING_SQL = "WITH " + _DEDUP_CTE + "," + _CODE_CTES + "," + _PARSED_SQL + """
SELECT edit_id, feature, value, status FROM p
"""


def resolve_field_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of each edited (product, feature) after all usable edits; the
    latest edit wins, whatever the order of arrival."""
    spec = catalog.feature_spec(spark, tables_dir)
    return ed.resolve(ed.usable_edits(catalog.edits(spark, tables_dir), spec))


RESOLVE_FIELD_EDITS_SQL = "WITH " + _DEDUP_CTE + "," + _CODE_CTES + "," + _PARSED_SQL + """,
u AS (SELECT * FROM p WHERE code_status IS NULL AND status IN ('ok', 'unset')),
r AS (SELECT *, row_number() OVER (PARTITION BY code_key, feature ORDER BY edited_at DESC, edit_id DESC) AS rn
      FROM u)
SELECT code_key AS code, feature, value, edited_at, edit_id FROM r WHERE rn = 1
"""


def apply_edits_to_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products with resolved edits made after their current version
    applied to the 73 features (an unset edit empties the value)."""
    spec = catalog.feature_spec(spark, tables_dir)
    export = catalog.export(spark, tables_dir)
    current = versions.current_versions(export, spec.features)
    resolved = ed.resolve(ed.usable_edits(catalog.edits(spark, tables_dir), spec))
    return ed.overlay(current, resolved, spec)


def late_edit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits that reached the catalogue more than a day after they were made."""
    return ed.late_edits(catalog.edits(spark, tables_dir))


LATE_EDIT_REPORT_SQL = "WITH " + _DEDUP_CTE + """,
l AS (SELECT edit_id, code, edited_at, received_at,
             CAST(trunc((epoch_us(received_at) - epoch_us(edited_at)) / 1000000) AS BIGINT) AS delay_seconds
      FROM d)
SELECT * FROM l WHERE delay_seconds > 86400
"""


def editor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each editor's edits grouped into sessions split by gaps over thirty minutes."""
    return ed.editor_sessions(catalog.edits(spark, tables_dir))


EDITOR_SESSIONS_SQL = "WITH " + _DEDUP_CTE + """,
e AS (SELECT edit_id, lower(trim(editor)) AS editor, edited_at FROM d),
g AS (SELECT *, CASE WHEN lag(edited_at) OVER w IS NULL
                       OR epoch_us(edited_at) - epoch_us(lag(edited_at) OVER w) > 1800000000 THEN 1 ELSE 0 END
                AS new_session
      FROM e WINDOW w AS (PARTITION BY editor ORDER BY edited_at, edit_id)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY editor ORDER BY edited_at, edit_id
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT editor, min(edited_at) AS session_start, max(edited_at) AS session_end, count(*) AS edits
FROM n GROUP BY editor, sid
"""


def edits_for_unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits with a valid barcode that names no product in the export."""
    return ed.unknown_product_edits(catalog.edits(spark, tables_dir), catalog.export(spark, tables_dir))


EDITS_FOR_UNKNOWN_PRODUCTS_SQL = "WITH " + _DEDUP_CTE + "," + _CODE_CTES + """
SELECT edit_id, code_key AS code, edited_at FROM s
WHERE code_status IS NULL AND code_key NOT IN (SELECT code FROM product_export)
"""
