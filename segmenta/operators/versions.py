"""Product versions: merging export files into one current row per product,
version history, stale re-exports and repeated lines.

A product's current version is the line with the greatest
(last_modified_t, file_id, line_no). Taking the maximum of a struct that starts
with those three fields is an ordinary aggregate, so each task keeps only its
local winner per code before the shuffle: repeated copies and hot codes are
combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.operators.sequences import chunk_of, with_neighbours

WINNER_ORDER = ("last_modified_t", "file_id", "line_no")

# Versions of a product are cut into chunks of this many seconds of
# last_modified_t before numbering, so one product with very many versions is
# numbered by many tasks.
VERSION_CHUNK_SECONDS = 30 * 86_400


def current_versions(export: DataFrame, columns: Sequence[str] = (), with_versions: bool = False,
                     within: Sequence[str] = ()) -> DataFrame:
    """One row per code: the winning line's code, last_modified_t, file_id,
    line_no and ``columns``; with ``with_versions`` also the number of distinct
    (file_id, line_no) lines of the code. ``within`` names columns whose values are
    treated as exports of their own, each with one row per code.

    A line replaces the stored one when its last_modified_t is greater; on equal
    times the later file, then the greater line number, wins. Merging files one
    at a time in delivery order with that rule gives the same result, so a stale
    re-export (older time in a later file) never wins.
    """
    extra = [c for c in columns if c not in ("code", *WINNER_ORDER)]
    best = F.max(F.struct(*WINNER_ORDER, *extra)).alias("_w")
    aggs = [best]
    if with_versions:
        aggs.append(F.count_distinct("file_id", "line_no").cast("bigint").alias("versions"))
    out = export.groupBy(*within, "code").agg(*aggs)
    cols = ["code", *[F.col(f"_w.{c}").alias(c) for c in (*WINNER_ORDER, *extra)]]
    if with_versions:
        cols.append("versions")
    return out.select(*cols)


def distinct_lines(export: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (file_id, line_no); repeated copies are identical, so any copy serves.

    A copy is kept as a whole: with a ``first`` for each column, a flag for each would be shuffled too."""
    cols = [c for c in columns if c not in ("file_id", "line_no")]
    return (export.groupBy("file_id", "line_no")
            .agg(F.first(F.struct(*cols)).alias("_line"))
            .select("file_id", "line_no", *[F.col(f"_line.{c}").alias(c) for c in cols]))


def version_history(export: DataFrame) -> DataFrame:
    """Slowly changing history: each distinct line of a code is a version, ordered
    by (last_modified_t, file_id, line_no) and numbered from 1; it is valid from its
    last_modified_t until the next version's, and the last one is current."""
    lines = distinct_lines(export, ["code", "last_modified_t"])
    seq = with_neighbours(lines, ["code"], list(WINNER_ORDER),
                          chunk_of(F.col("last_modified_t"), VERSION_CHUNK_SECONDS),
                          carry=["last_modified_t"])
    return seq.select(
        "code", F.col("_seq").cast("int").alias("version"), "file_id", "line_no",
        F.timestamp_seconds("last_modified_t").alias("valid_from"),
        F.timestamp_seconds(F.col("_next.last_modified_t")).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"))


def nutrient_changes(export: DataFrame, features: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """For each version after the first and each feature whose value differs from
    the previous version's: code, version, feature name, old and new value.

    Null and NaN both mean missing and equal each other; missing versus present
    counts as a change.
    """
    names = list(names or features)
    lines = distinct_lines(export, ["code", "last_modified_t", *features])
    clean = lines.select("code", "file_id", "line_no", "last_modified_t",
                         *[F.when(~F.isnan(F.col(f)), F.col(f)).alias(f) for f in features])
    seq = with_neighbours(clean, ["code"], list(WINNER_ORDER),
                          chunk_of(F.col("last_modified_t"), VERSION_CHUNK_SECONDS),
                          carry=list(features))
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"_prev.{f}").alias("old_value"),
                                 F.col(f).alias("new_value"))
                        for f, n in zip(features, names)])
    changed = (seq.where(F.col("_seq") > 1)
               .select("code", F.col("_seq").cast("int").alias("version"), F.inline(entries)))
    return changed.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def stale_lines(export: DataFrame) -> DataFrame:
    """Lines that arrive in a later file yet carry an older last_modified_t than a
    version of the same code delivered in an earlier file."""
    lines = distinct_lines(export, ["code", "last_modified_t"])
    per_file = lines.groupBy("code", "file_id").agg(F.max("last_modified_t").alias("_file_max"))
    earlier = Window.partitionBy("code").orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)
    newest = per_file.select("code", "file_id", F.max("_file_max").over(earlier).alias("newest_before"))
    return (lines.join(newest, ["code", "file_id"])
            .where(F.col("last_modified_t") < F.col("newest_before"))
            .select("code", "file_id", "line_no", "last_modified_t", "newest_before"))


def repeated_lines(export: DataFrame) -> DataFrame:
    """File lines delivered in more than one identical copy, with the copy count."""
    return (export.groupBy("file_id", "line_no")
            .agg(F.first("code").alias("code"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("file_id", "line_no", "code", F.col("copies").cast("bigint").alias("copies")))


def file_line_counts(export: DataFrame, files: DataFrame) -> DataFrame:
    """Each delivered file's declared line count against the lines received:
    received rows (copies counted), distinct line numbers and an ok/mismatch status."""
    received = export.groupBy("file_id").agg(F.count(F.lit(1)).alias("received_rows"),
                                             F.count_distinct("line_no").alias("distinct_lines"))
    joined = files.join(received, "file_id", "left")
    rr = F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_id", "file_name", "kind", F.col("declared_rows").cast("bigint").alias("declared_rows"),
        rr.alias("received_rows"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.when(F.col("declared_rows") == rr, F.lit("ok")).otherwise(F.lit("mismatch")).alias("status"))
