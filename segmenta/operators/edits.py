"""Field edits: replay removal, code checks, value parsing, last-edit-wins
resolution, overlay onto products, late arrivals and editor sessions.

Edits arrive as single-field changes with replays. Every step that picks one
edit among several uses the maximum (or minimum) of a struct whose leading
fields are the ordering, which aggregates map-side, so a hot product or editor
never gathers all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.functions.barcode import ean13_status, strip_spaces
from segmenta.functions.text import simple_key
from segmenta.functions.times import elapsed_seconds, epoch_micros
from segmenta.functions.values import parse_typed_number
from segmenta.operators.sequences import chunk_of, with_neighbours
from segmenta.spec import FeatureSpec

EDIT_CONTENT = ("code", "field", "value_text", "action", "editor", "edited_at")

# Editor sessions are split into chunks of this many seconds of edit time, so one
# very active account is sessionised by many tasks.
SESSION_CHUNK_SECONDS = 3_600


def dedup_replays(edits: DataFrame, content: Sequence[str] = EDIT_CONTENT) -> DataFrame:
    """One row per edit_id with its ``content``, its earliest arrival and the number of arrivals."""
    first = F.min(F.struct("received_at", *content)).alias("_f")
    out = edits.groupBy("edit_id").agg(first, F.count(F.lit(1)).cast("bigint").alias("arrivals"))
    return out.select("edit_id", *[F.col(f"_f.{c}").alias(c) for c in content],
                      F.col("_f.received_at").alias("received_at"), "arrivals")


def code_checks(edits: DataFrame) -> DataFrame:
    """Add ``code_key`` (trimmed code) and ``code_status`` (null when valid)."""
    key = strip_spaces(F.col("code"))
    return edits.withColumn("code_key", key).withColumn("code_status", ean13_status(key))


def parse_values(edits: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``feature`` (the catalogue feature whose raw name is the trimmed,
    lower-cased field, else null), ``value`` and ``status``: 'not_a_feature',
    'unset', 'ok' or 'unparsable'."""
    field_key = F.lower(F.trim(F.col("field")))
    feature = F.lit(None).cast("string")
    # The catalogue is a fixed list of names: a CASE expression replaces a join.
    for f in spec.features:
        feature = F.when(field_key == F.lit(spec.raw_name(f)), F.lit(f)).otherwise(feature)
    number = parse_typed_number(F.col("value_text"))
    out = edits.withColumn("feature", feature)
    status = (F.when(F.col("feature").isNull(), F.lit("not_a_feature"))
              .when(F.col("action") == "unset", F.lit("unset"))
              .when(number.isNotNull(), F.lit("ok"))
              .otherwise(F.lit("unparsable")))
    value = F.when(status == "ok", number)
    return out.withColumn("value", value).withColumn("status", status)


def usable_edits(edits: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Distinct edits with a valid code and a value that sets or unsets a feature: ``edit_id``,
    ``code_key``, ``feature``, ``value`` and ``edited_at``.

    Texts are read before replays are removed, so that they needn't be shuffled. An edit whose
    first arrival isn't usable stays out, so such arrivals are kept until then, without content."""
    checked = parse_values(code_checks(edits), spec)
    is_usable = F.col("code_status").isNull() & F.col("status").isin("ok", "unset")
    usable = F.when(is_usable, F.struct("code_key", "feature", "value", "edited_at")).alias("usable")
    distinct = dedup_replays(checked.select("edit_id", "received_at", usable), ["usable"])
    return distinct.where(F.col("usable").isNotNull()).select("edit_id", "usable.*")


def resolve(usable: DataFrame) -> DataFrame:
    """The winning edit per (trimmed code, feature): latest edited_at, then the
    greatest edit_id. Arrival order does not matter, so late edits can still win."""
    best = F.max(F.struct("edited_at", "edit_id", "value")).alias("_w")
    out = usable.groupBy(F.col("code_key").alias("code"), "feature").agg(best)
    return out.select("code", "feature", F.col("_w.value").alias("value"),
                      F.col("_w.edited_at").alias("edited_at"), F.col("_w.edit_id").alias("edit_id"))


def overlay(products: DataFrame, resolved: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Apply resolved edits made after a product's current version onto its features.

    ``products`` holds one row per code with ``last_modified_t`` and the
    features. Edits are pivoted to one row per code (one column per feature,
    a known list) and joined by code; an unset edit empties the value.
    """
    newer = (resolved.join(products.select("code", "last_modified_t"), "code")
             .where(F.col("edited_at") > F.timestamp_seconds("last_modified_t")))
    pivoted = (newer.groupBy("code")
               .pivot("feature", list(spec.features))
               .agg(F.first(F.struct(F.lit(True).alias("hit"), F.col("value").alias("v")))))
    present = [f for f in spec.features if f in pivoted.columns]
    applied = F.lit(0)
    for f in present:
        applied = applied + F.when(F.col(f"_e.{f}").isNotNull(), 1).otherwise(0)
    edits_wide = pivoted.select("code", F.struct(*[F.col(f) for f in present]).alias("_e"))
    joined = products.join(edits_wide, "code", "left")
    cols = []
    for f in spec.features:
        if f in present:
            hit = F.col(f"_e.{f}").isNotNull()
            typ = "bigint" if spec.value_types.get(f) == "bigint" else "double"
            cols.append(F.when(hit, F.col(f"_e.{f}.v").cast(typ)).otherwise(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
    other = [c for c in products.columns if c not in spec.features]
    return joined.select(*other, *cols,
                         F.coalesce(applied, F.lit(0)).cast("int").alias("edits_applied"))


def late_edits(edits: DataFrame, min_delay_seconds: int = 86_400) -> DataFrame:
    """Distinct edits (earliest arrival) that reached the catalogue more than
    ``min_delay_seconds`` after they were made."""
    distinct = dedup_replays(edits)
    delay = elapsed_seconds("edited_at", "received_at")
    return (distinct.select("edit_id", "code", "edited_at", "received_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > min_delay_seconds))


def editor_sessions(edits: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Sessions of each editor (trimmed, lower-cased): edits in edited_at order, a
    new session starting when the gap to the previous edit exceeds ``gap_seconds``.

    Both passes number rows with ``with_neighbours`` chunked by hour of edit
    time, so one editor's edits are spread over many tasks. The first pass marks
    session starts and ends; the second pairs each start with the end that
    follows it among those few boundary rows.
    """
    distinct = dedup_replays(edits).select("edit_id", simple_key(F.col("editor")).alias("editor"), "edited_at")
    gap = F.lit(gap_seconds * 1_000_000)
    chunk = chunk_of(epoch_micros("edited_at") / 1_000_000, SESSION_CHUNK_SECONDS)
    seq = with_neighbours(distinct, ["editor"], ["edited_at", "edit_id"], chunk, carry=["edited_at"])
    is_start = F.col("_prev").isNull() | (epoch_micros("edited_at") - epoch_micros("_prev.edited_at") > gap)
    is_end = F.col("_next").isNull() | (epoch_micros("_next.edited_at") - epoch_micros("edited_at") > gap)
    bounds = (seq.select("editor", "edit_id", "edited_at", F.col("_seq").alias("pos"),
                         is_start.alias("is_start"), is_end.alias("is_end"))
              .where(F.col("is_start") | F.col("is_end")))
    chunk2 = chunk_of(epoch_micros("edited_at") / 1_000_000, SESSION_CHUNK_SECONDS)
    paired = with_neighbours(bounds, ["editor"], ["edited_at", "edit_id"], chunk2, carry=["edited_at", "pos"])
    starts = paired.where("is_start")
    end_at = F.when(F.col("is_end"), F.col("edited_at")).otherwise(F.col("_next.edited_at"))
    n = F.when(F.col("is_end"), F.lit(1)).otherwise(F.col("_next.pos") - F.col("pos") + 1)
    return starts.select("editor", F.col("edited_at").alias("session_start"), end_at.alias("session_end"),
                         n.cast("bigint").alias("edits"))


def unknown_product_edits(edits: DataFrame, export: DataFrame) -> DataFrame:
    """Distinct edits with a valid trimmed code that names no product in the export."""
    checked = code_checks(dedup_replays(edits)).where(F.col("code_status").isNull())
    codes = export.select(F.col("code").alias("code_key")).distinct()
    return (checked.join(codes, "code_key", "left_anti")
            .select("edit_id", F.col("code_key").alias("code"), "edited_at"))


def failing_codes(edits: DataFrame) -> DataFrame:
    """Distinct edits whose trimmed code is not a valid EAN-13 barcode, with the reason."""
    checked = code_checks(dedup_replays(edits)).where(F.col("code_status").isNotNull())
    return checked.select("edit_id", "code", F.col("code_status").alias("status"))

