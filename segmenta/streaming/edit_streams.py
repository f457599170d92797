"""Structured Streaming jobs over the field-edit feed.

Edits land as Parquet files in a folder; each job reads that folder as a stream,
keeps its state in a checkpoint folder and writes every micro-batch into its own
``batch_id=<n>`` sub-folder of a sink. A micro-batch that is re-run after a
failure overwrites its own sub-folder, and the checkpoint records the read
position and state only after the sink write, so stopping and restarting a job
neither loses nor doubles an edit.

* ``daily_edit_counts``: exact edits and distinct editors per day. Replays are
  removed by streaming deduplication on edit_id; each new edit is counted once
  into per-batch partial counts that the reader adds up.
* ``daily_edit_counts_with_watermark``: the same counts with bounded state. Edits
  that arrive later than the allowed lateness are dropped, however the stream is cut into
  batches; the watermark only bounds the state. The reader takes the newest count of each day.
* ``latest_field_values``: streaming upsert of the winning edit per (product,
  feature); the state is a built-in streaming aggregation (maximum of
  (edited_at, edit_id, value)), so a late or replayed edit changes state only
  when it wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from segmenta.functions.text import simple_key
from segmenta.operators import edits as ed
from segmenta.spec import FeatureSpec


def edit_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder of edit files as a stream, with UTC timestamps."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source_dir)
    return stream.select(*[F.col(c).cast("timestamp").alias(c) if c in ("edited_at", "received_at") else F.col(c)
                           for c in stream.columns])


def _batch_writer(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def _start(frame: DataFrame, sink_dir: str, checkpoint: str, mode: str, name: str,
           available_now: bool = True) -> StreamingQuery:
    writer = (frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(sink_dir)).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _daily_partial(batch: DataFrame) -> DataFrame:
    return (batch.select(F.to_date("edited_at").alias("day"), simple_key(F.col("editor")).alias("editor"))
            .groupBy("day", "editor").agg(F.count(F.lit(1)).alias("n")))


def start_daily_edit_counts(spark: SparkSession, source_dir: str, schema: T.StructType, sink_dir: str,
                            checkpoint: str, files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the exact daily edit-count stream. Streaming deduplication passes each
    edit_id on once; every batch writes (day, editor, n) counts of those new
    edits, aggregated within the batch."""
    first_seen = edit_stream(spark, source_dir, schema, files_per_trigger).dropDuplicates(["edit_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        _daily_partial(batch).write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")

    writer = (first_seen.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(write).queryName("daily_edit_counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_edit_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The daily counts so far: partial counts of all batches added up."""
    parts = spark.read.parquet(sink_dir)
    per_editor = parts.groupBy("day", "editor").agg(F.sum("n").alias("n"))
    return per_editor.groupBy("day").agg(F.sum("n").cast("bigint").alias("edits"),
                                         F.count(F.lit(1)).cast("bigint").alias("editors"))


def start_daily_edit_counts_with_watermark(spark: SparkSession, source_dir: str, schema: T.StructType,
                                           sink_dir: str, checkpoint: str, allowed_lateness: str = "1 day",
                                           files_per_trigger: int | None = None,
                                           available_now: bool = True) -> StreamingQuery:
    """Start the bounded-state daily counts: replays are removed within the watermark, and
    every batch writes the days it changed with their edits and estimated editors so far.

    An edit counts at the earlier of its edit and arrival times, so one edit with a wrong
    clock can't move the watermark ahead and make all later edits look late."""
    stream = edit_stream(spark, source_dir, schema, files_per_trigger)
    on_time = stream.where(F.col("received_at") <= F.col("edited_at") + F.expr(f"INTERVAL '{allowed_lateness}'"))
    timed = (on_time.withColumn("counted_at", F.least("edited_at", "received_at"))
             .withWatermark("counted_at", allowed_lateness).dropDuplicatesWithinWatermark(["edit_id"]))
    daily = (timed.groupBy(F.window("counted_at", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("edits"),
                  F.approx_count_distinct(simple_key(F.col("editor")), 0.01).alias("editors"))
             .select(F.to_date(F.col("w.start")).alias("day"), "edits", "editors"))
    return _start(daily, sink_dir, checkpoint, "update", "daily_edit_counts_with_watermark", available_now)


def read_watermarked_days(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The newest counts of each day; a day's edits only ever increase."""
    newest = F.max(F.struct(F.col("edits").cast("bigint").alias("edits"), F.col("editors").cast("bigint").alias("editors")))
    return spark.read.parquet(sink_dir).groupBy("day").agg(newest.alias("c")).select("day", "c.*")


def start_latest_field_values(spark: SparkSession, source_dir: str, schema: T.StructType, spec: FeatureSpec,
                              sink_dir: str, checkpoint: str, files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the current-value upsert: usable edits (valid code, parsable value or
    unset) are reduced to the winning edit per (trimmed code, feature) in
    streaming state; every batch writes the pairs whose winner it touched."""
    stream = edit_stream(spark, source_dir, schema, files_per_trigger)
    usable = ed.parse_values(ed.code_checks(stream), spec)
    usable = usable.where(F.col("code_status").isNull() & F.col("status").isin("ok", "unset"))
    best = F.max(F.struct("edited_at", "edit_id", "value")).alias("_w")
    winners = (usable.groupBy(F.col("code_key").alias("code"), "feature").agg(best)
               .select("code", "feature", F.col("_w.value").alias("value"),
                       F.col("_w.edited_at").alias("edited_at"), F.col("_w.edit_id").alias("edit_id")))
    return _start(winners, sink_dir, checkpoint, "update", "latest_field_values", available_now)


def read_current_values(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current-value table: for each (code, feature) the winner over all
    batches (winners only ever increase, so the maximum is the latest upsert)."""
    rows = spark.read.parquet(sink_dir)
    best = F.max(F.struct("edited_at", "edit_id", "value")).alias("_w")
    return (rows.groupBy("code", "feature").agg(best)
            .select("code", "feature", F.col("_w.value").alias("value"),
                    F.col("_w.edited_at").cast("timestamp_ntz").alias("edited_at"),
                    F.col("_w.edit_id").alias("edit_id")))


def compact_current_values(spark: SparkSession, sink_dir: str, target: str) -> DataFrame:
    """Write the current-value table as one compact Parquet folder ``target``."""
    read_current_values(spark, sink_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
