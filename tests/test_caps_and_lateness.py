"""The upload cap, many clusters, published rows without vectors, and late edits."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from conftest import duck, tables_dir
from segmenta.plans import products
from segmenta.sources import tables
from segmenta.streaming import edit_streams


@pytest.mark.parametrize("limit", [1, 500, 929, 50_000])
def test_head_rows_count_every_copy(spark, limit):
    folder = tables_dir("sf0.001")
    expected = duck(folder).execute(products.EXPORT_HEAD_ROWS_SQL.replace("50000", str(limit))).fetchall()
    got = [tuple(r) for r in products.export_head_rows(spark, folder, limit).collect()]
    assert sorted(got) == sorted(expected)


def test_published_rows_have_no_vectors(spark, scratch_dir):
    df = spark.range(5).select("id", F.lit(1).alias("cluster"), array_to_vector(F.array(F.lit(1.0))).alias("features"))
    assert tables.publish_clusters(df, os.path.join(scratch_dir, "out")).columns == ["id", "cluster"]


def test_one_wrong_clock_makes_no_edit_late(spark, scratch_dir):
    """Made-up edits, one a day; the third claims a time years ahead, and one arrives weeks late."""
    day = lambda i: datetime(2020, 1, 1, 12) + timedelta(days=i)
    batches = [[(i, day(i) + timedelta(days=2000 * (i == 2)), day(i), "ann")] for i in range(10)]
    batches[8].append((100, day(1), day(8), "bob"))
    landing, sink, checkpoint = (os.path.join(scratch_dir, n) for n in ("landing", "sink", "checkpoint"))
    for batch in batches:
        df = spark.createDataFrame(batch, "edit_id long, edited_at timestamp, received_at timestamp, editor string")
        df.coalesce(1).write.mode("append").parquet(landing)
        edit_streams.start_daily_edit_counts_with_watermark(spark, landing, df.schema, sink, checkpoint).awaitTermination()
    counts = {str(r["day"]): (r["edits"], r["editors"]) for r in edit_streams.read_watermarked_days(spark, sink).collect()}
    assert counts == {str(day(i).date()): (1, 1) for i in range(10)}
