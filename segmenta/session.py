"""Spark session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes. Adaptive execution re-plans shuffles at run time:
# it coalesces small shuffle partitions, splits skewed join partitions and turns
# sort-merge joins into broadcast joins only once the real size is known.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    METHOD_LIMIT: "8000",
}


def build_session(master: str = "local[*]", app_name: str = "segmenta",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``shuffle_partitions`` unset and let adaptive execution
    size the shuffles; on one machine a small number avoids empty tasks.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Run jobs on rows of many columns in a session of any settings.

    The JVM interprets methods of over 8,000 bytes instead of compiling them, and the code that
    Spark generates for 73 features is longer. With this limit Spark splits it into short ones."""
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, RECOMMENDED_CONF[METHOD_LIMIT])
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, store models or keep streaming state write below this folder, so
    that a lost executor never takes state with it. A session that runs on one machine gets
    a new temporary folder if none is set; on a cluster the setting is required.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        value = tempfile.mkdtemp(prefix="segmenta-")
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")
