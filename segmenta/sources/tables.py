"""Sources and sinks: delimited exports, warehouse tables (catalog or JDBC) and
Parquet marts.

Everything is a distributed read or write: each task reads its own split of a
file and each task writes its own part of a table, so nothing passes through
the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.operators.sampling import limit_rows

# Text values that mean "missing" in delivered exports, as pandas reads them by default.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                  "nan", "null")


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files below ``path``, grouped by their first line. Empty files are left out.

    For the time of this read every piece of a file gets a task of its own, which stops
    after the first lines."""
    def first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield f[f["start"] == 0].head(1)
                return

    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        found = lines.mapInPandas(first, lines.schema).groupBy("value").agg(F.array_sort(F.collect_list("path")).alias("paths")).collect()
    finally:
        spark.conf.set(cost, before)
    return sorted([re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(p)) for p in r.paths] for r in found)


PIECE = ["_path", "_start"]


def with_places(rows: DataFrame) -> DataFrame:
    """Rows just read from files with the piece of a file that each comes from and an ``_id`` that
    grows by one from line to line of it."""
    return rows.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_id"))


def first_lines(placed: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of ``with_places``, in the order of file name and line.

    Only the rows of each piece are counted. That tells which pieces lie before the cap and
    the number of each of their lines, so nothing is sorted or shuffled."""
    before = F.sum("_rows").over(Window.orderBy(*PIECE)) - F.col("_rows")
    pieces = placed.groupBy(PIECE).agg(F.count("*").alias("_rows"), F.min("_id").alias("_first")).withColumn("_before", before)
    wanted = placed.join(F.broadcast(pieces.where(F.col("_before") < n)), PIECE)
    return wanted.where(F.col("_before") + F.col("_id") - F.col("_first") < n).drop(*PIECE, "_id", "_rows", "_first", "_before")


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", types: Mapping[str, str] | None = None,
                   multiline: bool = False, first: int | None = None) -> DataFrame:
    """Read delimited text with a header in each file.

    Columns are matched by name, so files may order them differently or lack some (null).
    Every field is read as text first, missing-value tokens become null, then
    columns are cast: to ``types`` where given, otherwise to the narrowest of
    bigint, double or string that holds every value (decided in one aggregation
    pass). ``multiline`` allows quoted line breaks but makes each file one split.
    ``first`` takes only so many lines, in the order of file name and line.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("multiLine", multiline).option("inferSchema", False))
    groups = files_by_header(spark, path)
    parts = [reader.csv(files) for files in groups] if len(groups) > 1 else [reader.csv(path)]
    if first is not None:
        parts = [with_places(part) for part in parts]
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if first is not None:
        raw = first_lines(raw, first)
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    cleaned = raw.select(*[F.when(~F.array_contains(tokens, F.trim(F.col(f"`{c}`"))), F.col(f"`{c}`"))
                           .alias(c) for c in raw.columns])
    if types is None:
        types = infer_types(cleaned)
    return cleaned.select(*[F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in cleaned.columns])


def infer_types(df: DataFrame) -> dict[str, str]:
    """The narrowest type (bigint, double, string) holding every non-null value of
    each text column, decided in one pass with ``try_cast``-style checks."""
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs += [F.count_if(col.isNotNull() & F.expr(f"try_cast(`{c}` AS BIGINT)").isNull()).alias(f"l{i}"),
                 F.count_if(col.isNotNull() & F.expr(f"try_cast(`{c}` AS DOUBLE)").isNull()).alias(f"d{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(df.columns):
        out[c] = "bigint" if row[f"l{i}"] == 0 else ("double" if row[f"d{i}"] == 0 else "string")
    return out


def ensure_table(spark: SparkSession, target: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Create catalog table ``target`` shaped like ``schema``; no-op when it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} ({schema.toDDL()}) USING {fmt}")


def append_table(df: DataFrame, target: str, mode: str = "append") -> None:
    """Write every row to a catalog table or Parquet folder, matching columns by
    name, without deduplication. ``mode='overwrite'`` replaces the contents."""
    if _is_path(target):
        df.write.mode(mode).parquet(target)
    elif mode == "append" and df.sparkSession.catalog.tableExists(target):
        existing = df.sparkSession.table(target).columns
        df.select(*existing).write.insertInto(target)
    else:
        df.write.mode(mode).format("parquet").saveAsTable(target)


def read_table(spark: SparkSession, target: str, limit: int | None = None,
               order_by: Sequence[str] | None = None) -> DataFrame:
    """All columns of a catalog table or Parquet folder, up to ``limit`` rows.

    A limit without ``order_by`` takes any rows; with it the cap is repeatable.
    """
    df = spark.read.parquet(target) if _is_path(target) else spark.table(target)
    return limit_rows(df, limit, order_by) if limit is not None else df


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a folder that doesn't exist yet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_mart(df: DataFrame, path: str) -> None:
    """Write the Parquet snapshot of a mart, replacing the previous one."""
    df.write.mode("overwrite").parquet(path)


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def publish_clusters(df: DataFrame, target: str, mode: str = "append") -> DataFrame:
    """Write rows with their unscaled features and ``cluster`` (no vector columns)
    to a table or folder, creating it when needed; returns the target read back."""
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, VectorUDT)]
    out = df.select(*keep).withColumn("cluster", F.col("cluster").cast("bigint"))
    append_table(out, target, mode=mode)
    return read_table(df.sparkSession, target)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table over JDBC, split into ``num_partitions`` range reads
    on ``partition_column`` when given (one connection per task)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: Mapping[str, str] | None = None, batch_size: int = 10_000,
               create_table_options: str | None = None) -> None:
    """Bulk-insert rows over JDBC, one connection per task and ``batch_size`` rows
    per batch; the writer creates the table when it does not exist."""
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
