"""Fitted models in the shared folder, found again by the files they were fitted on.

Reports on the same data share one fit, also across sessions, and a table that has changed
gets a new one. A model counts once it is named in the list of its kind, so a fit that
breaks off leaves nothing that could be read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.session import checkpoint_dir
from segmenta.sources.catalog import new_folder

ENTRY = "state string, folder string"
PUBLISHED = "owner string, version bigint, folder string"


def state_of(spark: SparkSession, paths: Sequence[str]) -> str:
    """Changes whenever a file below ``paths`` is added, removed or written anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return ":".join(map(str, files.agg(F.count("*"), F.sum(mark)).first()))


def _entries(spark: SparkSession, kind: str, schema: str = ENTRY) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{checkpoint_dir(spark)}/models/{kind}")
    except AnalysisException:  # no model of this kind yet
        return spark.createDataFrame([], schema)


def _add_entry(spark: SparkSession, kind: str, entry: tuple, schema: str = ENTRY) -> None:
    spark.createDataFrame([entry], schema).coalesce(1).write.mode("append").parquet(f"{checkpoint_dir(spark)}/models/{kind}")


def stored_model(spark: SparkSession, kind: str, paths: Sequence[str], fit: Callable[[str], None]) -> str:
    """Folder of the model of this ``kind`` for the present files below ``paths``. If there is
    none, ``fit`` writes it to the new folder that it is given."""
    state = state_of(spark, paths)
    folder = _entries(spark, kind).where(F.col("state") == state).agg(F.min("folder")).first()[0]
    if folder is None:
        folder = new_folder(spark, f"model-{kind}")
        fit(folder)
        _add_entry(spark, kind, (state, folder))
    return folder


def _latest(spark: SparkSession, kind: str, owner: str) -> tuple[int, str | None]:
    latest = _entries(spark, kind, PUBLISHED).where(F.col("owner") == owner).agg(F.max(F.struct("version", "folder"))).first()[0]
    return (latest["version"], latest["folder"]) if latest else (0, None)


def publish_model(spark: SparkSession, kind: str, owner: str, folder: str) -> None:
    """Make the model in ``folder`` the one that scoring jobs of ``owner``, such as a catalogue's path, use."""
    version, present = _latest(spark, kind, owner)
    if folder != present:
        _add_entry(spark, kind, (owner, version + 1, folder), PUBLISHED)


def published_model(spark: SparkSession, kind: str, owner: str) -> str | None:
    """Folder of the model that was published last for ``owner``; None if there is none."""
    return _latest(spark, kind, owner)[1]
