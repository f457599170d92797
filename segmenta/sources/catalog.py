"""Access to a catalogue folder: one Parquet table per name under a base path.

Reads are lazy; Catalyst prunes columns and pushes filters into each scan, so
callers select only what they use.

Model fits pass over their rows many times and keep them as vectors, which take several times
the room of the files. So rows are dealt anew before a fit: a small table over all cores, and a
large one in pieces that stay small in memory.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from segmenta.operators.sampling import rebalance
from segmenta.session import checkpoint_dir, small_methods
from segmenta.spec import FeatureSpec

EXPORT = "product_export"
EDITS = "product_edits"
FILES = "export_files"
CONTRIBUTORS = "contributors"
FEATURE_CATALOG = "feature_catalog"

VALUE_BYTES = 8  # bytes that a value takes in memory


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan table ``name`` of the catalogue folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def spread(df: DataFrame, keys: Sequence[str] = ("file_id", "line_no"), values: int | None = None) -> DataFrame:
    """``df`` dealt by near-unique ``keys`` (those it has) over as many tasks as run at once, or more
    if their rows would take up more memory than a piece of a file may have.

    The rows are counted for it, as the size of compressed files tells little about them. Each has
    as many ``values`` as columns, unless given."""
    spark = df.sparkSession
    size = df.count() * (values or len(df.columns)) * VALUE_BYTES
    split = int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / split))
    return rebalance(df, tasks, [k for k in keys if k in df.columns])


@contextmanager
def fit_rows(df: DataFrame, keys: Sequence[str] = ("file_id", "line_no"), values: int | None = None) -> Iterator[DataFrame]:
    """The rows of ``df``, dealt by ``spread``, for the time of a fit.

    A fit asks for its rows about ten times, if only to look at the first one, and each time
    they would be read and dealt anew. They are kept on disk, since the fit holds a copy of its own in memory."""
    with small_methods(df.sparkSession):
        rows = spread(df, keys, values).persist(StorageLevel.DISK_ONLY)
        try:
            yield rows
        finally:
            rows.unpersist()


@contextmanager
def fit_vectors(df: DataFrame, assembler: VectorAssembler, keys: Sequence[str] = ("file_id", "line_no")) -> Iterator[DataFrame]:
    """The vectors that ``assembler`` makes of the rows of ``df``, dealt and kept like ``fit_rows``.

    They are packed before they are dealt, as a fit takes much longer to read back rows of many columns."""
    packed = assembler.transform(df).select(*[k for k in keys if k in df.columns], assembler.getOutputCol())
    with fit_rows(packed, keys, len(assembler.getInputCols())) as rows:
        # Without the keys these are not the kept rows themselves, of which a fit would hold no copy in memory.
        yield rows.select(assembler.getOutputCol())


def export(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, EXPORT)


def edits(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, EDITS)


def export_files(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, FILES)


def contributors(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, CONTRIBUTORS)


def feature_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, FEATURE_CATALOG)


def feature_spec(spark: SparkSession, base: str) -> FeatureSpec:
    return FeatureSpec.from_catalog(feature_catalog(spark, base))
