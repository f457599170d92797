"""Shared fixtures: one local Spark session, DuckDB views over catalogue folders,
and a comparison of result frames that tolerates floating-point rounding."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from segmenta.session import build_session

TABLES = ("product_export", "product_edits", "export_files", "contributors", "feature_catalog",
          "part", "lineitem", "embeddings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="segmenta-tests-")
    session = build_session("local[4]", app_name="segmenta-tests", shuffle_partitions=4,
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="segmenta-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo is not None else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+024.6f}")
                 for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Equal as multisets of rows, in the column order of ``expected``; doubles
    within a tolerance. With ``key``, rows are matched by key columns first."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if key:
        a = actual.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
        e = expected.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
        ra, re_ = _rows(a), _rows(e)
    else:
        ra, re_ = sorted(_rows(actual), key=_key), sorted(_rows(expected), key=_key)
    for i, (x, y) in enumerate(zip(ra, re_)):
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel, abs_), f"row {i} column {expected.columns[j]}: {u!r} != {v!r}\n{x}\n{y}"


def compare_with_sql(spark_df, con: duckdb.DuckDBPyConnection, sql: str, key: list[str] | None = None,
                     rel: float = 1e-9, abs_: float = 1e-9) -> None:
    actual = spark_df.toPandas()
    expected = con.execute(sql).df()
    assert_same_rows(actual, expected, key=key, rel=rel, abs_=abs_)
