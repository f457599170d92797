"""Nearest vectors against a full matrix product."""

from __future__ import annotations

import numpy as np
import pytest

from segmenta.llm.nearest import nearest_vectors

VECTOR = "vec_id long, embedding array<float>, label int, shard string"


def vectors(spark, x: np.ndarray, extra=()):
    return spark.createDataFrame([(i, [float(v) for v in row], 0, "?") for i, row in enumerate(x)] + list(extra), VECTOR)


def test_few_and_no_vectors(spark):
    df = vectors(spark, np.eye(3, dtype=np.float32))
    assert [tuple(r) for r in nearest_vectors(df, df.filter("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0)]
    assert nearest_vectors(df.limit(0), df).collect() == [] and nearest_vectors(df, df.limit(0)).collect() == []
