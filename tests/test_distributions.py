"""Running sums over ranges, drift, threshold curves, wide regressions and predicted grades against
plain versions in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import tables_dir
from segmenta.plans import distributions
from segmenta.sources import catalog


@pytest.mark.parametrize("range_rows", [7, 1000])
def test_running_sums_across_ranges(spark, range_rows):
    rng = np.random.default_rng(1)
    rows = [(k, float(v), int(rng.integers(0, 9))) for k, n in (("a", 90), ("b", 1), ("c", 30)) for v in rng.permutation(n)]
    df = spark.createDataFrame(rows, "key string, value double, n long")
    found = distributions.running_sums(df, "key", "value", ["n"], range_rows).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_until == sum(n for k, v, n in rows if k == r.key and v <= r.value) and r.n_all == sum(n for k, _, n in rows if k == r.key)


def largest_gap(a, b):
    at = np.concatenate([a, b])
    return np.abs((np.sort(a).searchsorted(at, "right") / len(a)) - np.sort(b).searchsorted(at, "right") / len(b)).max()


def test_drift_equals_the_plain_distance(spark):
    base = tables_dir("odd")
    rows = distributions.new_delivery_drift(spark, base).collect()
    export = catalog.export(spark, base).toPandas()
    new = export["file_id"] == export["file_id"].max()
    assert len(rows) == 73
    for r in rows:
        a, b = (export.loc[side, r.feature].astype(float).dropna().to_numpy() for side in (~new, new))
        assert (r.earlier_filled, r.new_filled) == pytest.approx((len(a) / (~new).sum(), len(b) / new.sum()))
        assert r.distance is None if not len(a) or not len(b) else r.distance == pytest.approx(largest_gap(a, b))


def test_area_under_the_threshold_curve_counts_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [("x", round(float(s), 1), bool(rng.random() < s)) for s in rng.random(200)] + [("y", 0.5, True), ("y", 0.5, True)]
    found = distributions.threshold_curves(spark.createDataFrame(rows, "grade string, score double, right boolean"), "grade", "score", "right", range_rows=3).toPandas()
    curve = found[found["grade"] == "x"].sort_values("threshold", ascending=False)
    area = np.trapezoid([0, *curve["true_positive_rate"]], [0, *curve["false_positive_rate"]])
    good, bad = (np.array([s for k, s, right in rows if k == "x" and right == side]) for side in (True, False))
    assert area == pytest.approx(((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2))
    only = found[found["grade"] == "y"].iloc[0]
    assert (only["true_positives"], only["false_positives"]) == (2, 0) and np.isnan(only["false_positive_rate"])
