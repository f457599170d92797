"""Held-out accuracy of the text classifiers, and their answers to odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from made_up import documents, odd_texts
from segmenta.llm.labelled import held_out, labelled_texts
from segmenta.llm.quality_votes import fit_voters, quality_score
from segmenta.llm.toxicity import fit_toxicity, fit_weights, swap_identities, toxicity_score


def balanced_accuracy(pdf, label: str, cut: float) -> float:
    right = (pdf["score"] >= cut) == (pdf[label] == 1)
    return (right[pdf[label] == 1].mean() + right[pdf[label] == 0].mean()) / 2


@pytest.mark.parametrize("label, fit, scorer, cut, least", [("toxic", fit_toxicity, toxicity_score, 0.3, 0.9),
                                                            ("quality", fit_voters, quality_score, 0.7, 0.9)])
def test_classifier(spark, label, fit, scorer, cut, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    score = scorer(fit(docs, labels))
    pdf = docs.join(labels, "doc_id").filter(held_out()).select(label, score("text").alias("score")).toPandas()
    print(label, balanced_accuracy(pdf, label, cut))
    assert balanced_accuracy(pdf, label, cut) >= least
    odd = documents(spark, odd_texts(), clashing=True)
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())
    untaught = scorer(fit(docs, labels.limit(0)))
    assert all(0 <= r[0] <= 1 for r in odd.select(untaught("text")).collect())
    assert odd.limit(0).select(score("text")).collect() == []


def test_labelled_texts(spark):
    docs = documents(spark, [f"text {i}" for i in range(100)], clashing=True)
    labels = docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 1, null) AS toxic", "doc_id AS label").union(docs.selectExpr("-doc_id", "1", "1"))
    rows = labelled_texts(docs, labels, "toxic", 1000)
    assert rows.count() == rows.filter(~held_out()).filter("doc_id % 2 = 0").count() == rows.select("doc_id").distinct().count() > 20
    assert labelled_texts(docs, labels, "toxic", 5).count() <= 5


def test_swapped_terms_change_no_score():
    """In these made-up sentences one group is named in toxic ones only; the penalty keeps
    the model from taking the name itself for an insult."""
    from segmenta.llm.toxicity import FeatureIndex
    index = FeatureIndex()
    bad = [f"awful muslims number{i % 7}" for i in range(100)] + [f"awful thing number{i % 7}" for i in range(100)]
    fine = [f"kind christians number{i % 7}" for i in range(100)] + [f"kind thing number{i % 7}" for i in range(100)]
    texts = bad + fine
    swapped = [swap_identities(t) for t in texts]
    labels = [1] * 200 + [0] * 200
    features = [index.of(t) for t in texts]
    gap = []
    for weight in (0.0, 10.0):
        score = fit_weights(features, [None if s is None else index.of(s) for s in swapped], labels,
                            np.concatenate(features), weight).scorer()
        gap.append(abs(score("the muslims") - score("the christians")))
        assert score("awful") > 0.5 > score("kind")
    assert gap[1] < 0.2 * gap[0]
