"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from made_up import documents, odd_texts, words
from segmenta.llm.shingle_join import fine_counts, one_of_each_group, similar_components, with_partner


def all_pairs(texts: dict[int, str | None], k: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for d, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i: i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()
    root = {d: d for d in sets}

    def find(d: int) -> int:
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(d for d in sets if sets[d])
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {d: (len(s), find(d)) for d, s in sets.items()}


def found(df, k: int, percent: int) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(df, k, percent).collect()}


@pytest.mark.parametrize("k, percent", [(5, 80), (4, 85)])
def test_odd_texts(spark, k, percent):
    df = documents(spark, odd_texts(), clashing=True)
    assert found(df, k, percent) == all_pairs(dict(df.select("doc_id", "text").collect()), k, percent)


def test_chains_of_edits_at_every_length(spark):
    rng, texts = random.Random(1), []
    for n in [*range(1, 40), 60, 90, 130, 200, 450, 1000]:
        now = words(rng, n)
        for _ in range(6):
            texts.append(" ".join(now))
            now = list(now)
            for _ in range(max(1, round(n * rng.choice([0.005, 0.015, 0.03])))):
                now[rng.randrange(len(now))] = f"new{rng.randrange(10**6)}"
    df = documents(spark, texts)
    assert found(df, 4, 85) == all_pairs(dict(df.select("doc_id", "text").collect()), 4, 85)


@pytest.mark.parametrize("percent", [60, 30])
def test_low_similarity_spans_several_sizes(spark, percent):
    """Texts that lie inside of others up to 100 / ``percent`` times as long."""
    rng, texts = random.Random(8), []
    for n in (5, 12, 30, 100, 300, 743, 2000):
        for share in (percent - 3, percent + 1.5, 85):
            whole = [f"n{rng.randrange(10**9)}" for _ in range(n)]
            texts += [" ".join(whole), " ".join(whole[: round(n * share / 100)])]
    df = documents(spark, texts)
    assert found(df, 4, percent) == all_pairs(dict(df.select("doc_id", "text").collect()), 4, percent)


@pytest.mark.parametrize("hot", [10_000, 20])
def test_large_group_of_near_copies(spark, monkeypatch, hot):
    """A group larger than one task compares at once, a common line in all texts and many
    equal texts; with ``hot`` = 20 their keys are spread over tasks."""
    monkeypatch.setattr("segmenta.llm.shingle_join.CELL", 50)
    monkeypatch.setattr("segmenta.llm.shingle_join.SAMPLED", 1)
    monkeypatch.setattr("segmenta.llm.storage.HOT_ROWS", hot)
    rng = random.Random(2)
    base, common = words(rng, 120), words(rng, 12)
    texts = [" ".join([*base[:i % 119], f"v{i}", *base[i % 119 + 1:]]) for i in range(400)]
    texts += [" ".join(common + words(rng, 30)) for _ in range(300)] + [texts[7], texts[7].upper()] * 40
    df = documents(spark, texts)
    assert found(df, 5, 80) == all_pairs(dict(df.select("doc_id", "text").collect()), 5, 80)


def test_one_of_each_group(spark):
    df = documents(spark, odd_texts(), clashing=True)
    groups = all_pairs(dict(df.select("doc_id", "text").collect()), 5, 80)
    kept = one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, (_, root) in groups.items() if d == root)


def test_different_texts_without_or_with_equal_ids_stay(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join(words(rng, 40)) for _ in range(4))
    df = spark.createDataFrame([(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, c), (None, c)], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in one_of_each_group(df).collect()]
    assert len(kept) == 4 and set(kept) == {(None, a), (None, b), (1, c), (1, d)}


def test_empty_table(spark):
    df = documents(spark, ["x"]).limit(0)
    assert similar_components(df).collect() == [] and one_of_each_group(df).collect() == []


def test_null_ids_do_not_disturb_others(spark):
    df = documents(spark, ["a b c d e f g"] * 3).union(spark.createDataFrame([(None, "a b c d e f g", "en", "web", 1)], "a long, b string, c string, d string, e long"))
    assert {r.component_id for r in similar_components(df).filter("doc_id is not null").collect()} == {3}
    assert np.isin([r.doc_id for r in one_of_each_group(df).collect()], [3]).all()


def test_counts_never_rule_out_a_similar_set():
    """Sets of made-up numbers: whichever has a similar set of another label must be kept."""
    rng = np.random.default_rng(4)
    base = [rng.integers(0, 1 << 54, n, dtype=np.uint64) for n in (1, 5, 60, 900, 70_000)]
    sets = [np.unique(s) for b in base for s in (b, b[len(b) // 10:], np.append(b[len(b) // 3:], rng.integers(0, 1 << 54, 9, dtype=np.uint64)))]
    sets += [np.unique(rng.integers(0, 1 << 54, 500, dtype=np.uint64)) for _ in range(60)]
    size, labels = np.array([len(s) for s in sets]), np.arange(len(sets))
    found = with_partner([fine_counts(s) for s in sets], size, labels, 85)
    for i, a in enumerate(sets):
        shared = np.array([len(np.intersect1d(a, b)) for b in sets])
        similar = 100 * shared >= 85 * (size[i] + size - shared)
        similar[i] = False
        assert found[i] or not similar.any()
    assert found[-60:].mean() < 0.2
    assert not with_partner([fine_counts(s) for s in sets], size, np.zeros(len(sets)), 85).any()
