"""Removal of repeated bytes against a table of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from made_up import documents, odd_texts, words
from segmenta.llm import repeated_passages, storage
from segmenta.llm.repeated_passages import cut_repeated, remaining_texts
from segmenta.llm.run_index import RunIndex


def all_strings(rows: list[tuple[int, str | None]], length: int) -> list[tuple[int, int, bytes]]:
    """Id, number of removed runs and remaining bytes of each row."""
    data = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(b[i: i + length] for _, b in data for i in range(len(b) - length + 1))
    out = []
    for d, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if seen[b[i: i + length]] > 1:
                gone[i: i + length] = True
        out.append((d, int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out)


def found(df, length: int) -> list[tuple[int, int, bytes]]:
    return sorted((r.doc_id, len(r.cuts or ()), bytes(r.kept)) for r in cut_repeated(df.select("*"), length).collect())


@pytest.mark.parametrize("length", [40, 400])
def test_odd_texts(spark, length):
    texts = [t if t is None or len(t) < 20_000 else t[:20_000] for t in odd_texts()]
    df = documents(spark, texts, clashing=True)
    assert found(df, length) == all_strings(df.select("doc_id", "text").collect(), length)


@pytest.mark.parametrize("wide, hot", [(2000, 10_000), (3, 10_000), (2000, 5), (2000, 1)])
def test_shared_passages_between_different_texts(spark, monkeypatch, wide, hot):
    """Every text holds a part of one of a few passages; low limits take the ways meant
    for passages that thousands of different texts share."""
    monkeypatch.setattr(repeated_passages, "WIDE", wide)
    monkeypatch.setattr(storage, "HOT_ROWS", hot)
    rng = random.Random(3)
    passages = [" ".join(words(rng, 60)) for _ in range(4)]
    texts = []
    for i in range(150):
        p = passages[i % 4]
        a = rng.randrange(len(p) // 2)
        texts.append(" ".join(words(rng, 25)) + p[a: a + rng.randrange(60, 300)] + " ".join(words(rng, 25)))
    df = documents(spark, texts + ["ab" * 300, "aab" * 200])
    assert found(df, 100) == all_strings(df.select("doc_id", "text").collect(), 100)


def test_remaining_texts_keep_whole_characters(spark):
    df = documents(spark, ["é" * 60 + "end", "start " + "é" * 60, None, "漢" + "é" * 60], clashing=True)
    left = remaining_texts(df, 41)
    assert left.columns == df.columns
    assert sorted((r.text, r.n_chars) for r in left.collect()) == [("", 0), ("", 0), ("", 0), ("end", 3), ("start ", 6)]


def test_whole_texts_do_not_pass_through_python_to_be_cut(spark):
    df = documents(spark, ["é" * 60 + "one" + "ab" * 30 + "two", "é" * 60, "ab" * 30, "x", None])
    rows = cut_repeated(df, 40)
    assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(bytes(r.kept) for r in rows.collect()) == [b"", b"", b"", b"", b"onetwo", b"x"]


def test_empty_table(spark):
    df = documents(spark, ["x"]).limit(0)
    assert cut_repeated(df).collect() == [] and remaining_texts(df).collect() == []


def test_run_index_finds_longest_matches():
    rng = random.Random(4)
    texts = [bytes(rng.choices(b"ab", k=n)) for n in (1, 30, 80, 5)] + [b"abab" * 20, b"", b"a" * 50]
    index = RunIndex(texts)
    places = [(t, i) for t, b in enumerate(texts) for i in range(len(b))]

    def common(p, q):
        a, b = texts[p[0]][p[1]:], texts[q[0]][q[1]:]
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert index.matches().tolist() == [max(common(p, q) for q in places if q != p) for p in places]
