"""Removal of repeated runs of words against a table of all runs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from made_up import documents, odd_texts, words
from segmenta.llm import storage
from segmenta.llm.repeated_words import without_repeated_runs


def all_runs(texts: list[str | None], count: int) -> list[str]:
    """What remains of each text."""
    split = [re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", t or "") for t in texts]
    bare = [tuple(x.rstrip(" \t\n\v\f\r") for x in s) for s in split]
    seen = Counter(b[i: i + count] for b in bare for i in range(len(b) - count + 1))
    out = []
    for t, s, b in zip(texts, split, bare):
        gone = {j for i in range(len(b) - count + 1) if seen[b[i: i + count]] > 1 for j in range(i, i + count)}
        lead = (t or "")[: len(t or "") - sum(map(len, s))]
        out.append(lead + "".join(x for j, x in enumerate(s) if j not in gone))
    return sorted(out)


def check(df, count: int) -> None:
    left = without_repeated_runs(df, count)
    assert left.columns == df.columns
    rows = left.collect()
    assert sorted(r.text for r in rows) == all_runs([r.text for r in df.select("text").collect()], count)
    assert all(r.n_chars == len(r.text) for r in rows)


@pytest.mark.parametrize("count", [1, 7, 51])
def test_odd_texts(spark, count):
    texts = [t if t is None or len(t) < 20_000 else t[:20_000] for t in odd_texts()]
    check(documents(spark, texts, clashing=True), count)


@pytest.mark.parametrize("hot", [10_000, 5])
def test_parts_of_shared_passages(spark, monkeypatch, hot):
    """Texts hold parts of a few passages, broken into lines at different words."""
    monkeypatch.setattr(storage, "HOT_ROWS", hot)
    rng = random.Random(3)
    passages = [words(rng, 120) for _ in range(4)]
    texts = []
    for i in range(150):
        a = rng.randrange(60)
        part = words(rng, 25) + passages[i % 4][a: a + rng.randrange(10, 60)] + words(rng, 25)
        texts.append("".join(x + rng.choice(["  ", "\n", " "]) for x in part))
    check(documents(spark, texts), 20)


def test_pipeline_cuts_passages_of_short_words(spark):
    """Fifty-one words are cut however short they are, and fifty are left."""
    rng = random.Random(6)
    short, fifty = (" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (51, 50))
    df = documents(spark, [f"one {short} two", f"three {short} four", f"five {fifty} six", f"seven {fifty} eight", "end"])
    left = corpus_pipeline.cut_repeats(spark, df, "")
    assert {r.text for r in left.collect()} == {"one two", "three four", f"five {fifty} six", f"seven {fifty} eight", "end"}


def test_rows_without_or_with_equal_ids(spark):
    rng = random.Random(7)
    shared, own = " ".join(words(rng, 60)), " ".join(words(rng, 60))
    df = spark.createDataFrame([(None, f"a {shared}", 1), (1, f"b {shared}", 1), (1, own, 1)], "doc_id long, text string, n_chars long")
    assert {r.text for r in without_repeated_runs(df).collect()} == {"a ", "b ", own}


def test_empty_table(spark):
    assert without_repeated_runs(documents(spark, ["x"]).limit(0)).collect() == []
