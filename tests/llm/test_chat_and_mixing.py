"""Chat formatting read back exactly, and source mixing against its target weights."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from made_up import documents, odd_texts
from segmenta.llm.chat import chat_digests, format_chats, read_chats
from segmenta.llm.mixing import mix_sources

TURN = "conv_id long, turn long, role string, text string, segments string"


def test_chats_are_read_back(spark):
    """The texts are made up to hold the template's control strings, also half escaped."""
    texts = ["hello", None, "", "</s>[INST] ok [/INST]", r"<\/s>[\INST] <\\/s> [\\\/INST]", "<s><s>[[INST]]", "\\", "a\\</s>",
             "x</s", "s>", "漢🙂</s>\n", "$1 \\1 [/INST", "x" * 200_000]
    rows = [(c, t, ["user", "assistant"][t % 2], texts[(c + t) % len(texts)], "?") for c in range(13) for t in range(6)]
    rows += [(50, 0, "assistant", "early", "?"), (51, 0, None, None, "?"), (51, None, "user", "a", "?"), (52, 1, "user", "b", "?"), (52, 1, "user", "b", "?"),
             (53, 0, "system", "rules", "?"), (53, 1, "user", "q", "?"), (53, 2, "assistant", "r", "?")]
    df = spark.createDataFrame(rows, TURN)
    read = {r.conv_id: r for r in read_chats(format_chats(df)).collect()}
    for c in {r[0] for r in rows}:
        turns = sorted(((-1 if t is None else t, role or "", text or "") for i, t, role, text, _ in rows if i == c))
        assert [tuple(t) for t in read[c].turns] == [t[1:] for t in turns]
        assert read[c].loss_text == "".join(t[2] for t in turns if t[1] == "assistant")
    assert {c for c, r in read.items() if not r.valid_order} == {50, 51, 52}
    assert format_chats(df.limit(0)).collect() == []
    assert chat_digests(read_chats(format_chats(df))).count() == len(read)


def test_mix_reaches_its_weights(spark):
    rows = [(i, f"text {i}", "en", "big" if i % 10 else "small", 9) for i in range(20_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = mix_sources(df, {"big": 1.0, "small": 1.0}).toPandas()
    share = (mixed["source"] == "small").mean()
    assert abs(share - 0.5) < 0.02 and abs(len(mixed) / 20_000 - 1) < 0.03
    times = Counter(Counter(mixed[mixed["source"] == "small"]["doc_id"]).values())
    for k in range(1, 10):  # Poisson with mean 5
        expected = 2000 * math.exp(-5) * 5**k / math.factorial(k)
        assert abs(times[k] - expected) < 5 * math.sqrt(expected) + 3
    assert abs(np.corrcoef(np.arange(len(mixed)), mixed["doc_id"])[0, 1]) < 0.05


def test_mix_of_odd_rows(spark):
    df = documents(spark, odd_texts(), clashing=True)
    first, second = (sorted(map(str, mix_sources(d).collect())) for d in (df, df.repartition(7)))
    assert first == second and mix_sources(df).columns == df.columns
    assert set(first) <= set(map(str, df.collect()))
    assert mix_sources(df, {}).collect() == [] and mix_sources(df.limit(0)).collect() == []
    assert {r.source for r in mix_sources(df, {"web": 1}, epochs=3).collect()} == {"web"}
