"""Token counts, packing and quality rules against plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from made_up import documents, odd_texts
from segmenta.llm import packing
from segmenta.llm.packing import pack_documents
from segmenta.llm.quality_rules import COUNTS, LEAST_SPREAD, apply_quality_rules, robust_distance
from segmenta.llm.token_counts import count_tokens

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")

# White space, control and combining characters, which vocabularies split at in their own ways.
TRICKY = [f"a{chr(c)}b {chr(c)} c{chr(c)}{chr(c)}" for c in
          [*range(1, 33), 0x7F, 0x85, 0xA0, 0xAD, 0x300, 0x1680, 0x180E, *range(0x2000, 0x2010), 0x2028, 0x202F, 0x3000, 0xFEFF, 0x130, 0xFB01]]
TRICKY += ["".join(map(chr, range(33, 256))), " ".join(f"{chr(c)}'s{chr(c)}--'T{chr(c)}9{chr(c)}x" for c in range(33, 600)), "--'s ''s 'S's 'd'll ''",
           "it's we'll I'M don't 'tis", "<|startoftext|>a <|endoftext|><|endoftext|> b", "x<|endoftext|>y <|ENDOFTEXT|>",
           "1234 5.6 $%&  ---  ((", "é ́e 가", "a" * 3000, "ab" * 2000 + " " * 500 + "\n" * 300 + "."]


@pytest.fixture(scope="module")
def tricky(spark):
    rows = documents(spark, odd_texts() + TRICKY, clashing=True).cache()
    yield rows
    rows.unpersist()


@needs_tokenizers
def test_counts_equal_the_library(spark, tricky):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = dict(tricky.select("doc_id", "text").collect())
    for r in count_tokens(tricky, path).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 1024), repr(text[:80])
    assert count_tokens(tricky, path).count() == tricky.count()
    assert count_tokens(tricky.limit(0), path).collect() == []


@needs_tokenizers
def test_few_words_are_remembered_however_long_a_text(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 50)
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    text = " ".join(f"word{i} The-End" for i in range(500))
    words = packing.WordIds(path)
    assert np.frombuffer(words.encode(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert len(words) <= 50


@needs_tokenizers
@pytest.mark.parametrize("shard", [3_000_000, 10_000])
def test_pieces_put_together_give_each_document(spark, tricky, shard):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(tricky, path, capacity=512, shard_tokens=shard).toPandas()
    assert (pieces["ids"].str.len() == 4 * pieces["length"]).all() and (pieces["length"] > 0).all()
    texts = tricky.select("doc_id", "text").collect()
    copies = Counter(r.doc_id for r in texts)
    for doc_id, text in dict(texts).items():
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start", kind="stable")
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (own["doc_tokens"] == len(ids)).all() and own["length"].sum() == copies[doc_id] * len(ids)
        for start, piece in zip(own["start"], own["ids"]):
            assert (ids[start: start + len(piece) // 4] == np.frombuffer(piece, "<u4")).all(), repr((text or "")[:80])
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert (s["offset"].to_numpy() == np.cumsum(s["length"]) - s["length"]).all()
        total = s["length"].sum()
        assert total <= 512 and total & (total - 1) == 0
    assert pack_documents(tricky.limit(0), path).collect() == []


def test_costs_are_balanced():
    lengths = np.random.default_rng(1).integers(1, 900, 400)
    cost = defaultdict(float)
    for _, _, n, s, _ in packing.pack_shard(lengths, 4096):
        cost[s] += packing.attention_cost(n)
    full = [cost[s] for s in range(int(lengths.sum()) // 4096)]
    assert max(full) < 1.2 * min(full)


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i: i + 5]) for i in range(len(w) - 4)]
    times = Counter(windows)
    repeated = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + 5)}
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated)


def test_quality_statistics(spark, tricky):
    extra = documents(spark, ["a\nb\n\n \na\nb\n#<>", "1 2 3 4 5 6 1 2 3 4 5 6 7", "\n\n"], clashing=True).selectExpr("doc_id + 100000 AS doc_id", *tricky.columns[1:])
    df = tricky.union(extra)
    texts = dict(df.select("doc_id", "text").collect())
    rows = apply_quality_rules(df).collect()
    assert len(rows) == df.count()
    for r in rows:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, repr(texts[r.doc_id])[:80]
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)
    assert apply_quality_rules(df.limit(0)).collect() == []


def test_outliers_of_a_group_are_rejected(spark):
    """Made-up junk is a fifth of one source, and does not stretch what counts as usual there."""
    rng = np.random.default_rng(3)
    plain = [" ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(rng.integers(40, 400))) for _ in range(800)]
    junk = [t.replace("a", "#$").replace("b", "|<") for t in plain[:200]]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(plain + junk)]
    out = {r.doc_id: r.kept for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")).collect()}
    assert np.mean([out[i] for i in range(800)]) > 0.98 and not any(out[i] for i in range(800, 1000))


def plain_distances(x: np.ndarray, groups: list[tuple[str, str]], prior: int = 100) -> np.ndarray:
    """Distances from centres that four rounds over the middle three quarters of each group give."""
    least, names = np.diag(np.square(LEAST_SPREAD)), sorted(set(groups))
    own = {g: np.array([h == g for h in groups]) for g in names}
    part = lambda v, q: np.sort(v)[max(int(np.ceil(q * len(v))) - 1, 0)]
    model = {g: (np.array([part(c, 0.5) for c in x[m].T]), np.linalg.inv(least)) for g, m in own.items()}
    distance = np.zeros(len(x))
    for last in (False,) * 4 + (True,):
        for g, m in own.items():
            gap = x[m] - model[g][0]
            distance[m] = np.einsum("ni,ij,nj->n", gap, model[g][1], gap)
        if last:
            return distance
        moments = np.column_stack([x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)])
        middle = {g: moments[m][distance[m] <= part(distance[m], 0.75)] for g, m in own.items()}
        mixed = lambda rows, prior_mean: (rows.sum(axis=0) + prior * prior_mean) / (len(rows) + prior)
        everything = np.concatenate(list(middle.values())).mean(axis=0)
        for g in names:
            language = mixed(np.concatenate([v for h, v in middle.items() if h[0] == g[0]]), everything)
            mean, second = np.split(mixed(middle[g], language), [x.shape[1]])
            model[g] = mean, np.linalg.inv(second.reshape(len(mean), -1) - np.outer(mean, mean) + least)


def test_distances_from_groups_of_every_size(spark):
    """Groups of one row up to 400; one more row hardly changes how a group is judged."""
    rng = np.random.default_rng(8)
    sizes = {("en", "a"): 1, ("en", "b"): 99, ("en", "c"): 101, ("de", "a"): 7, ("de", "b"): 400, ("fr", "a"): 2}
    groups = [g for g, n in sizes.items() for _ in range(n)]
    counts = np.column_stack([n := rng.integers(10, 900, len(groups)), n * rng.integers(3, 9, len(n)), *rng.integers(0, 9, (3, len(n)))])
    counts[0] = 500, 3000, 400, 0, 0  # alone in its group, and full of symbols
    like_b, like_c = [i for i, g in enumerate(groups) if g == ("en", "b")], [i for i, g in enumerate(groups) if g == ("en", "c")]
    counts[like_c[:99]] = counts[like_b]
    rows = [(i, *g, *map(int, c)) for i, (g, c) in enumerate(zip(groups, counts))]
    df = spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))
    got = robust_distance(df).toPandas().sort_values("doc_id")["distance"].to_numpy()
    words, chars, symbols, lines, repeats = counts.T.astype(float)
    words += 20
    x = np.column_stack([np.log((chars + 110) / words), *(np.log1p(100 * a / b) for a, b in ((symbols, words), (lines, np.sqrt(words)), (repeats, words)))])
    assert np.allclose(got, plain_distances(x, groups), rtol=1e-6, atol=1e-9)
    assert got[0] > 30 and np.allclose(got[like_b], got[like_c[:99]], rtol=0.2, atol=0.2)
