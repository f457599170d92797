"""Shared lines, conversation repair and spelling variants against plain versions in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from made_up import documents, odd_texts
from segmenta.llm.chat_repair import Costs, cheapest_edits, repair_chats
from segmenta.llm.repeated_lines import drop_repeated_lines, keep_bitmaps
from segmenta.llm.spelling import spelling_variants, text_words

SPACE = " \t\n\x0b\x0c\r"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_shared_lines(rows, least_chars, least_docs):
    """Texts of (doc_id, text) rows without the lines that at least ``least_docs`` documents hold."""
    def key(line):
        return line.strip(SPACE).translate(FOLD)

    order = {d: -1 if d is None else d for d, _ in rows}
    holders = defaultdict(set)
    for d, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order[d])

    def stays(d, line):
        found = holders[key(line)]
        return len(key(line)) < least_chars or len(found) < least_docs or max(found) == order[d]

    return [(d, None if text is None else "\n".join(x for x in text.split("\n") if stays(d, x))) for d, text in rows]


def test_shared_lines_stay_in_the_last_document_only(spark):
    rng = random.Random(3)
    pool = [f"{'long shared line ' * 3}{i} é" for i in range(12)] + ["short", "", "  ", "x" * 40, "É" * 39, "Terms " * 10]
    rows = [(i, "\n".join(rng.choice([str.upper, str, "\t{} \r".format])(rng.choice(pool)) for _ in range(rng.randrange(1, 9)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, pool[0]), (None, pool[1] + "\nmine"), (103, "\n".join(pool * 20)), (5, "another text\n" + pool[2])]
    rows += [(200 + i, f"{'the line that every text holds':40}.\n{i}") for i in range(300)]  # far more frequent than others
    rows += rows[-2:]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'?' AS keep", "'?' AS name", "'?' AS doc", "'?' AS lines").repartition(5)
    result = drop_repeated_lines(df)
    assert result.columns == df.columns
    assert sorted(map(repr, ((r.doc_id, r.text) for r in result.collect()))) == sorted(map(repr, without_shared_lines(rows, 40, 5)))


def test_shared_lines_of_odd_texts(spark):
    texts = odd_texts() * 2
    df = documents(spark, texts, clashing=True)
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    found = drop_repeated_lines(df, least_chars=1, least_docs=2)
    assert sorted(map(repr, ((r.doc_id, r.text) for r in found.collect()))) == sorted(map(repr, without_shared_lines(rows, 1, 2)))
    assert drop_repeated_lines(df.limit(0)).collect() == [] and keep_bitmaps(df.limit(0)).collect() == []


def best_edits(rows: str, costs: Costs) -> tuple[str, int]:
    """Tries every sequence of edits with at most two insertions in a row."""
    found = []

    def go(row, edits, cost, roles, inserted):
        if row == len(rows) // 2 and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if inserted < 2:
            for role in "ua":
                go(row, edits + "I", cost + costs.insert, roles + role, inserted + 1)
        if row < len(rows) // 2:
            role, kind = rows[2 * row: 2 * row + 2]
            go(row + 1, edits + "D", cost + costs.delete, roles, 0)
            if kind != "x":
                stays = cost + costs.truncated * (kind == "t")
                go(row + 1, edits + "K", stays, roles + role, 0)
                for to in "ua":
                    go(row + 1, edits + "R", stays + costs.rerole, roles + to, 0)

    go(0, "", 0, "", 0)
    return min(found)[::-1]


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=9, insert=2, truncated=1), Costs(1, 1, 1, 1)])
def test_cheapest_edits_match_trying_all(costs):
    rng = random.Random(7)
    for n in (0, 1, 1, 1, 2, 2, 2, 2, 3, 3):
        rows = "".join(rng.choice("suuaa?") + rng.choice("fffttx") for _ in range(n))
        assert cheapest_edits(rows, costs) == best_edits(rows, costs), rows


def test_repaired_conversations(spark):
    """The conversations are made up, each with other faults."""
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
            (2, 0, "user", "Hi."), (2, 1, "user", "Hello!"), (2, 4, "user", "And now?"), (2, 4, "user", "And now?"), (2, 5, "assistant", "\t\n"),
            (3, None, "system", "Be kind."), (3, None, None, "Odd."), (3, None, "user", None),
            (4, 0, "user", "cut of"), (4, 1, "assistant", "Yes. "), (5, 7, "tool", "x" * 100_000 + "."), (5, 7, "assistant", "Fine?\n")]
    df = spark.createDataFrame([(*r, "?", "?") for r in rows], "conv_id long, turn long, role string, text string, kind string, t string")
    found = {r.conv_id: r for r in repair_chats(df.repartition(3)).collect()}
    faults = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.edits) for c, r in found.items()}
    assert faults == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 0, 3, 7, "DKRDD"), 3: (0, 1, 0, 0, 1, 4, "RRD"), 4: (0, 0, 0, 1, 0, 4, "DD"), 5: (0, 0, 0, 0, 1, 2, "RR")}
    for r in found.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in r.repaired))
    assert [tuple(t) for t in found[1].repaired] == [("user", "Hi."), ("assistant", "Hello!")]
    assert found[5].repaired[0].role == "user" and repair_chats(df.limit(0)).collect() == []


def variants(words: list[str], least_length: int = 6, least_count: int = 5, ratio: int = 5) -> dict:
    count = {w: n for w, n in Counter(words).items() if len(w) >= least_length and n >= least_count}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]

    around = {w: [x for x in count if near(w, x)] for w in count}
    first = {w: min(around[w], key=lambda x: (-count[x], x), default=None) for w in count}
    form = {w: x if x and count[x] >= ratio * count[w] else None for w, x in first.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), count[w], len(around[w]), count.get(form[w])) for w in count}


def test_spelling_variants_match_comparing_all_words(spark):
    """The words are made up of few letters, so that many are one letter apart."""
    rng = random.Random(11)
    base = ["".join(rng.choice("abcdeéÿ") for _ in range(rng.randrange(5, 9))) for _ in range(25)]
    words = [w for w in base for _ in range(rng.choice([5, 30, 200]))]
    for w in base:
        i = rng.randrange(len(w))
        for x in (w[:i] + w[i + 1:], w[:i] + "a" + w[i:], w[:i] + "b" + w[i + 1:], w[:i] + "b" + w[i + 1:] + "c"):
            words += [x] * rng.choice([4, 5, 6, 26])
    long = "abcdef" * 12_000
    words += [long] * 30 + [long[:-1]] * 5 + ["x" + long] * 6 + ["aaaaaa"] * 700 + ["aaaaab"] * 130 + ["aaaabb"] * 25 + ["aaabbb"] * 5
    df = spark.createDataFrame([(w, "?", "?") for w in words] + [(None, "?", "?")], "word string, key string, n string").repartition(4)
    found = {r.word: tuple(r)[1:] for r in spelling_variants(df).collect()}
    assert found == variants(words)
    assert found["aaabbb"][1] == "aaaaaa" and found[long[:-1]][0] == long
    assert spelling_variants(df.limit(0)).collect() == []


def test_words_of_odd_texts(spark):
    df = documents(spark, [*odd_texts(), "Äpfel und ÄPFEL, naïve×rôle 3rd"])
    expected = [(r.doc_id, w.translate(FOLD)) for r in df.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r.text or "")]
    assert Counter(map(tuple, text_words(df).collect())) == Counter(expected)
