"""Repair the turn order of conversations with the fewest and cheapest edits.

A conversation should be empty or an optional system turn followed by pairs of user and
assistant. Each row can be kept, given another role or deleted, and turns without text can
be put in. The edits are written as letters, one for each in order: D(elete), I(nsert),
K(eep), R(erole).

**One number decides.** Every sequence of edits weighs a single big integer. Its high digits
are the cost. Its low digits, of fixed number, are the letters from the left, with zeros
behind the last. The smallest integer is therefore the cheapest repair and, among equally
cheap ones, the one whose letters come first in the alphabet; a plain shortest path over
(row, state) finds it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = "DIKR"  # in ASCII order; 0 stands for no letter
BITS = 3
DELETE, INSERT, KEEP, REROLE = (LETTERS.index(x) + 1 for x in LETTERS)

# What may follow each state: role initial -> next state. A conversation may end in EMPTY or DONE.
EMPTY, SYSTEM, ASKED, DONE = range(4)
MOVES = ({"s": SYSTEM, "u": ASKED}, {"u": ASKED}, {"a": DONE}, {"u": ASKED})
ENDS = (EMPTY, DONE)
ROLES = {"u": "user", "a": "assistant"}  # roles that rows can be given and that can be put in

FINE, TRUNCATED, UNUSABLE = "ftx"


@dataclass(frozen=True)
class Costs:
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5  # added for a truncated row that stays


def cheapest_edits(rows: str, costs: Costs = Costs()) -> tuple[str, int]:
    """Letters and cost of the best repair. ``rows`` has two characters for each row: the
    initial of its role and one of FINE, TRUNCATED and UNUSABLE (to be deleted).

    All costs must be positive. Time grows with the square of the number of rows, as the
    numbers grow too; a thousand rows take a few hundredths of a second.
    """
    width = BITS * (3 * (len(rows) // 2) + 2)  # more than two turns put in side by side never pay

    def relax(found: dict, state: int, at: tuple[int, int], cost: int, letter: int) -> None:
        value, length = at
        to = (value + (cost << width) + (letter << (width - BITS * (length + 1))), length + 1)
        found[state] = min(found.get(state, to), to)

    def with_insertions(found: dict) -> dict:
        for _ in range(2):
            for state, at in list(found.items()):
                for role in ROLES.keys() & MOVES[state].keys():
                    relax(found, MOVES[state][role], at, costs.insert, INSERT)
        return found

    best = with_insertions({EMPTY: (0, 0)})
    for initial, kind in zip(rows[::2], rows[1::2]):
        found: dict[int, tuple[int, int]] = {}
        extra = costs.truncated if kind == TRUNCATED else 0
        for state, at in best.items():
            relax(found, state, at, costs.delete, DELETE)
            if kind != UNUSABLE:
                for role, to in MOVES[state].items():
                    if role == initial:
                        relax(found, to, at, extra, KEEP)
                    if role in ROLES:
                        relax(found, to, at, extra + costs.rerole, REROLE)
        best = with_insertions(found)
    value, length = min(best[s] for s in ENDS if s in best)
    return "".join(LETTERS[(value >> (width - BITS * (i + 1)) & 7) - 1] for i in range(length)), value >> width


def edited(rows: str, edits: str) -> tuple[list[int], list[str | None]]:
    """The turns after ``edits``: number of the row that each comes from (-1 if put in) and
    its new role, None if unchanged."""
    sources, roles, row, pairs = [], [], 0, 0
    for letter in edits:
        if letter != "D":
            sources.append(-1 if letter == "I" else row)
            roles.append(None if letter == "K" else ROLES["ua"[pairs % 2]])
            pairs += letter != "K" or rows[2 * row] in ROLES
        row += letter != "I"
    return sources, roles


@lru_cache(100_000)  # most conversations share their roles and faults with many others
def _repair(rows: str, costs: Costs) -> tuple:
    edits, cost = cheapest_edits(rows, costs)
    return edits, cost, *edited(rows, edits)


def repair_chats(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per ``conv_id``: what is wrong with it, the cheapest repair and its result.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Rows come in the order
    of ``turn``, null first; those that share a number are ordered by role and text. A null
    role or text counts as empty. Of each row only the first fault counts:

    - ``blank``: nothing but white space. The row is deleted.
    - ``duplicate``: role and text equal an earlier row's. The row is deleted.
    - ``truncated``: the last character that isn't white space is none of ``.!?``.

    ``gaps`` counts the numbers missing in ``turn``, ``illegal`` the neighbours whose roles
    may not follow each other. ``repaired`` holds role and text of the turns that result. An
    empty table gives an empty table. A conversation is one row, as a document is elsewhere.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    kind = (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("fine"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), kind.alias("kind"),
                                            F.xxhash64(role, text).alias("name")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"), F.count_distinct("t.turn").alias("numbers"))

    repeats = F.transform("t", lambda x, i: F.array_position(F.col("t.name"), x["name"]) <= i)
    kinds = F.zip_with("t", repeats, lambda x, again: F.when(again & (x["kind"] != "blank"), "duplicate").otherwise(x["kind"]))
    chats = chats.withColumn("kinds", kinds).withColumn("initials", F.transform("t", lambda x: F.rpad(F.left(x["role"], F.lit(1)), 1, "?")))
    marks = F.create_map(*map(F.lit, ("fine", FINE, "truncated", TRUNCATED, "blank", UNUSABLE, "duplicate", UNUSABLE)))
    pattern = F.array_join(F.zip_with("initials", "kinds", lambda x, k: F.concat(x, marks[k])), "")

    @F.pandas_udf("edits string, cost long, sources array<int>, roles array<string>")
    def repair(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_repair(r, costs) for r in rows], columns=["edits", "cost", "sources", "roles"])

    chats = chats.withColumn("repair", repair(pattern))

    def count(name: str) -> Column:
        return F.size(F.filter("kinds", lambda k: k == name)).cast("long").alias(name)

    pairs = F.zip_with("initials", F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))  # the last is null
    legal = [a + b for a, state in zip("sua", (SYSTEM, ASKED, DONE)) for b in MOVES[state]]
    numbers = F.col("t.turn")
    result = F.zip_with("repair.sources", "repair.roles", lambda i, role: F.struct(
        F.coalesce(role, F.get("t", i)["role"]).alias("role"), F.coalesce(F.get("t", i)["text"], F.lit("")).alias("text")))
    return chats.select(
        "conv_id", F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.col("numbers"), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin(legal))).cast("long").alias("illegal"),
        F.col("repair.cost").alias("cost"), F.col("repair.edits").alias("edits"), result.alias("repaired"))
