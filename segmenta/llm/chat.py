"""Render conversations for training, with a loss flag on every piece of text.

The template is data: how a turn opens and closes, which strings are control
strings, which roles are learned from, and which role may follow which. All steps
are SQL expressions, so the work stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, INVALID = "start", "invalid"


@dataclass(frozen=True)
class ChatTemplate:
    """``open``, role, ``body``, text, ``close`` make up a turn.

    ``controls`` is a regular expression with three groups: the first character of
    a control string, any escape characters, and its rest. ``follows`` lists the
    transitions of the machine that checks the order of turns.
    """

    open: str = "<s>[INST]"
    body: str = "[/INST]"
    close: str = "</s>"
    controls: str = r"([<\[])(\\*)(/?s>|/?INST\])"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the first character of each control string."""
        return F.regexp_replace(text, self.controls, r"$1$2\\$3")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``: take one backslash out of each escaped control string."""
        return F.regexp_replace(text, self.controls.replace(r"(\\*)", r"(\\*)\\"), "$1$2$3")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (array of text and loss flag), their
    concatenation ``formatted``, and ``valid_order``.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Turns come in
    the order of ``turn``, null first; turns that share a number are ordered by
    role and text, and repeated rows are all kept. A null role or text counts as
    empty. A conversation whose roles break the order is formatted as well and
    marked by ``valid_order``. An empty table gives an empty table.
    """
    t = template
    chats = (turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                              F.coalesce("text", F.lit("")).alias("text")).alias("t"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    steps = F.create_map(*[F.lit(x) for a, to in t.follows.items() for b in to for x in (f"{a} {b}", b)])
    state = F.aggregate("turns", F.lit(START), lambda s, x: F.coalesce(
        F.try_element_at(steps, F.concat_ws(" ", s, x["role"])), F.lit(INVALID)))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda x: F.array(
        piece(F.concat(F.lit(t.open), t.escape(x["role"]), F.lit(t.body)), F.lit(False)),
        piece(t.escape(x["text"]), x["role"].isin(*t.learned)),
        piece(F.lit(t.close), F.lit(False)))))
    return (chats.select("conv_id", segments.alias("segments"), (state != INVALID).alias("valid_order"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read conversations back from ``format_chats``: ``turns`` (array of role and
    text) from the formatted string alone, ``loss_text`` from the flagged segments."""
    t = template
    parts = F.filter(F.split("formatted", r"\Q" + t.close + r"\E", -1), lambda x: x != "")

    def turn(x: Column) -> Column:
        at = F.instr(x, t.body)
        return F.struct(t.unescape(F.substring(x, F.lit(len(t.open) + 1), at - len(t.open) - 1)).alias("role"),
                        t.unescape(F.substring(x, at + len(t.body), F.length(x))).alias("text"))

    flagged = F.filter("segments", lambda s: s["loss"])
    return formatted.select("conv_id", "valid_order", "formatted", F.transform(parts, turn).alias("turns"),
                            F.array_join(F.transform(flagged, lambda s: t.unescape(s["text"])), "").alias("loss_text"))


def chat_digests(read: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what ``read_chats`` found, one row per conversation."""
    whole = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
