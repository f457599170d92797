"""Drop lines that many documents share, such as menus, notices and signatures.

Long lines are reduced to hashes of their keys. These are dealt over the tasks by range
and sorted by document and position within each hash, so that a task streams through the
documents of a line: the first one keeps it, the others lose it. What leaves the operator
is a bitmap for each document, not text; words of 64 lines that are all kept are left out.

A line that holds a large part of all rows would end up in one task. There are few such
lines, so their documents are counted by partial sums instead and the counts are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.storage import stored

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOT_PART = 10_000  # a line is hot beyond this part of all rows, so there are fewer hot lines than this
WORD = 64


def lines_of(text: Column) -> Column:
    """The lines of a text; null or empty has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def name_of(text: Column) -> Column:
    """Tells apart the texts of rows that share a ``doc_id``."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def long_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """``doc, name, at, a, b``: document, text, position and 128-bit hash of each long line."""
    folded = F.translate("text", UPPER, LOWER)
    return (docs.select(F.struct("doc_id").alias("doc"), name_of(F.col("text")).alias("name"), F.posexplode(lines_of(folded)).alias("at", "line"))
            .select("doc", "name", "at", F.btrim("line", F.lit(SPACE)).alias("line"))
            .filter(F.length("line") >= least_chars)
            .select("doc", "name", "at", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")))


def repeated(lines: DataFrame, least_docs: int) -> DataFrame:
    """``doc, name, at`` of each line in the stored table ``lines`` that its document loses."""
    key = ["a", "b"]
    total = F.broadcast(lines.agg(F.count("*").alias("total")))
    hot = stored(lines.groupBy(key).count().join(total).filter(F.col("count") * HOT_PART > F.col("total")).select(key))

    within = Window.partitionBy(key)
    streamed = (lines.join(F.broadcast(hot), key, "left_anti")
                .repartitionByRange("a").sortWithinPartitions("a", "b", F.desc("doc"), "at")
                .withColumn("place", F.dense_rank().over(within.orderBy(F.desc("doc"))))
                .withColumn("docs", F.max("place").over(within))
                .filter((F.col("place") > 1) & (F.col("docs") >= least_docs)))

    of_hot = lines.join(F.broadcast(hot), key)
    holders = of_hot.groupBy(key).agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("last"))
    counted = of_hot.join(F.broadcast(holders), key).filter((F.col("docs") >= least_docs) & (F.col("doc") != F.col("last")))
    return streamed.select("doc", "name", "at").union(counted.select("doc", "name", "at"))


def keep_bitmaps(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``doc, name, keep`` for each document that loses lines: bit ``i % 64`` of
    ``keep[i / 64]`` is set if line ``i`` stays. Words without an entry stay whole.

    Lines are compared without white space at their ends and without regard to the case
    of A-Z. One of at least ``least_chars`` characters that ``least_docs`` documents hold
    stays only in the one with the largest ``doc_id``, there as often as it occurs.
    Rows with equal ``doc_id`` count as one document, rows without one as the smallest.
    """
    lines = stored(long_lines(docs, least_chars))
    words = (repeated(lines, least_docs).groupBy("doc", "name", F.floor(F.col("at") / WORD).cast("int").alias("word"))
             .agg(F.bitwise_not(F.bit_or(F.expr(f"shiftleft(1L, at % {WORD})"))).alias("bits")))
    return words.groupBy("doc", "name").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``lines`` and the ``kept`` ones of these."""
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id").alias("doc"), name_of(F.col("text")).alias("name"))
    lines = rows.join(bitmaps, ["doc", "name"], "left").select("row", "keep", lines_of(F.col("row.text")).alias("lines"))
    words = F.transform(F.sequence(F.lit(0), F.floor(F.size("lines") / WORD).cast("int")),
                        lambda w: F.coalesce(F.try_element_at("keep", w), F.lit(-1).cast("long")))
    # Bound to a variable, the words are looked up once for each text, not for each line.
    kept = F.get(F.transform(F.array(words), lambda found: F.filter(
        "lines", lambda _, i: F.getbit(F.get(found, F.floor(i / WORD).cast("int")), i % WORD) == 1)), F.lit(0))
    return lines.select("row", "lines", F.when(F.col("keep").isNull(), F.col("lines")).otherwise(kept).alias("kept"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` drops.

    All rows and columns stay. A text that loses all its lines becomes empty, a null text
    stays null, and an empty table stays empty.
    """
    kept = with_kept_lines(docs, keep_bitmaps(docs, least_chars, least_docs))
    text = F.when(F.col("row.text").isNotNull(), F.array_join("kept", "\n"))
    return kept.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
