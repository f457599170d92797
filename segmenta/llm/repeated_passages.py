"""Cut passages that occur more than once in a corpus, byte by byte.

**Where to look.** Every string of ``length`` bytes has an anchor: the piece of half
that length in it with the smallest hash. Equal strings have equal anchors, so strings
meet by the hash of their anchor, and a text has one anchor for every hundred bytes or so.

**What repeats.** The strings of one anchor overlap in one segment of text. An index over
the segments of an anchor tells the longest match of each position. However often a segment
occurs, two copies of it are indexed, and what the index finds holds for all of them.

**Frequent passages.** An index has to fit a task. Where thousands of different segments
share an anchor, each is indexed with its own copies only, and strings that different
segments share are counted one by one, by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmenta.llm.grouped import group_pieces, grouped
from segmenta.llm.run_index import RunIndex
from segmenta.llm.storage import join_counted, join_small, stored
from segmenta.llm.words import RangeHash, bounded

PLACE = np.uint64(28)  # bits for a position in the values that choose an anchor
WIDE = 2000  # segments of an anchor beyond which the strings they share are counted one by one
INDEX_BYTES = 100_000  # an index whose arrays fit the cache of a core is built faster
ASKED = ("start", "end", "key", "segment", "copies", "open")


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def all_encoded(texts: Iterable[str | None]) -> list[bytes]:
    return [encoded(t) for t in texts]


def anchors(texts: list[bytes], length: int) -> pd.DataFrame:
    """One row for each anchor: text number, first string, number of strings, and hashes
    of anchor and segment."""
    gram = length // 2
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    hashed = RangeHash(data)
    at = np.arange(len(data) - gram + 1)
    names = hashed(at, at + gram)
    low = (names >> PLACE << PLACE) | at.astype(np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: len(low) - (width - span)], low[width - span:])
    ends = np.cumsum([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [max(len(t) - length + 1, 0) for t in texts])
    if not len(owner):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("text", "start", "strings", "key", "segment")})
    sizes = np.bincount(owner, minlength=len(texts))
    start = np.arange(len(owner)) + np.repeat(ends - [len(t) for t in texts] - (np.cumsum(sizes) - sizes), sizes)
    chosen = (low[start] & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    strings = np.diff(np.append(first, len(owner)))
    begin, text = start[first], owner[first]
    return pd.DataFrame({"text": text, "start": begin - (ends[text] - [len(texts[t]) for t in text]), "strings": strings,
                         "key": names[chosen[first]].view(np.int64),
                         "segment": hashed(begin, begin + strings + length - 1).view(np.int64)})


def _segments(frames: Iterator[pd.DataFrame], encode: Callable) -> Iterator[pd.DataFrame]:
    """Texts with the segments asked of them -> the bytes of each segment."""
    for f in bounded(frames, chars=500_000):
        out = []
        for doc, data, *asked in zip(f["doc_id"], encode(f["text"]), *(f[c] for c in ASKED)):
            out += [(doc, start, *rest, data[start:end]) for start, end, *rest in zip(*(a.tolist() for a in asked))]
        yield pd.DataFrame(out, columns=["doc_id", "start", *ASKED[2:], "bytes"])


def _strings(frames: Iterator[pd.DataFrame], length: int, encode: Callable) -> Iterator[pd.DataFrame]:
    """Texts with the segments asked of them -> the hash of each string of the segments."""
    for f in bounded(frames, chars=500_000):
        for doc, data, start, end, key, open_ in zip(f["doc_id"], encode(f["text"]), f["start"], f["end"], f["key"], f["open"]):
            strings = end - start - length + 1
            at = np.arange(strings.sum()) + np.repeat(start - (np.cumsum(strings) - strings), strings)
            hashed = RangeHash(np.frombuffer(data, np.uint8))
            yield pd.DataFrame({"key": np.repeat(key, strings), "string": hashed(at, at + length).view(np.int64), "doc_id": doc,
                                "start": at, "open": np.repeat(open_, strings)})


def _indexed(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Segments by key -> spans of the open ones whose strings have a match elsewhere.
    Segments of different keys share no string, so many keys are indexed together."""
    for f in group_pieces(frames, "key", column="bytes", size=INDEX_BYTES):
        index = RunIndex(list(f["bytes"]))
        found = np.flatnonzero((index.matches() >= length) & f["open"].to_numpy()[index.text])
        text = index.text[found]
        first = np.concatenate([[True], (np.diff(found) != 1) | (np.diff(text) != 0)])[: len(found)]
        a, b = found[first], found[np.append(first[1:], True)[: len(found)]]
        of = index.text[a]
        shift = f["start"].to_numpy()[of] - (index.ends - f["bytes"].str.len().to_numpy())[of]
        yield f[["doc_id", "segment", "copies"]].iloc[of].assign(start=a + shift, end=b + shift + length)


def merged(spans: DataFrame) -> DataFrame:
    """``doc_id, cuts``: the overlapping or touching spans of each text joined, in order."""
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, s: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
            F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                             F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return spans.groupBy("doc_id").agg(joined.alias("cuts"))


def repeated_passages(docs: DataFrame, length: int = 400, encode: Callable[[Iterable[str | None]], list[bytes]] = all_encoded) -> DataFrame:
    """``doc_id, cuts``: the byte ranges (start, end) of each text that are covered by a
    string of ``length`` bytes which also starts anywhere else in ``docs``.

    Texts are taken as UTF-8, or as what ``encode`` makes of them; null counts as empty, and
    texts shorter than ``length`` have no such string. Texts without any are left out, so an
    empty table gives an empty one. ``doc_id`` names a text: rows that share it are copies,
    and all of them are repeated. Other columns are ignored.
    """
    def anchored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in bounded(frames, chars=500_000):
            found = anchors(encode(f["text"]), length)
            yield found.assign(doc_id=f["doc_id"].to_numpy()[found["text"]]).drop(columns="text")

    texts = docs.select("doc_id", "text")
    found = stored(texts.mapInPandas(
        anchored, "doc_id long, start int, strings int, key long, segment long"))
    again = stored(found.groupBy("key").count().filter("count > 1"))
    end = (F.col("start") + F.col("strings") + length - 1).alias("end")
    met = stored(join_counted(found, again, ["key"]).select("doc_id", "start", end, "key", "segment"))

    place = F.struct("doc_id", "start", "end")
    kinds = stored(met.groupBy("key", "segment").agg(F.count("*").alias("copies"), F.min(place).alias("one"), F.max(place).alias("other")))
    wide = stored(kinds.groupBy("key").count().filter(F.col("count") > WIDE).select("key", F.lit(True).alias("wide")))
    kinds = join_small(kinds, wide, "key", "left")

    def asked(segments: DataFrame) -> DataFrame:
        """The texts that hold ``segments``, with their places as arrays."""
        places = segments.groupBy("doc_id").agg(F.collect_list(F.struct(*ASKED)).alias("asked"))
        some = join_small(texts, stored(segments.select("doc_id").distinct()), "doc_id").distinct()
        return some.join(places, "doc_id").select("doc_id", "text", *(F.col("asked")[c].alias(c) for c in ASKED))

    def copy(which: str, open_: bool) -> DataFrame:
        key = F.when(F.col("wide"), F.col("segment")).otherwise(F.col("key")).alias("key")
        return kinds.filter("copies > 1 or wide is null").select(f"{which}.*", key, "segment", "copies", F.lit(open_).alias("open"))

    segments = asked(copy("one", True).union(copy("other", False).filter("copies > 1"))).mapInPandas(
        lambda fs: _segments(fs, encode), "doc_id long, start int, key long, segment long, copies long, open boolean, bytes binary")
    indexed = stored(grouped(segments, "key").mapInPandas(
        lambda fs: _indexed(fs, length), "doc_id long, segment long, copies long, start int, end int"))
    copied = indexed.filter("copies > 1").groupBy("segment").agg(F.max("copies").alias("count"))

    strings = stored(asked(kinds.filter("wide").select("one.*", "key", "segment", "copies", (F.col("copies") == 1).alias("open"))).mapInPandas(
        lambda fs: _strings(fs, length, encode), "key long, string long, doc_id long, start int, open boolean"))
    twice = stored(strings.groupBy("key", "string").count().filter("count > 1"))
    counted = (join_counted(strings, twice, ["key", "string"]).filter("open")
               .select("doc_id", "start", (F.col("start") + length).alias("end")))
    spans = [join_counted(met, stored(copied), ["segment"]), indexed.filter("copies = 1"), counted]
    return merged(reduce(DataFrame.union, (s.select("doc_id", "start", "end") for s in spans)))


def without_cuts(text: str, cuts: str) -> Column:
    """The UTF-8 bytes of each text without the ranges in ``cuts`` (null: none).

    Whole texts would fill the memory of Python workers, so they stay in the JVM."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col(cuts)["end"])
    ends = F.concat(F.col(cuts)["start"], F.array(F.octet_length(data)))

    def kept(whole: Column) -> Column:
        parts = F.zip_with(starts, ends, lambda a, b: F.substring(whole, a + 1, b - a).cast("string"))
        return F.array_join(parts, "").cast("binary")

    # As an argument of a function, a text is turned into bytes once and not for each part.
    return F.when(F.col(cuts).isNull(), data).otherwise(F.transform(F.array(data), kept)[0])


@F.pandas_udf(T.StringType())
def whole_characters(data: pd.Series) -> pd.Series:
    """UTF-8 bytes as text, without the rests of characters that a cut went through."""
    return data.map(lambda b: b.decode("utf-8", "ignore"))


def cut_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """All rows of ``docs`` as ``doc_id``, ``doc`` (the row), ``cuts`` and ``kept`` (bytes)."""
    cuts = stored(repeated_passages(docs, length))
    rows = docs.select("doc_id", F.struct("*").alias("doc"))
    return join_small(rows, cuts, "doc_id", "left").withColumn("kept", without_cuts("doc.text", "cuts"))


def with_remaining(rows: DataFrame) -> DataFrame:
    """The rows in ``doc`` with ``text``, and ``n_chars``, of the bytes in ``kept``."""
    left = rows.select("doc", whole_characters("kept").alias("left"))
    return left.select(F.col("doc").withField("text", F.col("left"))
                       .withField("n_chars", F.length("left").cast("long")).alias("doc")).select("doc.*")


def remaining_texts(docs: DataFrame, length: int = 400) -> DataFrame:
    """The rows of ``docs`` with ``text``, and ``n_chars``, of what ``cut_repeated`` keeps.
    A text that repeats as a whole, or was null, becomes empty."""
    # Stored first, as Spark fails to hand the result of nested lambdas to a Python function.
    return with_remaining(stored(cut_repeated(docs, length).select("doc", "kept")))
