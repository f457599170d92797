"""Find all pairs of texts whose word shingles overlap strongly, and their components.

**Index.** The shingles of a text are hashed into groups; the counts per group are a
point. Two texts share at most the sum of the smaller of both counts, so an R-tree
over the points bounds the overlap of whole boxes of texts, and only pairs that could
still be similar enough are compared shingle by shingle.

**Distribution.** One tree over everything would not fit a task. Similar texts differ
in few shingles, so when their shingles are dealt into somewhat more groups than that
number, some group is the same in both. Texts that agree on a group meet in a cell,
and every cell gets a tree of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.components import connected_components
from segmenta.llm.grouped import group_slices, grouped, whole_groups
from segmenta.llm import storage
from segmenta.llm.storage import hot_keys, join_small, stored
from segmenta.llm.words import bounded, mixed, split_words

BITS = np.uint64(54)  # of a shingle's hash; the ten above number the texts of a piece
LOW = np.uint64((1 << 54) - 1)
STEP = 1.5  # ratio of the largest sizes of neighbouring size classes
ROUTES = 40  # groups of a text that lead to a cell, at least
COUNTS = 32  # coordinates of a point
FINE = 256  # coordinates that single sets are told apart by; a multiple of COUNTS
BOX = 32  # entries of a tree node
CELL = 4000  # texts of a cell that one task compares
SAMPLED = 64  # one text in so many shows which keys are too frequent for one task


def shingle_sets(texts: Sequence[str | None], k: int) -> np.ndarray:
    """Distinct shingles of up to 1,023 texts as sorted numbers: text number above the
    hash. A text with fewer than ``k`` words has its whole sequence as one shingle."""
    w = split_words(texts, lower=True)
    first, hashes = w.windows(k)
    parts = [(w.text[first], hashes)]
    count = w.count()
    for n in range(1, k):
        first, hashes = w.windows(n)
        whole = count[w.text[first]] == n
        parts.append((w.text[first][whole], hashes[whole]))
    return np.unique(np.concatenate([(t.astype(np.uint64) << BITS) | (h >> np.uint64(10)) for t, h in parts]))


def text_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in bounded(frames):
        for a in range(0, len(f), 1000):
            yield f.iloc[a: a + 1000]


def set_names(sets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and name of each of ``n`` sets; equal sets have equal names."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed((sets & LOW) + np.uint64(1)))])
    at = np.searchsorted(sets, np.arange(n + 1, dtype=np.uint64) << BITS)
    size = np.diff(at)
    return size, mixed(sums[at[1:]] - sums[at[:-1]] + size.astype(np.uint64)).view(np.int64)


def differing(percent: int, size: int | np.ndarray):
    """Most shingles in which two similar sets of at most ``size`` shingles differ."""
    return np.floor(2 * size * (100 - percent) / (100 + percent) + 1e-9).astype(int)


def route_count(percent: int) -> int:
    """Groups of a text that lead to a cell: ``ROUTES``, or more where similar sets share so
    little that a group is often empty. It leaves a chance below 1e-9 to miss a pair."""
    if percent >= 100:
        return ROUTES
    j = percent / 100
    least = 1.0
    for both in ((1 + j) / STEP, 2):  # sizes of two sets together, as a multiple of the largest of their class
        shared, differ = both * np.array([j, 1 - j]) / (2.5 * (1 - j))  # shingles in a group
        least = min(least, math.exp(-differ) * -math.expm1(-shared))
    return max(ROUTES, math.ceil(math.log(1e-9) / math.log1p(-least)))


def routes(sets: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set numbers and cell keys, such that two similar sets share a key.

    A set is dealt into groups once for its size class, and once for each larger class
    in which it may have partners. Up to ``route_count`` groups, some non-empty group is
    untouched by the differences, which makes the keys complete; where the groups of a
    small set are too empty for that, each shingle is a key as well. Longer texts use
    the first ``route_count`` of their groups: a group stays untouched with a chance of at
    least 0.44, so a pair is missed about as rarely as hashes collide.
    """
    owner = (sets >> BITS).astype(np.int64)
    value = sets & LOW
    level = np.maximum(np.ceil(np.log(np.maximum(size, 1) / 8) / math.log(STEP) - 1e-9), 0).astype(int)
    found, used = [], route_count(percent)
    for up in range(2 + int(math.log(100 / percent, STEP))):
        top = np.floor(8 * STEP ** (level + up)).astype(int)
        here = size > 0 if not up else (size > 0) & (100 * size > percent * np.floor(8 * STEP ** (level + up - 1)))
        most = differing(percent, top)
        groups = np.ceil(1.25 * most).astype(int) + 2
        group = (value % groups[owner].astype(np.uint64)).astype(np.int64)
        keep = here[owner] & (group < used)
        slot = owner[keep] * used + group[keep]
        order = np.argsort(slot, kind="stable")
        slot, content = slot[order], mixed(value[keep][order] + np.uint64(1))
        if not len(slot):
            continue
        begin = np.flatnonzero(np.diff(slot, prepend=-1))
        sums, slot = np.add.reduceat(content, begin), slot[begin]
        of = slot // used
        found.append((of, mixed(sums + mixed((slot % used + used * (level[of] + up)).astype(np.uint64)))))
        poor = here & (groups <= used) & (np.bincount(of, minlength=len(size)) <= most)
        single = poor[owner]
        found.append((owner[single], mixed(value[single] + np.uint64(1 << 60))))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


class CountTree:
    """R-tree over group counts: boxes of ``BOX`` entries, level by level. A box has the
    largest count of each coordinate and the smallest set size below it."""

    def __init__(self, counts: np.ndarray, size: np.ndarray):
        slab = np.argsort(np.argsort(size, kind="stable")) // (BOX * BOX)
        self.order = np.lexsort((counts @ np.arange(counts.shape[1]), slab))
        self.levels = [(counts[self.order], size[self.order])]
        while len(self.levels[-1][1]) > BOX or len(self.levels) == 1:
            high, low = self.levels[-1]
            at = np.arange(0, len(low), BOX)
            self.levels.append((np.maximum.reduceat(high, at), np.minimum.reduceat(low, at)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether entries below ``a`` and ``b`` can be similar: the sum of coordinate
        minima bounds what they share."""
        high, low = self.levels[level]
        return (100 + percent) * np.minimum(high[a], high[b]).sum(axis=1) >= percent * (low[a] + low[b])

    def box_pairs(self, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs of lowest boxes that may hold similar sets, found from the top down."""
        n = len(self.levels[-1][1])
        a, b = np.triu_indices(n)
        for level in range(len(self.levels) - 1, 0, -1):
            keep = self.possible(level, a, b, percent)
            a, b = a[keep], b[keep]
            if level > 1:
                n = len(self.levels[level - 1][1])
                i, j = np.divmod(np.arange(BOX * BOX), BOX)
                a, b = (a[:, None] * BOX + i).ravel(), (b[:, None] * BOX + j).ravel()
                keep = (a <= b) & (a < n) & (b < n)
                a, b = a[keep], b[keep]
        yield from zip(a.tolist(), b.tolist())


def link_sets(sets: Sequence[np.ndarray], labels: np.ndarray, percent: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Join the labels of similar sets; also returns the pairs of labels joined.

    Sets that already have one label are not compared again, so a large group of near
    copies costs about one comparison for each member and box."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    flat = np.concatenate(sets)
    counts = np.bincount(owner * COUNTS + (flat & np.uint64(COUNTS - 1)).astype(np.int64),
                         minlength=len(sets) * COUNTS).reshape(-1, COUNTS)
    tree = CountTree(counts, size)
    labels, links = labels.copy(), []
    _, word = np.unique(flat, return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(size)])
    marked = np.zeros(len(word) + 1, bool)
    for a, b in tree.box_pairs(percent):
        left, right = tree.order[a * BOX: (a + 1) * BOX], tree.order[b * BOX: (b + 1) * BOX]
        if len(np.unique(labels[np.concatenate([left, right])])) == 1:
            continue
        shared = np.minimum(counts[left][:, None], counts[right][None]).sum(axis=2)
        able = (100 + percent) * shared >= percent * (size[left][:, None] + size[right][None])
        words = np.concatenate([word[begin[j]: begin[j + 1]] for j in right])
        starts = np.cumsum(size[right]) - size[right]
        for i, ok in zip(left, able):
            if not (ok & (labels[right] != labels[i])).any():
                continue
            own = word[begin[i]: begin[i + 1]]
            marked[own] = True
            both = np.add.reduceat(marked[words].astype(np.int64), starts)
            marked[own] = False
            for j in right[100 * both >= percent * (size[i] + size[right] - both)]:
                if labels[i] != labels[j]:
                    low, high = sorted((int(labels[i]), int(labels[j])))
                    links.append((low, high))
                    labels[labels == high] = low
    return labels, links


def fine_counts(values: np.ndarray) -> bytes:
    """How many shingles of a set fall into each of ``FINE`` groups, in one byte each if that is enough."""
    counts = np.bincount((values & np.uint64(FINE - 1)).astype(np.int64), minlength=FINE)
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes()


def with_partner(counts: Sequence[bytes], size: np.ndarray, labels: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to a set of another label, as far as their counts tell."""
    points = np.stack([np.frombuffer(c, np.uint8 if len(c) == FINE else np.uint32) for c in counts]).astype(np.int32)
    tree = CountTree(points.reshape(len(size), -1, COUNTS).sum(axis=1), size)
    found = np.zeros(len(size), bool)
    for a, b in tree.box_pairs(percent):
        left, right = tree.order[a * BOX: (a + 1) * BOX], tree.order[b * BOX: (b + 1) * BOX]
        other = labels[left][:, None] != labels[right]
        if other.any() and not (found[left].all() and found[right].all()):
            shared = np.minimum(points[left][:, None], points[right][None]).sum(axis=2)
            able = other & ((100 + percent) * shared >= percent * (size[left][:, None] + size[right]))
            found[left] |= able.any(axis=1)
            found[right] |= able.any(axis=0)
    return found


def _spread(keys: DataFrame, hot: DataFrame) -> DataFrame:
    """Keys in order, each in one task; only ``hot`` ones, with their ``members``, in several."""
    parts = F.coalesce(F.ceil(F.col("members") / storage.HOT_ROWS).cast("int"), F.lit(1))
    return (keys.join(F.broadcast(hot), "key", "left").withColumn("salt", F.pmod(F.xxhash64("name"), parts))
            .repartition("key", "salt").sortWithinPartitions("key", "salt", "name"))


def _cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keys with at least two different sets -> one cell for each group of sets. A hot key
    is a cell of its own."""
    for f in whole_groups(frames, "key", "salt"):
        key, name, hot = f["key"].to_numpy(), f["name"].to_numpy(), f["members"].to_numpy(float)
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (name[1:] != name[:-1])])[: len(key)]
        key, name, hot = key[new], name[new], hot[new]
        begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        if not len(begin):
            continue
        members = np.diff(np.append(begin, len(key)))
        cell = np.repeat(np.add.reduceat(mixed(name.view(np.uint64)), begin).view(np.int64), members)
        members, large = np.repeat(members, members), ~np.isnan(hot)
        cell[large], members[large] = key[large], hot[large]
        keep = members > 1
        yield pd.DataFrame({"cell": cell[keep], "name": name[keep], "members": members[keep]})


def _linked(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the sets of each cell: ``name, label, joined`` with a row for each set
    (``joined`` null) and one for each pair of labels joined (``label``, ``joined``)."""
    keys = ("cell", "part", "other")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_groups(frames, *keys):
            names, labels, joined = [], [], []
            for a, b in group_slices(f, *keys):
                g = f.iloc[a:b].drop_duplicates("name")
                label, links = link_sets([np.frombuffer(s, np.uint64) for s in g["shingles"]], g["label"].to_numpy(), percent)
                names += [*g["name"], *[None] * len(links)]
                labels += [*label, *(x for x, _ in links)]
                joined += [*[None] * len(g), *(y for _, y in links)]
            yield pd.DataFrame({"name": pd.array(names, "Int64"), "label": pd.array(labels, "Int64"),
                                "joined": pd.array(joined, "Int64")})

    return grouped(cells.join(sets.select("name", "shingles"), "name"), *keys).mapInPandas(run, "name long, label long, joined long")


def _with_partner(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``cells`` whose set needs a comparison. Only counts are sent for this, which are
    much smaller than the sets."""
    keys, columns = ("cell", "part", "other"), cells.columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in whole_groups(frames, *keys):
            size, labels, found = f["size"].to_numpy(), f["label"].to_numpy(), np.zeros(len(f), bool)
            for a, b in group_slices(f, *keys):
                found[a:b] = with_partner(f["counts"].iloc[a:b], size[a:b], labels[a:b], percent)
            yield f.loc[found, columns]

    return grouped(cells.join(sets.select("name", "size", "counts"), "name"), *keys).mapInPandas(run, cells.schema)


def _part(count: Column) -> Column:
    """One of the parts that ``count`` sets are dealt into."""
    return F.pmod(F.xxhash64("name"), F.ceil(count / CELL)).cast("int")


def _renamed(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``name, label`` after joining the labels that ``links`` connect."""
    roots = connected_components(links.select(F.col("label").alias("a"), F.col("joined").alias("b")))
    return stored(labels.join(roots, F.col("label") == F.col("node"), "left").select("name", F.coalesce("root", "label").alias("label")))


def _join_parts(home: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Labels after comparing the parts of large cells by one set of each label. A label is
    the name of a set that has it. This joins a large group of near copies without
    comparing every part with every other."""
    large = home.filter(F.col("members") > CELL).select("name", "cell")
    for _ in range(2):
        heads = large.join(labels, "name").select("cell", "label").distinct()
        sizes = stored(heads.groupBy("cell").count().filter("count > 1"))
        if sizes.isEmpty():
            break
        part = _part(F.col("count"))
        heads = (join_small(heads, sizes, "cell").withColumn("name", F.col("label"))
                 .select("name", "cell", part.alias("part"), part.alias("other"), "label"))
        labels = _renamed(labels, _linked(heads, sets, percent).filter("joined is not null"))
    return labels


def _open_pairs(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """The sets of cells that still hold several labels, placed so that sets of different
    labels meet. In a large cell the sets of its main label are not compared with one another."""
    placed = cells.join(labels, "name")
    count = F.col("count")
    main = stored(placed.groupBy("cell", "label").count().groupBy("cell").agg(
        F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("count"))
        .select("cell", F.col("main.label").alias("main"), F.col("main.count").alias("inside"), (count - F.col("main.count")).alias("outside"))
        .filter("outside > 0"))
    whole = F.col("inside") + F.col("outside") <= CELL
    is_main, inside, outside = F.col("label") == F.col("main"), F.col("inside"), F.col("outside")
    others = F.sequence(-F.ceil(outside / CELL).cast("int"), F.lit(-1))
    mine = F.when(whole, 0).when(is_main, 1 + _part(inside)).otherwise(-1 - _part(outside))
    meets = (F.when(whole, F.array(F.lit(0))).when(is_main, others)
             .otherwise(F.concat(others, F.sequence(F.lit(1), F.ceil(inside / CELL).cast("int")))))
    return (join_small(placed, main, "cell").select("name", "label", "cell", mine.alias("p"), F.explode(meets).alias("q"))
            .select("name", "label", "cell", F.least("p", "q").alias("part"), F.greatest("p", "q").alias("other")))


def similar_components(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Texts are linked when their sets of ``k``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` that links
    lead to. Words are split at white space and folded from A-Z to a-z. Null, empty and
    blank texts have no shingles and no links. Repeated rows are copies of one
    another. Equal texts are compared once. An empty table gives an empty table.
    """
    def named(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in text_pieces(frames):
            size, name = set_names(shingle_sets(list(f["text"]), k), len(f))
            yield pd.DataFrame({"doc_id": f["doc_id"].to_numpy(), "n_shingles": size, "name": name})

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in text_pieces(frames):
            f = f.sort_values("doc_id").drop_duplicates("text")
            sets = shingle_sets(list(f["text"]), k)
            size, name = set_names(sets, len(f))
            owner, key = routes(sets, size, percent)
            yield pd.DataFrame({"key": key.view(np.int64), "name": name[owner], "doc_id": f["doc_id"].to_numpy()[owner]})

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in text_pieces(frames):
            sets = shingle_sets(list(f["text"]), k)
            at = np.searchsorted(sets, np.arange(len(f) + 1, dtype=np.uint64) << BITS)
            size, name = set_names(sets, len(f))
            each = [sets[a:b] & LOW for a, b in zip(at, at[1:])]
            yield pd.DataFrame({"name": name, "size": size, "counts": [fine_counts(s) for s in each], "shingles": [s.tobytes() for s in each]})

    texts = docs.select("doc_id", "text")
    named_docs = stored(texts.mapInPandas(named, "doc_id long, n_shingles long, name long"))
    copies = named_docs.groupBy("name").agg(F.count("*").alias("count"), F.min("doc_id").alias("first"))
    copied = F.broadcast(stored(hot_keys(copies)).select("name", "first"))

    def keys(rows: DataFrame) -> DataFrame:
        """Keys of the sets; of a set that very many texts have, only those of the first text."""
        return (rows.mapInPandas(keyed, "key long, name long, doc_id long").join(copied, "name", "left")
                .filter("first IS NULL OR doc_id = first").select("key", "name"))

    # The sample decides only where keys are sent; every key is used.
    often = keys(texts.sample(1 / SAMPLED, seed=1)).groupBy("key").agg((F.count("*") * SAMPLED).alias("members"))
    cells = stored(_spread(keys(texts), stored(hot_keys(stored(often), "members")))
                   .mapInPandas(_cells, "cell long, name long, members long").distinct())

    wanted = stored(named_docs.join(cells.select("name").distinct(), "name", "left_semi")
                    .groupBy("name").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    sets = stored(join_small(texts, wanted, "doc_id").mapInPandas(listed, "name long, size long, counts binary, shingles binary"))

    # First every set meets the largest group it belongs to; that joins most copies.
    part = _part(F.col("members"))
    home = stored(cells.groupBy("name").agg(F.max(F.struct("members", "cell")).alias("c")).select("name", "c.*"))
    first = home.select("name", "cell", part.alias("part"), part.alias("other"), F.col("name").alias("label"))
    met = _linked(_with_partner(first, sets, percent), sets, percent).filter("name is not null").select("name", "label")
    labels = stored(home.select("name").join(met, "name", "left").select("name", F.coalesce("label", "name").alias("label")))
    labels = _join_parts(home, labels, sets, percent)

    # Then sets are compared in cells that still hold several labels, if their counts allow a link.
    links = _linked(_with_partner(_open_pairs(cells, labels), sets, percent), sets, percent).filter("joined is not null")
    groups = _renamed(labels, links).withColumnRenamed("label", "group")
    placed = stored(named_docs.join(groups, "name", "left").select("doc_id", "n_shingles", F.coalesce("group", "name").alias("group")))
    first = placed.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    return placed.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each group of near copies.

    Texts without words have no copies and stay. Rows without a ``doc_id`` come last in
    their group, and different texts may share a ``doc_id``. Rows that are equal in
    ``doc_id`` and text are one row."""
    row = F.xxhash64("doc_id", "text")
    groups = similar_components(docs.select(row.alias("doc_id"), "text"), k, percent)
    ids = docs.select("doc_id", row.alias("row")).distinct()
    first = stored(groups.select(F.col("doc_id").alias("row"), "component_id").distinct().join(ids, "row").groupBy("component_id")
                   .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")).select("first.row"))
    rows = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
