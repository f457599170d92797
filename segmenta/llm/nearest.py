"""Nearest vectors by inner product, searched in one vantage-point tree per shard.

Shards are parts of regions, each the vectors nearest to one pivot. A query first meets
one shard of its own region. What it finds there rules out whole regions, so that
only the others have to be searched.

Adding one coordinate makes all vectors equally long, so the largest inner product
is the smallest distance. A tree node keeps the range of distances between its
vantage point and each half of its vectors; by the triangle inequality a half
whose range is too far from a query's own distance cannot hold a nearer vector.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmenta.llm.storage import join_small, stored

REGIONS = 256  # at most; pivots are sent to every task
SHARD = ["size", "region", "part"]


def lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """``points`` with one more coordinate that makes all of them ``longest`` long."""
    return np.column_stack([points, np.sqrt(np.maximum(longest**2 - (points**2).sum(axis=1), 0))])


class VantageTree:
    """Arrays of a tree over ``points``; leaves are slices of the reordered points.

    ``nodes`` rows: vantage point, first and end row, left child (0 in a leaf; the
    right child follows it), and the distance ranges of both halves."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, longest: float, leaf: int = 256):
        self.longest = longest
        full = lifted(points, longest)
        order = np.argsort(ids, kind="stable")
        nodes, vantage, open_ = [(0, len(ids), 0, 0.0, 0.0, 0.0, 0.0)], [np.zeros(full.shape[1])], [0]
        while open_:
            at = open_.pop()
            a, b = nodes[at][:2]
            if b - a <= leaf:
                order[a:b] = np.sort(order[a:b])
                continue
            own = order[a:b]
            vantage[at] = full[own[(b - a) // 3]]
            far = np.sqrt(((full[own] - vantage[at]) ** 2).sum(axis=1))
            half = (b - a) // 2
            split = np.argpartition(far, half)
            order[a:b], far = own[split], far[split]
            nodes[at] = (a, b, len(nodes), far[:half].min(), far[:half].max(), far[half:].min(), far[half:].max())
            for part in ((a, a + half), (a + half, b)):
                open_.append(len(nodes))
                nodes.append((*part, 0, 0.0, 0.0, 0.0, 0.0))
                vantage.append(np.zeros(full.shape[1]))
        self.nodes, self.vantage = np.array(nodes), np.array(vantage)
        self.ids, self.points = ids[order], points[order]

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, nodes=self.nodes, vantage=self.vantage, ids=self.ids, points=self.points, longest=self.longest)
        return out.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> VantageTree:
        tree = cls.__new__(cls)
        with np.load(io.BytesIO(data)) as parts:
            tree.__dict__.update({k: parts[k] for k in parts.files})
        return tree

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float,
               floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors of each query, best first,
        ties to the smaller id; missing places hold -inf. Vectors below a query's
        ``floor`` may be left out.

        A half is skipped when ``factor`` times its least possible distance exceeds
        the k-th distance found so far; factor 1 gives the exact result."""
        n = len(queries)
        best, names = np.full((n, k), -np.inf), np.full((n, k), np.iinfo(np.int64).max)
        norm2 = self.longest**2 + (queries**2).sum(axis=1)
        home = np.zeros(n, np.int64)

        def scan(node: int, rows: np.ndarray) -> None:
            a, b = self.nodes[node, :2].astype(int)
            found = queries[rows] @ self.points[a:b].T
            found[query_ids[rows][:, None] == self.ids[a:b]] = -np.inf
            better = found.max(axis=1, initial=-np.inf) >= np.maximum(best[rows, -1], floor[rows])
            rows, found = rows[better], found[better]
            score = np.column_stack([best[rows], found])
            name = np.column_stack([names[rows], np.broadcast_to(self.ids[a:b], found.shape)])
            if not len(rows):
                return
            top = np.argpartition(-score, k - 1, axis=1)[:, :k] if score.shape[1] > k else np.tile(np.arange(k), (len(rows), 1))
            limit = np.take_along_axis(score, top, axis=1).min(axis=1, keepdims=True)
            for i in np.flatnonzero((score >= limit).sum(axis=1) > k):  # ties at the last place
                top[i] = np.lexsort((name[i], -score[i]))[:k]
            best[rows], names[rows] = np.take_along_axis(score, top, axis=1), np.take_along_axis(name, top, axis=1)
            best_order = np.lexsort((names[rows], -best[rows]), axis=1)
            best[rows] = np.take_along_axis(best[rows], best_order, axis=1)
            names[rows] = np.take_along_axis(names[rows], best_order, axis=1)

        def walk(node: int, rows: np.ndarray, first: bool) -> None:
            if not len(rows):
                return
            child = int(self.nodes[node, 2])
            if not child:
                if first:
                    home[rows] = node
                    scan(node, rows)
                else:
                    scan(node, rows[home[rows] != node])
                return
            q, v = queries[rows], self.vantage[node]
            far = np.sqrt(np.maximum((q**2).sum(axis=1) - 2 * (q @ v[:-1]) + (v**2).sum(), 0))
            near_left = np.abs(far - self.nodes[node, 4]) <= np.abs(far - self.nodes[node, 5])
            near_left = np.where(self.nodes[node, 4] == self.nodes[node, 5], far <= self.nodes[node, 4], near_left)
            if first:
                walk(child, rows[near_left], True)
                walk(child + 1, rows[~near_left], True)
                return
            for side in (0, 1):
                low, high = self.nodes[node, 3 + 2 * side: 5 + 2 * side]
                least = np.maximum(np.maximum(low - far, far - high), 0)
                reach = np.sqrt(np.maximum(norm2[rows] - 2 * np.maximum(best[rows, -1], floor[rows]), 0))
                walk(child + side, rows[factor * least <= reach + 1e-9], False)

        walk(0, np.arange(n), True)
        walk(0, np.arange(n), False)
        return names, best


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) without vectors that are null or zero or hold a
    null, NaN or infinite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .filter(finite & F.exists("embedding", lambda x: x != 0)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0,
                    shard_rows: int = 16_384, block_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query:
    ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A query
    is never its own neighbour, and one that is repeated counts once. Unusable vectors
    take no part, and vectors meet only those of the same number of components. Queries
    go to a tree in blocks. Empty tables give no rows.
    """
    points = usable_vectors(vectors).withColumn("size", F.size("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = points.agg(F.count("*"), F.max(norm)).first()
    longest = (longest or 0.0) * (1 + 1e-12)
    slack = 1e-6 * longest  # covers the rounding of distances
    chosen = points.orderBy(F.xxhash64("vec_id", F.lit(2)), "vec_id").limit(min(REGIONS, -(-rows // shard_rows))).collect()
    pivots = {n: lifted(np.unique([r["embedding"] for r in chosen if r["size"] == n], axis=0), longest) for n in {r["size"] for r in chosen}}

    def dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector with its nearest pivot and the distance; 0 where no pivot has its size."""
        for f in frames:
            for n, own in f.groupby("size"):
                x = lifted(np.stack(own["embedding"].to_numpy()).astype(float), longest)
                far = np.sqrt(np.maximum(2 * longest**2 - 2 * x @ pivots[n].T, 0)) if n in pivots else np.zeros((len(x), 1))
                yield own.assign(region=far.argmin(axis=1), far=far.min(axis=1))

    def planted(key: tuple, f: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(f["vec_id"].to_numpy(np.int64), np.stack(f["embedding"].to_numpy()).astype(float), longest)
        return pd.DataFrame([(*key, tree.pack())], columns=[*SHARD, "tree"])

    part = lambda seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col("parts")).cast("int")
    placed = stored(points.mapInPandas(dealt, "vec_id long, embedding array<double>, size int, region int, far double"))
    regions = stored(placed.groupBy("size", "region").agg(F.ceil(F.count("*") / shard_rows).alias("parts"), F.min("far").alias("low"), F.max("far").alias("high")))
    parts = regions.select("size", "region", "parts")
    trees = stored(join_small(placed, parts, ["size", "region"]).withColumn("part", part(0))
                   .groupBy(*SHARD).applyInPandas(planted, "size int, region int, part int, tree binary"))
    limits = {n: np.tile([[np.inf], [-np.inf]], len(v)) for n, v in pivots.items()}  # of an empty region
    for r in regions.filter(F.col("size").isin(list(pivots))).collect():
        limits[r["size"]][:, r["region"]] = r["low"], r["high"]

    def at_home(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for n, own in f.groupby("size"):
                q = np.stack(own["embedding"].to_numpy()).astype(float)
                yield own.assign(region=(q @ pivots[n][:, :-1].T).argmax(axis=1) if n in pivots else 0)

    def in_reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query with the regions that may hold a vector as near as its k-th so far."""
        for f in frames:
            for n, own in f.groupby("size"):
                near = np.ones((len(own), 1), bool)
                if n in pivots:
                    q = np.stack(own["embedding"].to_numpy()).astype(float)
                    norm2 = (q**2).sum(axis=1, keepdims=True) + longest**2
                    far = np.sqrt(np.maximum(norm2 - 2 * q @ pivots[n][:, :-1].T, 0))
                    least = np.maximum(limits[n][0] - far, far - limits[n][1])
                    near = factor * least <= np.sqrt(np.maximum(norm2 - 2 * own[["floor"]].to_numpy(), 0)) + slack
                yield own.assign(regions=[np.flatnonzero(r) for r in near])

    def found(asked: pd.DataFrame, tree: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or tree.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = asked["vec_id"].to_numpy(np.int64)
        names, scores = VantageTree.unpack(tree["tree"][0]).search(
            ids, np.stack(asked["embedding"].to_numpy()).astype(float), k, factor, asked["floor"].to_numpy())
        real = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(ids, k)[real.ravel()], "vec_id": names[real], "score": scores[real]})

    def searched(asked: DataFrame) -> DataFrame:
        """The best of each query in its shard. A shard with many queries is met block by block."""
        blocks = stored(asked.groupBy(*SHARD).agg(F.ceil(F.count("*") / block_rows).alias("blocks")))
        block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.col("blocks")).alias("block")
        left = join_small(asked, blocks, SHARD).select(*SHARD, block, "vec_id", "embedding", "floor")
        right = join_small(trees, blocks, SHARD).select(*SHARD, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "tree")
        return stored(left.groupBy(*SHARD, "block").cogroup(right.groupBy(*SHARD, "block"))
                      .applyInPandas(found, "query_id long, vec_id long, score double"))

    query = "vec_id long, embedding array<double>, size int"
    asked = usable_vectors(queries).dropDuplicates(["vec_id"]).withColumn("size", F.size("embedding")).mapInPandas(at_home, f"{query}, region int")
    asked = stored(join_small(asked, parts, ["size", "region"], "left").withColumn("part", part(3)).drop("parts"))
    first = searched(asked.filter("part is not null").withColumn("floor", F.lit(float("-inf"))))
    lowest = F.min("score") - F.lit(1e-9) * (1 + F.abs(F.min("score")))
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, lowest).alias("floor"))
    others = (asked.withColumnsRenamed({"region": "home", "part": "met"}).join(floors, "vec_id", "left")
              .select("vec_id", "embedding", "size", "home", "met", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
              .mapInPandas(in_reach, f"{query}, home int, met int, floor double, regions array<int>")
              .withColumn("region", F.explode("regions")).drop("regions"))
    others = (join_small(others, parts, ["size", "region"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
              .filter(~(F.col("region").eqNullSafe(F.col("home")) & F.col("part").eqNullSafe(F.col("met")))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(searched(others)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
