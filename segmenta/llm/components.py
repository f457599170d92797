"""Connected components of a graph given by a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmenta.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a``, ``b``) that is not the smallest
    of its component; ``root`` is that smallest node.

    Alternates two steps until nothing changes: tie each node's larger neighbours,
    then its smaller ones, to the smallest neighbour. The number of rounds grows with
    the logarithm of the component size, and links never leave the executors.
    """
    def least(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        edges = (least(both).select("v", F.least("u", "m").alias("m"), "u").filter("v > u").select("v", "m").toDF("u", "v")
                 .distinct())
        near = least(edges)
        edges = stored(near.select("v", "m").union(near.select("u", "m")).toDF("u", "v").filter("u <> v").distinct())
        before, now = now, state(edges)
    return edges.toDF("node", "root")
