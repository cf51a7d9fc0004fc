"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.llm.common import materialize


def _closest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they can reach.

    ``edges`` has two long columns ``a`` and ``b``; edges to itself or with a null end are ignored.
    Returns ``node`` and ``component`` for every node that has an edge.

    Alternates two contractions until nothing changes: every node hands its larger neighbours to
    the smallest node it sees, then its smaller ones.  The number of edges never grows, and the
    rounds needed grow with the logarithm of the longest path.  Every round is a written table.
    """
    now = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_closest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lows = _closest(large)
        small = large.join(lows, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        now = materialize(small.where("a <> b").distinct())
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
