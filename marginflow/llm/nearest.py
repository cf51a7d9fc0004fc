"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are dealt into shards and queries into blocks; a task searches one shard for one block.  A first
round over one shard gives every query a k-th score, which the other shards start from: a branch whose
box cannot reach it is never opened.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginflow.llm.common import materialize, read

SHARD_ROWS = 16_384
BLOCK_QUERIES = 2_048
LEAF_ROWS = 128
EXACT = 2.0**53


@dataclass
class KdTree:
    """Nodes as arrays: the tight box of each, its rows in ``order`` and its first child (0: a leaf)."""

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    end: np.ndarray
    child: np.ndarray
    order: np.ndarray


def build_tree(points: np.ndarray) -> KdTree:
    """Split at the median of the widest side until a leaf has at most ``LEAF_ROWS`` points."""
    order = np.arange(len(points))
    nodes, children = [(0, len(points))], []
    for first, end in nodes:  # grows meanwhile; both children follow each other
        part = points[order[first:end]]
        widths = part.max(axis=0) - part.min(axis=0)
        if end - first <= LEAF_ROWS or not widths.any():
            children.append(0)
            continue
        middle = (end - first) // 2
        order[first:end] = order[first:end][np.argpartition(part[:, widths.argmax()], middle)]
        children.append(len(nodes))
        nodes += [(first, first + middle), (first + middle, end)]
    boxes = [points[order[first:end]] for first, end in nodes]
    first, end = np.array(nodes).T
    return KdTree(np.array([b.min(axis=0) for b in boxes]), np.array([b.max(axis=0) for b in boxes]), first, end, np.array(children), order)


def search(tree: KdTree, points: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, reach: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
    """Best (score, id) of one query: the node with the highest reachable score is opened first."""
    best: list[tuple[int, int]] = []  # heap of (score, -id), the worst on top
    queue = [(-reach[0], 0)]
    while queue:
        bound, node = heapq.heappop(queue)
        worst = max(floor, best[0][0]) if len(best) == k else floor
        if -bound < worst:
            break
        if child := tree.child[node]:
            heapq.heappush(queue, (-reach[child], child))
            heapq.heappush(queue, (-reach[child + 1], child + 1))
            continue
        rows = tree.order[tree.first[node] : tree.end[node]]
        scores = points[rows] @ query
        for i in np.flatnonzero(scores >= worst):
            found = (int(scores[i]), -int(ids[rows[i]]))
            if found[1] == -query_id:
                continue
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
    return [(score, -i) for score, i in best]


def search_all(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of the best k of a shard for each query; fewer where others cannot reach ``floors``."""
    if np.abs(points).max() * np.abs(queries).max() * points.shape[1] >= EXACT:
        whole = np.array([[int(x) for x in row] for row in points], object)
        out = []
        for q, vector in zip(query_ids, queries):
            scores = whole @ np.array([int(x) for x in vector], object)
            best = heapq.nsmallest(k, ((-s, int(i)) for s, i in zip(scores, ids) if i != q))
            out += [(int(q), i, max(-(1 << 63), min((1 << 63) - 1, -s))) for s, i in best]
        return out
    tree = build_tree(points)
    reach = np.maximum(queries, 0) @ tree.high.T + np.minimum(queries, 0) @ tree.low.T
    return [(int(q), i, score) for n, q in enumerate(query_ids) for score, i in search(tree, points, ids, queries[n], int(q), reach[n], k, floors[n])]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``.  Components become floor(``scale`` * x) first, so scores
    are whole numbers; ties go to the smaller id.  Rows with the query's own id are left out.  Vectors
    that are null, or hold a null or non-finite component, take no part; vectors are compared with those
    of equal length only.  A repeated query id is answered once, a repeated candidate row is listed again.
    Scores beyond a long are cut to its range.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    sound = "vec_id is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    usable = vectors.where(sound).select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.size("embedding").alias("dims"))
    asked = queries.where(sound).groupBy(F.col("vec_id").alias("query_id")).agg(F.min(F.col("embedding").cast("array<double>")).alias("v"))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    sharded = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    sharded = sharded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = materialize(asked.select("query_id", "v", F.size("v").alias("dims"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block")))
    key = ["shard", "block", "dims"]

    def find(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            points, wanted = (np.floor(np.stack(side["v"].to_list()) * scale) for side in (left, right))
            rows = search_all(points, left["vec_id"].to_numpy(), wanted, right["query_id"].to_numpy(), right["floor"].to_numpy(), k)
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    def over(part: DataFrame, questions: DataFrame) -> DataFrame:
        return part.groupBy(*key).cogroup(questions.groupBy(*key)).applyInPandas(find, "query_id long, vec_id long, score long")

    lowest = F.lit(float("-inf"))
    first = materialize(over(sharded.where("shard = 0"), asked.withColumn("shard", F.lit(0)).withColumn("floor", lowest)))
    found = first
    if shards > 1:
        reached = first.groupBy("query_id").agg(F.min("score").cast("double").alias("low"), F.count("*").alias("n"))
        informed = asked.join(reached, "query_id", "left").withColumn("floor", F.when(F.col("n") >= k, F.col("low")).otherwise(lowest)).drop("low", "n")
        spread = informed.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))))
        found = first.unionByName(over(sharded.where("shard > 0"), spread))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
