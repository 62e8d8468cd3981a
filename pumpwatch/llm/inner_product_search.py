"""Exact search for the highest inner products, by branch and bound over one ball tree per shard.

Vectors are dealt into shards, each of which gets a ball tree. A node's vectors lie
within a radius of its centre, so no inner product with a query q exceeds
q . centre + |q| * radius. Nodes are visited by that bound, highest first, until it
falls below the k-th score found so far. Every query is searched in one shard first;
its k-th score from there goes along to all other shards, which start from it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pumpwatch.llm.staging import staged

SHARD_ROWS = 4096
LEAF_ROWS = 64
HITS = "query_id long, vec_id long, score long"


def whole_vector(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; null if the vector is null, empty or has a null or non-finite component."""
    components = vector.cast("array<double>")
    odd = F.exists(components, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(components) > 0) & ~F.coalesce(odd, F.lit(True)), F.transform(components, lambda x: F.floor(x * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of one width; what a shorter vector lacks counts as 0."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


class BallTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.nodes: list[tuple[np.ndarray | None, int, int]] = []
        self.balls: list[tuple[np.ndarray, float]] = []
        self._split(np.arange(len(ids)))
        self.centres = np.array([centre for centre, _ in self.balls])
        self.radii = np.array([radius for _, radius in self.balls])

    def _split(self, rows: np.ndarray) -> int:
        node, inside = len(self.nodes), self.vectors[rows]
        centre = inside.mean(axis=0)
        self.balls.append((centre, float(np.sqrt(((inside - centre) ** 2).sum(axis=1).max()))))
        self.nodes.append((rows, 0, 0))
        if len(rows) > LEAF_ROWS:
            widest = inside[:, np.ptp(inside, axis=0).argmax()]
            order, half = np.argsort(widest, kind="stable"), len(rows) // 2
            self.nodes[node] = (None, self._split(rows[order[:half]]), self._split(rows[order[half:]]))
        return node

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
        """Up to ``k`` (score, -id), without the query's own id, of those that score ``floor`` or more."""
        bounds = self.centres @ query + np.linalg.norm(query) * self.radii
        bounds += 1e-9 * np.abs(bounds) + 1e-6  # for rounding
        found: list[tuple[float, int]] = []
        open_nodes = [(-bounds[0], 0)]
        while open_nodes and -open_nodes[0][0] >= floor:
            rows, left, right = self.nodes[heapq.heappop(open_nodes)[1]]
            if rows is None:
                for child in (left, right):
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            scores = self.vectors[rows] @ query
            for i in np.flatnonzero((scores >= floor) & (self.ids[rows] != query_id)):
                hit = (float(scores[i]), -int(self.ids[rows[i]]))
                if len(found) < k:
                    heapq.heappush(found, hit)
                elif hit > found[0]:
                    heapq.heapreplace(found, hit)
            if len(found) == k:
                floor = max(floor, found[0][0])
        return found


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest integer inner products of each query, ties to smaller ids.

    Every row but those with the query's own id is a candidate. Rows whose key or
    vector is null, or whose vector has a null or non-finite component, take no part.
    Scores are exact while they stay below 2^53.
    """
    taken = vectors.select(F.col(key).alias("id"), whole_vector(F.col(vector), scale).alias("v"), is_query.alias("asks"))
    rows = staged(taken.where("id is not null and v is not null"), "whole-vectors")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    shards = max(1, -(-n // SHARD_ROWS))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    dealt = rows.select("id", "v", home.alias("shard"))
    first = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int")
    queries = rows.where("asks").select(F.col("id").alias("query_id"), F.col("v").alias("query"), first.alias("first"))

    def search(_: tuple, asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(asked) and len(shard):
            tree = BallTree(shard["id"].to_numpy(), _matrix(shard["v"], width))
            for query_id, query, floor in zip(asked["query_id"], _matrix(asked["query"], width), asked["floor"], strict=True):
                hits += [(query_id, -negative, int(score)) for score, negative in tree.search(query_id, query, k, floor)]
        return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"], dtype="int64")

    def searched(asked: DataFrame) -> DataFrame:
        return asked.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInPandas(search, HITS)

    start = staged(searched(queries.select("query_id", "query", F.col("first").alias("shard"), F.lit(float("-inf")).alias("floor"))), "first-hits")
    kth = start.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n"))
    floors = queries.join(kth, "query_id", "left")
    floor = F.when(F.col("n") >= k, F.col("kth").cast("double")).otherwise(float("-inf"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("first"))
    rest = searched(floors.select("query_id", "query", floor.alias("floor"), F.explode(others).alias("shard")))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return start.unionByName(rest).withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
