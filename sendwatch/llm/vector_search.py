"""Exact top-k search by inner product with M-trees and best-first search.

The vectors are dealt into shards of bounded size, and each shard is stored as one M-tree: pages of
vectors below routing objects, with covering radii and distances to the parent. A query visits the
nodes of a tree in the order of how near anything in them can be. Stored distances and the triangle
inequality show for most entries that they cannot be among the best, before any product is computed.

An M-tree needs a metric. One more coordinate brings every stored vector to the same length; the
nearest vectors to a query are then exactly those with the highest inner products.

Queries travel in blocks of bounded size, and each block meets each shard once, so no task holds
more than one tree and one block. The best of each shard are merged by query.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwatch.llm.frames import read_corpus

SHARD_ROWS = 16_384
BLOCK_QUERIES = 512
PAGE = 128
FANOUT = 16
SLACK = 1e-6


@dataclass
class Node:
    """A routing object (by row), its covering radius, its parent's distance, and what lies below."""

    centre: int
    radius: float
    to_parent: float
    children: list[Node]
    rows: np.ndarray
    row_distances: np.ndarray


class MTree:
    """An M-tree over integer vectors, for searches by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors.astype("f8") ** 2).sum(axis=1)
        self.length = float(squares.max())
        self.level = np.column_stack([vectors, np.sqrt(self.length - squares)]).astype("f8")
        self.root = self._build(np.arange(len(ids)), 0, None)

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.level[rows] - self.level[centre]) ** 2).sum(axis=1))

    def _build(self, rows: np.ndarray, centre: int, parent: int | None) -> Node:
        away = self._distances(rows, centre)
        to_parent = 0.0 if parent is None else float(self._distances(np.array([centre]), parent)[0])
        node = Node(centre, float(away.max()), to_parent, [], rows, away)
        if len(rows) > PAGE and node.radius > 0:
            centres = rows[np.unique(np.linspace(0, len(rows) - 1, FANOUT).astype(int))]
            centres = np.append(centres, rows[away.argmax()])
            nearest = np.stack([self._distances(rows, c) for c in centres]).argmin(axis=0)
            groups = [(c, rows[nearest == i]) for i, c in enumerate(centres)]
            groups = [(c, g) for c, g in groups if len(g)]
            if len(groups) > 1:
                node.children = [self._build(g, int(c), centre) for c, g in groups]
                node.rows = node.row_distances = np.empty(0, "i8")
        return node

    def search(self, query: np.ndarray, k: int, but: int | None = None) -> list[tuple[int, int]]:
        """The ``k`` highest ``(score, id)``, ties to the smaller id; the id ``but`` takes no part."""
        whole = float((query.astype("f8") ** 2).sum()) + self.length
        slack = SLACK * (1 + whole**0.5)
        away = lambda scores: np.sqrt(np.maximum(whole - 2.0 * scores, 0))
        best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
        bound = np.inf
        first = float(away(self.vectors[self.root.centre] @ query))
        waiting = [(0.0, 0, first, self.root)]
        pushed = 0
        while waiting:
            nearest, _, distance, node = heapq.heappop(waiting)
            if nearest > bound:
                break
            for child in node.children:
                if abs(distance - child.to_parent) - child.radius > bound:
                    continue
                to_child = float(away(self.vectors[child.centre] @ query))
                if to_child - child.radius <= bound:
                    pushed += 1
                    heapq.heappush(waiting, (max(0.0, to_child - child.radius), pushed, to_child, child))
            rows = node.rows[np.abs(distance - node.row_distances) <= bound] if len(node.rows) else node.rows
            if not len(rows):
                continue
            scores = self.vectors[rows] @ query
            if len(best) == k:
                enough = scores >= best[0][0]
                rows, scores = rows[enough], scores[enough]
            for found in zip(scores.tolist(), (-self.ids[rows]).tolist()):
                if found[1] == (None if but is None else -but):
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                bound = float(away(np.float64(best[0][0]))) + slack
        return [(score, -negative) for score, negative in sorted(best, reverse=True)]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    found = np.zeros((len(vectors), width), "i8")
    for row, vector in zip(found, vectors):
        row[: len(vector)] = vector
    return found


def scaled(embedding: Column, scale: int = 256) -> Column:
    """Whole-number vectors ``floor(scale * x)``; null if any component is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _one_per_id(rows: DataFrame) -> DataFrame:
    usable = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL")
    return usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both frames have ``vec_id`` and ``vector`` (``ARRAY<BIGINT>``). A query never finds its own id;
    ties go to the smaller id; with fewer than ``k`` vectors all are returned. Null ids and vectors
    take no part, and shorter vectors count as ending in zeros. Rows that repeat an id are one row, in
    both frames; if their vectors differ, the smallest counts. No queries or no vectors give no rows.
    """
    queries, vectors = _one_per_id(queries), _one_per_id(vectors)
    n_vectors, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_shards, n_blocks = -(-n_vectors // SHARD_ROWS), -(-n_queries // BLOCK_QUERIES)
    width = max(width or 0, query_width or 0, 1)

    # Of equal vectors only the k + 1 smallest ids can be found: k, and one that may be the query's own.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    useful = vectors.withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = MTree(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "tree": [pickle.dumps(tree)]})

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        content = (rows["vec_id"].to_numpy(), _matrix(rows["vector"], width))
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "queries": [pickle.dumps(content)]})

    def search(batches):
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["queries"]):
                tree, (ids, rows) = pickle.loads(tree), pickle.loads(block)
                found = [(i, v, s) for i, q in zip(ids.tolist(), rows) for s, v in tree.search(q, k, but=i)]
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int")
    trees = useful.withColumn("shard", part(n_shards)).groupBy("shard").applyInPandas(build, "shard INT, tree BINARY")
    blocks = queries.withColumn("block", part(n_blocks)).groupBy("block").applyInPandas(gather, "block INT, queries BINARY")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(max(n_shards, 1) - 1))).alias("shard")
    meetings = trees.join(blocks.select("block", "queries", everywhere), "shard").select("tree", "queries")
    found = meetings.mapInPandas(search, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest embeddings of every fiftieth one, among all others."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)
