"""Nearest neighbours by cosine with one vantage-point tree per shard of the vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 14
QUERY_ROWS = 1 << 13
LEAF_ROWS = 256
MARGIN = 1e-12    # far more than what products of whole blocks differ by from the sums that scores are


def cosines_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, summed in the same order wherever the pair is met."""
    products = np.einsum("ij,ij->i", left, right)
    return products / np.sqrt(np.einsum("ij,ij->i", left, left) * np.einsum("ij,ij->i", right, right))


@dataclass
class Node:
    rows: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


class VantageTree:
    """Vectors on the unit sphere, split at each node by their distance from one of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.units = ids, vectors, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> Node:
        if len(rows) <= LEAF_ROWS:
            return Node(rows)
        units = self.units[rows]
        # A vector far from the rest sees them at more different distances.
        vantage = units[np.argmin(units @ units.mean(axis=0))]
        distance = np.linalg.norm(units - vantage, axis=1)
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        return Node(rows, vantage, float(distance[order[half]]), self._build(rows[order[:half]]), self._build(rows[order[half:]]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers (-1: none) and cosines of each query's k nearest vectors with another id.

        A half of a node is left out for a query if no vector there can be nearer than the kth found so far,
        by the triangle inequality. With ``relax`` above 1 that bound is taken ``relax`` times as tight: faster,
        and able to miss neighbours close to a border. With 1 the search is exact.
        """
        units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        best = np.full((len(queries), k), -1)
        cosines = np.full((len(queries), k), -np.inf)

        def visit(node: Node, some: np.ndarray) -> None:
            if not len(some):
                return
            if node.vantage is None:
                found = units[some] @ self.units[node.rows].T
                found[query_ids[some, None] == self.ids[node.rows]] = -np.inf
                # Only what can be among the k nearest gets its exact score.
                least = np.partition(found, -k, axis=1)[:, -k] if len(node.rows) > k else np.full(len(some), -np.inf)
                query, row = np.nonzero((found >= np.maximum(least, cosines[some, -1])[:, None] - MARGIN) & np.isfinite(found))
                found = np.full(found.shape, -np.inf)
                found[query, row] = cosines_of(queries[some[query]], self.vectors[node.rows[row]])
                rows = np.concatenate([best[some], np.broadcast_to(node.rows, found.shape)], axis=1)
                found = np.concatenate([cosines[some], found], axis=1)
                order = np.lexsort((np.where(rows < 0, np.iinfo(np.int64).max, self.ids[rows]), -found), axis=1)[:, :k]
                cosines[some] = np.take_along_axis(found, order, axis=1)
                best[some] = np.where(np.isfinite(cosines[some]), np.take_along_axis(rows, order, axis=1), -1)
                return
            distance = np.linalg.norm(units[some] - node.vantage, axis=1)
            inside = distance < node.radius
            for first, near, far in ((inside, node.inner, node.outer), (~inside, node.outer, node.inner)):
                visit(near, some[first])
                left, border = some[first], np.abs(distance[first] - node.radius)
                reach = np.sqrt(np.maximum(2 - 2 * cosines[left, -1], 0))
                visit(far, left[~(border > reach / relax + 1e-9)])

        visit(self.root, np.arange(len(queries)))
        return best, cosines


def usable(vector: Column) -> Column:
    """Neither null nor zero nor holding null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` vectors of largest cosine to each query, ties
    to the smaller vec_id; fewer if there are fewer. Both tables hold vec_id and embedding.

    A query's own vec_id is no candidate. Rows with a null vec_id, and vectors that are null, zero or
    not finite throughout, take no part; a repeated row counts once, two vectors under one id count each, and an empty
    table gives no rows; vectors are compared with those of their own length only.
    Of equal vectors only the k + 1 with the smallest ids can be among the nearest, so the others are
    left out before indexing, however many there are. Other columns are not read.

    Each shard of bounded size builds its tree and answers blocks of queries; shards and blocks meet as
    separate tasks' groups, and a query's k best of each shard are merged.
    """

    def clean(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
                .filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).withColumn("length", F.size("embedding")))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = clean(vectors).distinct().withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1).drop("_copy")
    asked = clean(queries).distinct()
    total, questions = indexed.count(), asked.count()
    shards, blocks = max(1, -(-total // SHARD_ROWS)), max(1, -(-questions // QUERY_ROWS))
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = indexed.withColumn("shard", place(shards)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", place(blocks)).withColumn("shard", every(shards))

    def search(index: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(ask):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        data, wanted = np.stack(index.embedding), np.stack(ask.embedding)
        rows, cosines = VantageTree(index.vec_id.to_numpy(), data).search(ask.vec_id.to_numpy(), wanted, k, relax)
        at, which = np.nonzero(rows >= 0)
        return pd.DataFrame({"query_id": ask.vec_id.to_numpy()[at], "vec_id": index.vec_id.to_numpy()[rows[at, which]],
                             "score": cosines[at, which]})

    keys = ["length", "shard", "block"]
    found = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
