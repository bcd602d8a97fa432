"""Nearest neighbours by inner product, through vantage-point trees over shards of the vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
QUERY_ROWS = 2_048
LEAF_ROWS = 128
SLACK = 1e-9  # keeps rounding from pruning what lies exactly on a bound


@dataclass
class _Node:
    """Points [start, end) of the tree's order. An inner node splits them by their distance from its vantage point."""

    start: int
    end: int
    vantage: np.ndarray | None = None
    children: tuple[_Node, ...] = ()
    nearest: tuple[float, ...] = ()
    furthest: tuple[float, ...] = ()


class VantageTree:
    """A metric tree that finds the largest inner products.

    All vectors are lifted onto one sphere by one further component. On it, the nearest point is the one with the
    largest inner product, and the triangle inequality holds.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, radius: float):
        order = np.argsort(ids, kind="stable")
        self.radius, self.ids, self.vectors = radius, ids[order], vectors[order]
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(radius**2 - squares, 0))])
        self.root = self._build(0, len(ids))

    def _build(self, start: int, end: int) -> _Node:
        if end - start <= LEAF_ROWS:
            return _Node(start, end)
        points = self.lifted[start:end]
        # the point furthest from an arbitrary one is near the edge, from where distances spread most
        vantage = points[np.argmax(np.linalg.norm(points - points[0], axis=1))].copy()
        distances = np.linalg.norm(points - vantage, axis=1)
        order = np.argsort(distances, kind="stable")
        distances = distances[order]
        for held in (self.ids, self.vectors, self.lifted):
            held[start:end] = held[start:end][order]
        half = (end - start) // 2
        return _Node(
            start,
            end,
            vantage,
            (self._build(start, start + half), self._build(start + half, end)),
            (distances[0], distances[half]),
            (distances[half - 1], distances[-1]),
        )

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of each query's k best, best first; a score of minus infinity fills what is missing.

        A part of the tree is skipped when it is further away than ``factor`` times the k-th distance so far.
        """
        found = _Search(self, ids, queries, k, factor)
        home = found.descend(self.root, np.arange(len(ids)))
        found.visit(self.root, np.arange(len(ids)), home)
        return found.ids, found.scores


class _Search:
    def __init__(self, tree: VantageTree, own: np.ndarray, queries: np.ndarray, k: int, factor: float):
        self.tree, self.own, self.queries, self.factor = tree, own, queries, factor
        self.lengths = np.linalg.norm(queries, axis=1)
        self.lifted = np.column_stack([queries * (tree.radius / self.lengths)[:, None], np.zeros(len(queries))])
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def descend(self, node: _Node, active: np.ndarray) -> np.ndarray:
        """Search each query's own leaf first, for a good first bound; returns where those leaves start."""
        home = np.full(len(self.queries), -1)
        if not len(active):
            return home
        if not node.children:
            self.scan(node, active)
            home[active] = node.start
            return home
        inner = np.linalg.norm(self.lifted[active] - node.vantage, axis=1) <= (node.furthest[0] + node.nearest[1]) / 2
        return np.maximum(self.descend(node.children[0], active[inner]), self.descend(node.children[1], active[~inner]))

    def reach(self, active: np.ndarray) -> np.ndarray:
        """How far away a point may be that still enters the k best."""
        radius = self.tree.radius
        cosines = self.scores[active, -1] / (self.lengths[active] * radius)
        return np.where(np.isinf(cosines), np.inf, radius * np.sqrt(np.maximum(2 - 2 * cosines, 0)))

    def visit(self, node: _Node, active: np.ndarray, home: np.ndarray) -> None:
        if not node.children:
            self.scan(node, active[home[active] != node.start])
            return
        distances = np.linalg.norm(self.lifted[active] - node.vantage, axis=1)
        for child, nearest, furthest in zip(node.children, node.nearest, node.furthest, strict=True):
            gap = np.maximum(nearest - distances, distances - furthest)
            near = gap <= self.factor * self.reach(active) + SLACK
            if near.any():
                self.visit(child, active[near], home)

    def scan(self, leaf: _Node, active: np.ndarray) -> None:
        if not len(active):
            return
        # not a matrix product: equal vectors must get equal scores wherever they stand
        scores = np.einsum("qd,nd->qn", self.queries[active], self.tree.vectors[leaf.start : leaf.end])
        ids = self.tree.ids[leaf.start : leaf.end]
        scores[self.own[active][:, None] == ids] = -np.inf
        better = (scores >= self.scores[active, -1:]).any(axis=1)
        active, scores = active[better], scores[better]
        every = np.concatenate([self.scores[active], scores], axis=1)
        names = np.concatenate([self.ids[active], np.broadcast_to(ids, scores.shape)], axis=1)
        best = np.lexsort((names, -every), axis=1)[:, : self.ids.shape[1]]
        self.scores[active] = np.take_along_axis(every, best, axis=1)
        self.ids[active] = np.take_along_axis(names, best, axis=1)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Each query's k rows with the largest inner product: query_id, rank from 1, vec_id and score, in double precision.

    ``is_query`` marks the rows of the table that are queries; a row is never its own neighbour. Ties go to the smaller
    id. Null and zero vectors, vectors with null or non-finite components, rows without an id, and vectors of another
    length than the most common take no part. Fewer than k other rows give fewer results.

    Vectors are dealt into shards, each searched through a tree of its own for one block of queries at a time. With
    ``factor`` 1 the result is exact; a smaller one skips more of each tree and may miss neighbours.
    """
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    )
    sizes = usable.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("asks"), 1)).alias("asked"),
        F.max(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)).alias("square"),
    )
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    size, n, asked, square = common or (0, 0, 0, 0.0)
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-asked // QUERY_ROWS))
    radius = float(np.sqrt(square))
    alike = usable.where(F.size("v") == size)
    dealt = lambda parts, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    points = alike.select("id", "v", dealt(shards, 1).alias("shard"), every(blocks).alias("block"))
    asking = alike.where("asks").select("id", "v", every(shards).alias("shard"), dealt(blocks, 2).alias("block"))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(held: pa.Table, queries: pa.Table) -> pa.Table:
        matrix = lambda table: table["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        if not len(held) or not len(queries):
            return schema.empty_table()
        tree = VantageTree(held["id"].to_numpy(), matrix(held), radius)
        names = queries["id"].to_numpy()
        ids, scores = tree.search(names, matrix(queries), k, factor)
        real = np.isfinite(scores.ravel())
        return pa.table([np.repeat(names, k)[real], ids.ravel()[real], scores.ravel()[real]], schema=schema)

    found = (
        points.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
