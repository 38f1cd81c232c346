"""Nearest neighbours by inner product, with a vantage-point tree for each shard of the vectors.

Each vector gets one more component that brings all of a shard to the same length. The largest inner
product is then the least distance, to which the triangle inequality applies. A tree splits its shard
again and again into rows near to and far from a vantage point. How far a query lies outside the
range of distances of a branch bounds its distance to the rows there; branches that can't hold a
nearer row than those found so far are passed over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hirelake.llm.vector_blocks import comparable_vectors, compare_in_blocks, leading, matrices


class VantageTree:
    """The leaves of a tree over the rows of ``points``, each with the ranges of distances on its way down."""

    def __init__(self, points: np.ndarray, leaf: int):
        squares = (points ** 2).sum(axis=1)
        self.reach = squares.max(initial=0)
        self.points, self.leaf = points, leaf
        self.rest = np.sqrt(self.reach - squares)
        self.vantage: list[int] = []
        self.leaves: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = []
        self._split(np.arange(len(points)), [])

    def _distances(self, rows: np.ndarray, to: int) -> np.ndarray:
        products = self.points[rows] @ self.points[to] + self.rest[rows] * self.rest[to]
        return np.sqrt(np.maximum(0, 2 * (self.reach - products)))

    def _split(self, rows: np.ndarray, way: list) -> None:
        far = self._distances(rows, rows[0]) if len(rows) > self.leaf else np.zeros(1)
        if not far.any():  # few rows, or all equal
            self.leaves.append((rows, way))
            return
        vantage = int(rows[far.argmax()])  # points at the edge tell branches apart best
        away = self._distances(rows, vantage)
        order, half, place = np.argsort(away, kind="stable"), len(rows) // 2, len(self.vantage)
        self.vantage.append(vantage)
        for part in (order[:half], order[half:]):
            self._split(rows[np.sort(part)], [*way, (place, away[part[0]], away[part[-1]])])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The least distance that each query can have to the rows of each leaf."""
        lengths = (queries ** 2).sum(axis=1)[:, None]
        away = self._nearest(lengths, queries @ self.points[self.vantage].T)
        out = np.zeros((len(queries), len(self.leaves)))
        for leaf, (_, way) in enumerate(self.leaves):
            for place, low, high in way:
                out[:, leaf] = np.maximum(out[:, leaf], np.maximum(low - away[:, place], away[:, place] - high))
        return out

    def _nearest(self, lengths: np.ndarray, products: np.ndarray) -> np.ndarray:
        """The distances of queries with the given squared lengths to rows with these inner products."""
        return np.sqrt(np.maximum(0, self.reach + lengths - 2 * products))

    def factor(self, queries: np.ndarray, own: np.ndarray, k: int, recall: float) -> float:
        """The largest factor on bounds at which a search for these queries finds that share of their ``k`` nearest."""
        scores = queries @ self.points.T
        scores[np.flatnonzero(own >= 0), own[own >= 0]] = -np.inf
        k = min(k, len(self.points) - 1)
        if k < 1:
            return 1.0
        near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        leaf = np.zeros(len(self.points), int)
        for i, (rows, _) in enumerate(self.leaves):
            leaf[rows] = i
        last = self._nearest((queries ** 2).sum(axis=1), np.take_along_axis(scores, near, axis=1).min(axis=1))
        bounds = np.take_along_axis(self.bounds(queries), leaf[near], axis=1)
        room = np.sort((last[:, None] / np.maximum(bounds, 1e-300)).ravel())
        return max(1.0, room[int(len(room) * (1 - recall))])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, inner product) of all rows at least as near as the ``k`` nearest found, and perhaps more.

        ``own`` is the place of each query among the rows, or -1; a query isn't its own neighbour.
        """
        bounds, lengths = self.bounds(queries), (queries ** 2).sum(axis=1)
        slack = 1e-12 * (1 + np.sqrt(lengths * self.reach))  # covers how matrix products round
        best = np.full((len(queries), k), -np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def visit(leaf: int, who: np.ndarray) -> None:
            rows = self.leaves[leaf][0]
            scores = queries[who] @ self.points[rows].T
            scores[own[who][:, None] == rows] = -np.inf
            both = np.concatenate([best[who], scores], axis=1)
            best[who] = np.partition(both, len(rows), axis=1)[:, len(rows):]
            q, r = np.nonzero((scores >= best[who].min(axis=1)[:, None] - slack[who][:, None]) & (scores > -np.inf))
            found.append((who[q], rows[r], scores[q, r]))

        first = bounds.argmin(axis=1)
        for leaf in range(len(self.leaves)):
            visit(leaf, np.flatnonzero(first == leaf))
        for leaf in np.argsort(bounds.mean(axis=0)):
            nearest = self._nearest(lengths, best.min(axis=1) - slack)
            visit(leaf, np.flatnonzero((first != leaf) & (bounds[:, leaf] * relax <= nearest + 1e-9 * np.sqrt(self.reach))))
        q, r, scores = (np.concatenate(x) for x in zip(*found))
        last = scores >= best.min(axis=1)[q] - slack[q]
        q, r = q[last], r[last]
        exact = [np.einsum("ij,ij->i", queries[q[i:i + 65536]], self.points[r[i:i + 65536]]) for i in range(0, len(q), 65536)]
        return q, r, np.concatenate([np.zeros(0), *exact])


def nearest_vectors(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                    relax: float | None = None, recall: float = 0.95, sample: int = 64, leaf: int = 256, query_block: int = 2048, shard: int = 4096) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the largest inner product with each query.

    ``queries`` is a condition on ``id`` that selects the query rows; all rows but the query itself are
    candidates. Bounds on distances are multiplied by ``relax`` before a branch is passed over: 1 gives
    exact results, more is faster and can miss some. By default each block of queries sets its own
    factor: the largest that finds the share ``recall`` of the true neighbours of ``sample`` of its
    queries, which are compared with all rows of the shard. Scores are
    sums of products in double precision; equal ones go by the smaller id. Rows with a null id, vector
    or component, with a component that isn't finite, or all zeros take no part; rows that repeat an id
    count once; shorter vectors are compared as if they ended in zeros.
    """
    rows = comparable_vectors(vectors, id_col, vector_col).drop("label").where(F.exists("vector", lambda x: x != 0))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, wanted = np.asarray(right["id"]), np.asarray(left["id"])
        q = r = np.zeros(0, np.int64)
        scores = np.zeros(0)
        if len(ids) and len(wanted):
            places = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
            asked, points = matrices(left, right)
            own, tree = np.where(ids[places] == wanted, places, -1), VantageTree(points, leaf)
            factor = relax or tree.factor(asked[:sample], own[:sample], k, recall)
            q, r, scores = tree.search(asked, own, k, factor)
            order = np.lexsort((r, -scores, q))
            q, r, scores = q[order], r[order], scores[order]
            keep = np.arange(len(q)) - np.searchsorted(q, q) < k
            q, r, scores = q[keep], r[keep], scores[keep]
        return pa.table([left["id"].take(pa.array(q)), right["id"].take(pa.array(r)), pa.array(scores)], ["query_id", id_col, "score"])

    kind = rows.schema["id"].dataType.simpleString()
    near = compare_in_blocks(rows.where(queries), rows, search, f"query_id {kind}, {id_col} {kind}, score double", query_block, shard)
    return leading(near, ["query_id"], [F.desc("score"), F.col(id_col)], k).select("query_id", "rank", id_col, "score")
