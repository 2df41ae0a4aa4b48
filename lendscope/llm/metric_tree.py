"""Exact top-k search by inner product with M-trees.

Vectors with a high inner product lie close together once each stored vector gets one more component that
brings all of them to the same length, so a metric tree can serve the search. A tree's inner nodes hold pages of routing
vectors with the radius that covers what is below them and the distance to the node's own routing vector; its leaves hold pages
of vectors with that distance. A search opens the most promising node first. By the triangle inequality, the stored distances
rule out entries before their own distance is computed, and the search ends when no open node can
hold a better score. Bounds allow for rounding, and scores are computed exactly.

Each tree covers a bounded number of rows. Blocks of queries meet every tree, and the best of all trees are merged.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAGE, FAN_OUT = 2048, 16
TREE_ROWS, QUERY_ROWS = 20_000, 500


class MetricTree:
    """Rows of ids and whole-number vectors, in nested pages."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        squares = (vectors ** 2).sum(axis=1)
        self.square = float(squares.max())
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)])
        self.order: list[np.ndarray] = []
        self.filled = 0
        self.root = self._node(np.arange(len(ids)), self.points[0])
        order = np.concatenate(self.order)
        self.ids, self.points, self.order = ids[order], self.points[order], []

    def _distances(self, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - to) ** 2).sum(axis=1))

    def _node(self, rows: np.ndarray, pivot: np.ndarray) -> tuple:
        """A leaf (its first row, the distances to ``pivot``) or a page of routing vectors, radii, distances and children."""
        away = self._distances(rows, pivot)
        rows = rows[np.argsort(away, kind="stable")]
        if len(rows) <= PAGE:
            start, self.filled = self.filled, self.filled + len(rows)
            self.order.append(rows)
            return start, np.sort(away)
        routes = self.points[rows[np.linspace(0, len(rows) - 1, FAN_OUT).astype(int)]]
        nearest = np.argmin((routes ** 2).sum(axis=1) - 2 * self.points[rows] @ routes.T, axis=1)
        parts = [rows[nearest == i] for i in range(FAN_OUT)]
        if max(map(len, parts)) > 0.9 * len(rows):  # mostly equal vectors: cut them by distance
            parts = np.array_split(rows, FAN_OUT)
        held = [(p, r) for p, r in zip(parts, routes) if len(p)]
        page = np.stack([r for _, r in held])
        radii = np.array([self._distances(p, r).max() for p, r in held])
        return page, radii, np.sqrt(((page - pivot) ** 2).sum(axis=1)), [self._node(p, r) for p, r in held]

    def search(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The best k pairs of score and id, without rows that have the query's id; of equal scores the smaller ids."""
        long, point = float((query ** 2).sum()) + self.square, np.append(query, 0.0)
        slack = 1e-9 * long + 1e-6
        most = lambda distance: (long - np.maximum(distance, 0) ** 2) / 2 + slack * (1 + np.maximum(distance, 0))
        best_scores, best_ids, least = np.zeros(0), np.zeros(0, np.int64), -np.inf
        number = count()
        waiting = [(-np.inf, next(number), self.root, None)]
        while waiting:
            bound, _, node, away = heapq.heappop(waiting)
            if -bound < least:
                break
            if len(node) == 2:
                start, distances = node
                low, high = start, start + len(distances)
                if away is not None and least > -np.inf:  # distances are in order: what may be good enough lies together
                    able = np.flatnonzero(most(np.abs(distances - away) - slack) >= least)
                    if not len(able):
                        continue
                    low, high = start + able[0], start + able[-1] + 1
                scores, ids = self.points[low:high, :-1] @ query, self.ids[low:high]
                fine = np.flatnonzero(scores >= least)
                fine = fine[ids[fine] != own_id]
                scores, ids = np.append(best_scores, scores[fine]), np.append(best_ids, ids[fine])
                top = np.lexsort((ids, -scores))[:k]
                best_scores, best_ids = scores[top], ids[top]
                least = best_scores[-1] if len(top) == k else -np.inf
                continue
            page, radii, to_parent, children = node
            able = np.arange(len(radii)) if away is None else np.flatnonzero(most(np.abs(to_parent - away) - radii - slack) >= least)
            distances = np.sqrt(((page[able] - point) ** 2).sum(axis=1))
            for i, distance, bound in zip(able.tolist(), distances.tolist(), most(distances - radii[able] - slack).tolist()):
                if bound >= least:
                    heapq.heappush(waiting, (-bound, next(number), children[i], distance))
        return list(zip(best_scores.astype(np.int64).tolist(), best_ids.tolist()))


def _packed(rows: DataFrame, size: int, pack: Callable[[np.ndarray, np.ndarray], object]) -> DataFrame:
    """One binary row for each ``size`` rows of id and vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        vectors: list[list[float]] = []

        def packed(count: int) -> pa.RecordBatch:
            width = max(map(len, vectors[:count]))
            table = np.array([v + [0.0] * (width - len(v)) for v in vectors[:count]])
            data = pickle.dumps(pack(np.array(ids[:count], np.int64), table))
            del ids[:count], vectors[:count]
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

        for batch in batches:
            ids += batch.column(0).to_pylist()
            vectors += batch.column(1).to_pylist()
            while len(ids) >= size:
                yield packed(size)
        if ids:
            yield packed(len(ids))

    return rows.mapInArrow(run, "data binary")


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                       scale: int = 64) -> DataFrame:
    """For each query the ``k`` rows with the highest inner product: query_id, rank (from 1), vec_id and score.

    Components count as floor(``scale`` * x). Rows without a key and vectors that are null, empty or hold null or non-finite components take no
    part. A query isn't compared with rows of its own key; equal scores go to the smaller key. Repeated rows of other
    keys each take a rank; repeated queries count once. A shorter vector counts as if zeros followed. Scores are exact below 2**53.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).where(~odd)
            .select(F.col(key).cast("long").alias("id"), whole.alias("vector"), is_query.alias("is_query")))
    total = rows.count()
    trees = _packed(rows.select("id", "vector").repartitionByRange(max(1, -(-total // TREE_ROWS)), "id"), TREE_ROWS, MetricTree)
    asked = rows.where("is_query").select("id", "vector").dropDuplicates(["id"])
    asked = asked.repartition(max(1, -(-asked.count() // QUERY_ROWS)))
    queries = _packed(asked, QUERY_ROWS, lambda ids, table: (ids, table))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, stored_tree in zip(batch.column(0), batch.column(1)):
                (ids, table), tree = pickle.loads(block.as_py()), pickle.loads(stored_tree.as_py())
                width = tree.points.shape[1] - 1
                if table.shape[1] < width:
                    table = np.pad(table, ((0, 0), (0, width - table.shape[1])))
                found = [(i, v, s) for i, q in zip(ids.tolist(), table[:, :width]) for s, v in tree.search(i, q, k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

    found = (queries.withColumnRenamed("data", "queries").crossJoin(trees.withColumnRenamed("data", "tree"))
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    return top_inner_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
