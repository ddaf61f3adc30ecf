"""Nearest vectors by vantage-point trees, one per shard of the vectors.

Each shard is split again and again by distance from one of its vectors. A
query skips a part of the tree when the triangle inequality says that nothing
in it can be nearer than what was found so far. ``reach`` scales the distance
that this rule allows for: 1 makes the search exact, less skips more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm import exchange

#: Vectors in one shard, and queries that search a shard together.
SHARD, QUERIES, LEAF = 16_384, 4_096, 128
_FOUND = "query_id long, vec_id long, score double"


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, reach: float = 1.0, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors to each query by Euclidean distance, without the query's own identifier.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the
    distance in double precision), nearest first, ties to the smaller
    identifier; all candidates if there are fewer than ``k``. Rows with a null
    identifier and vectors that are null, empty, all zero or hold a null or
    non-finite component take no part. Only vectors as long as the query are
    compared with it. Repeated rows count once. Other columns are left out.
    """
    both = [_usable(x, vec_id, embedding) for x in (vectors, queries)]
    n_vectors, n_queries = (x.count() for x in both)
    shards, blocks = max(1, -(-n_vectors // SHARD)), max(1, -(-n_queries // QUERIES))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = both[0].withColumn("shard", spread(shards)).withColumn("block", everywhere(blocks))
    asked = both[1].withColumn("block", spread(blocks)).withColumn("shard", everywhere(shards))
    found = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(_search(k, reach), _FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(rows: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    values = F.col(embedding).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return rows.where(F.col(vec_id).isNotNull() & finite).select(F.col(vec_id).cast("long").alias("id"), values.alias("v")).distinct()


def _search(k: int, reach: float):
    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        for size in set(map(len, asked["v"].to_pylist())):
            (ids, points), (query_ids, queries) = (_matrix(t, size) for t in (stored, asked))
            if len(ids):
                best = Best(query_ids, queries, k)
                _visit(Tree(ids, points), best, np.arange(len(queries)), reach)
                rows += best.rows()
        return exchange.to_table(rows, exchange.arrow_schema(_FOUND))

    return search


def _matrix(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    ids, values = table["id"].to_numpy(), table["v"].combine_chunks()
    lengths = values.value_lengths().to_numpy()
    kept = np.flatnonzero(lengths == size)
    flat = values.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    return ids[kept], flat[starts[kept][:, None] + np.arange(size)]


class Tree:
    """A node: some vectors, or a vantage point and two halves with the range of their distances from it."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points, self.halves = ids, points, []
        if len(ids) > LEAF:
            self.vantage = points[0]
            away = _distances(points, self.vantage)
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                self.halves.append((away[half[0]], away[half[-1]], Tree(ids[half], points[half])))
            self.ids = self.points = None


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - point).sum(axis=-1))


class Best:
    """The nearest vectors found so far for each query."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.scores = np.full((len(queries), k), np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, who: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        for some in np.array_split(who, -(-len(who) // 64)):
            away = np.sqrt(np.square(self.queries[some][:, None] - points).sum(axis=-1))
            away[self.query_ids[some][:, None] == ids] = np.inf
            scores = np.concatenate((self.scores[some], away), axis=1)
            names = np.concatenate((self.ids[some], np.broadcast_to(ids, away.shape)), axis=1)
            names[np.isinf(scores)] = np.iinfo(np.int64).max
            order = np.lexsort((names, scores))[:, : self.k]
            self.scores[some], self.ids[some] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)

    def rows(self) -> Iterator[tuple]:
        for i, names, scores in zip(self.query_ids.tolist(), self.ids.tolist(), self.scores.tolist()):
            yield from ((i, name, score) for name, score in zip(names, scores) if score < np.inf)


def _visit(tree: Tree, best: Best, who: np.ndarray, reach: float) -> None:
    """Search a node for the queries ``who``: each goes to its nearer half first."""
    if not len(who):
        return
    if not tree.halves:
        best.add(who, tree.ids, tree.points)
        return
    away = _distances(best.queries[who], tree.vantage)
    inner = away <= (tree.halves[0][1] + tree.halves[1][0]) / 2
    for half, first in ((0, inner), (1, ~inner), (1, inner), (0, ~inner)):
        low, high, child = tree.halves[half]
        limit = best.scores[who, -1] * reach * (1 + 1e-9)
        _visit(child, best, who[first & (away - limit <= high * (1 + 1e-9)) & (away + limit >= low * (1 - 1e-9))], reach)
