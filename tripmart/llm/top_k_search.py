"""Exact nearest vectors by inner product with a threshold algorithm over sorted lists.

The vectors to search lie in tiles of bounded size, and so do the queries; each
pair of tiles is one group of a Spark job. A tile keeps a list for every dimension,
sorted by that component. A query walks down the lists, each from the end that
helps its score, and scores every vector it meets. What it has not met yet can
score at most the sum over the lists of the values reached: once that is less than
the k-th best score, the tile is done. The best of all tiles are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.corpus import let_workers_import, saved
from tripmart.llm.vectors import matrix

#: Vectors and queries that one group holds; bounds its memory and keeps a search long against its shuffle.
TILE_VECTORS, TILE_QUERIES = 8192, 4096
#: Most tasks of the search; beyond that a task has several groups, one after another.
MOST_TASKS = 20_000


class SortedLists:
    """One tile of vectors with a sorted list of rows for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, kind: type = np.float64) -> None:
        self.ids, self.vectors = ids, vectors.astype(kind)
        self.rising = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.falling = np.ascontiguousarray(self.rising[:, ::-1])
        self.low = np.ascontiguousarray(np.take_along_axis(self.vectors.T, self.rising, axis=1))

    def depths(self) -> list[int]:
        """How far each round goes down the lists; every round goes twice as far as the one before."""
        n, depth = len(self.ids), max(16, len(self.ids) // 16)
        out = []
        while depth < n:
            out.append(depth)
            depth *= 2
        return [*out, n]

    def bounds(self, queries: np.ndarray, depths: list[int]) -> np.ndarray:
        """The most that a vector not met down to each depth can score, a row for each query."""
        ends = np.array(depths) - 1
        return np.maximum(queries, 0) @ self.low[:, len(self.ids) - 1 - ends] + np.minimum(queries, 0) @ self.low[:, ends]

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) of each query's ``k`` best vectors under other ids; equal scores go to smaller ids."""
        queries = queries.astype(self.vectors.dtype)
        depths = self.depths()
        for own, query, bounds in zip(query_ids, queries, self.bounds(queries, depths), strict=True):
            met = self.ids == own
            scores = np.where(met, -np.inf, np.nan)
            up, down, done = query > 0, query < 0, 0
            left, kth = len(met) - np.count_nonzero(met), -np.inf
            for depth, bound in zip(depths, bounds, strict=True):
                before = met.copy()
                met[self.falling[up, done:depth]] = True
                met[self.rising[down, done:depth]] = True
                if depth == len(met):
                    met[:] = True  # dimensions in which the query is zero have no list to walk
                new = np.flatnonzero(met & ~before)
                scores[new] = self.vectors[new] @ query
                left, done = left - len(new), depth
                known = scores[met]
                if len(known) >= k:
                    kth = np.partition(known, len(known) - k)[len(known) - k]
                if not left or bound < kth:
                    break
            found = np.flatnonzero(met & (scores >= kth) & (scores > -np.inf))
            found = found[np.lexsort((self.ids[found], -scores[found]))][:k]
            yield found, scores[found]


def exact_kind(vectors: np.ndarray, queries: np.ndarray) -> type:
    """The fastest number type in which every inner product of these whole numbers is exact."""
    most = vectors.shape[1] * float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
    if most >= 2**53:
        raise OverflowError("inner products reach 2**53; use a coarser grid")
    return np.float32 if most < 2**24 else np.float64


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables hold vec_id and x, an array of whole numbers without gaps. All
    queries meet all vectors but those under their own id. Equal scores are
    ranked by smaller vec_id; a query has fewer rows if there are fewer vectors.

    Rows that repeat an id are each a result; as a query, only the greatest vector
    of an id counts. Rows without an id take no part. Shorter vectors are continued
    with zeros. Other columns are ignored. Scores must stay below 2**53, else the
    search fails.
    """
    let_workers_import(vectors.sparkSession)
    rows = saved(vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x")), "vectors")
    asked = queries.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("query_id")).agg(F.max(F.col("x").cast("array<long>")).alias("q"))
    asked = saved(asked, "queries")
    n_tiles, n_parts = -(-rows.count() // TILE_VECTORS) or 1, -(-asked.count() // TILE_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # The rows of a saved table keep their places, so each tile gets every n-th row whatever ids they have.
    tiled = rows.select("vec_id", "x", (F.monotonically_increasing_id() % n_tiles).cast("int").alias("tile"), every(n_parts).alias("part"))
    parted = asked.select("query_id", "q", F.pmod(F.xxhash64("query_id"), F.lit(n_parts)).cast("int").alias("part"), every(n_tiles).alias("tile"))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        one = lambda table, name: table.column(name).combine_chunks()
        found: list[tuple[np.ndarray, ...]] = []
        if len(asked) and len(rows):
            x, q = matrix(one(rows, "x")), matrix(one(asked, "q"))
            width = max(x.shape[1], q.shape[1])
            x, q = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, q))
            ids, query_ids = one(rows, "vec_id").to_numpy(), one(asked, "query_id").to_numpy()
            lists = SortedLists(ids, x, exact_kind(x, q))
            found = [(np.full(len(at), own), ids[at], scores) for own, (at, scores) in zip(query_ids, lists.best(query_ids, q, k), strict=True)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    tasks = min(n_tiles * n_parts, MOST_TASKS)  # said outright, for a group is little data but much work
    grouped = [df.repartition(tasks, "tile", "part").groupBy("tile", "part") for df in (parted, tiled)]
    best = grouped[0].cogroup(grouped[1]).applyInArrow(search, "query_id long, vec_id long, score long")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
