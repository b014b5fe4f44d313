"""Approximate nearest neighbours by counting collisions of single projections.

Vectors are projected on random lines and sorted by each projection.  A query
opens a window around its own place in every sorted array and counts how many
windows hold each vector.  Windows widen step by step (virtual rehashing: no
table is built anew) until enough vectors exceed the collision threshold; those
are compared exactly.

Vectors and queries are dealt in blocks, and every block of queries meets every
block of vectors in a task of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
COLLISIONS = 51                   # windows that must hold a vector before it is compared
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 5_000
FIRST_WIDTH, WIDENING = 1.2, 1.15  # in units of the root-mean-square projection of a unit vector
CHECKED_SHARE, LEAST_CHECKED = 0.07, 100


def random_lines(dimensions: int) -> np.ndarray:
    """Directions of ``PROJECTIONS`` random lines, at right angles to each other as far as they can be."""
    rng = np.random.default_rng(7)
    turns = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
             for _ in range(-(-PROJECTIONS // dimensions))]
    return np.hstack(turns)[:, :PROJECTIONS]


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    column = table["vector"].combine_chunks()
    return table["id"].to_numpy(), column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class SortedProjections:
    """The index of one block: unit vectors sorted along each random line."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        # Of equal vectors only the first few ids can ever be among the nearest.
        whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))[:, 0]
        _, which = np.unique(whole, return_inverse=True)
        by_vector = np.argsort(which, kind="stable")
        first = np.append(True, which[by_vector][1:] != which[by_vector][:-1])
        rank = np.arange(len(ids)) - np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))
        kept = np.sort(by_vector[rank < copies])
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.lines = random_lines(vectors.shape[1])
        places = (self.vectors / self.norms[:, None]) @ self.lines
        self.order = np.argsort(places, axis=0).T.astype(np.int32).copy()
        self.places = np.sort(places, axis=0).T.copy()

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Vectors that enough windows hold, once there are enough of them."""
        n, at = len(self.ids), (query / np.sqrt((query * query).sum())) @ self.lines
        wanted = min(n, max(LEAST_CHECKED, int(n * CHECKED_SHARE)))
        low = high = np.array([np.searchsorted(p, x) for p, x in zip(self.places, at)])
        counts, width = np.zeros(n, np.int64), FIRST_WIDTH / np.sqrt(len(query))
        while True:
            new_low = np.array([np.searchsorted(p, x - width) for p, x in zip(self.places, at)])
            new_high = np.array([np.searchsorted(p, x + width, side="right") for p, x in zip(self.places, at)])
            fresh = [o[a:b] for o, a, b in zip(self.order, new_low, low)] + [
                o[a:b] for o, a, b in zip(self.order, high, new_high)]
            counts += np.bincount(np.concatenate(fresh), minlength=n)
            found = np.flatnonzero(counts >= COLLISIONS)
            if len(found) >= wanted:
                return found
            low, high, width = new_low, new_high, width * WIDENING

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest candidates, equally near ones by id; never the query itself."""
        found = self.candidates(query)
        found = found[self.ids[found] != query_id]
        cosines = (self.vectors[found] * query).sum(axis=1) / (self.norms[found] * np.sqrt((query * query).sum()))
        best = np.lexsort((self.ids[found], -cosines))[:k]
        return self.ids[found][best], cosines[best]


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    rows: list[tuple] = []
    if vectors.num_rows and queries.num_rows:
        index = SortedProjections(*_vectors(vectors), copies=k + 1)
        for query_id, query in zip(*_vectors(queries)):
            rows += [(query_id, i, s) for i, s in zip(*index.nearest(query_id, query, k))]
    return pa.table({"query_id": pa.array([r[0] for r in rows], pa.int64()),
                     "id": pa.array([r[1] for r in rows], pa.int64()),
                     "score": pa.array([r[2] for r in rows], pa.float64())})


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(id, vector) rows in double precision whose vector has a direction.

    Rows with a null id, or a vector that is null, empty, all zeros or holds a
    null or non-finite component, are left out.
    """
    vector = F.col("vector").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("id").cast("long").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False))
                    & F.exists("vector", lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for every query: (query_id, rank, id, score).

    Both inputs are (id, vector); a query never finds its own id.  ``score`` is the
    exact cosine; rank 1 is the nearest, equally near ones rank by id.  Only vectors
    of the query's own length are compared.  Unusable vectors take no part.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.select("*", F.size("vector").alias("length"),
                           F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                           every(query_blocks).alias("query_block"))
    asked = queries.select("*", F.size("vector").alias("length"), every(blocks).alias("block"),
                           F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("query_block"))
    cell = ["length", "block", "query_block"]
    found = dealt.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(
        lambda left, right: _search(left, right, k), "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
