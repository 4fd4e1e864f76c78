"""Exact top-k inner products, with candidates ruled out by a table of distances to pivots.

For pivots p, |d(q,p) - d(v,p)| never exceeds d(q,v), so the largest of these differences bounds
the distance from below and the inner product from above. Vectors with the same nearest pivot form
groups, whose ranges of distances bound all their vectors at once. Each query evaluates groups in the
order of their bounds until the next bound is under its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.session import ensure_context_checkpoint

RESULT = "query_id bigint, vec_id bigint, score bigint"
#: Queries that one pass over the vectors answers; only their vectors are broadcast.
QUERY_BLOCK = 16_384
#: Vectors that share a bound.
GROUP = 256


def integer_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component, for vectors that take part.

    Vectors that are null, empty or hold null or non-finite components take no part. Shorter vectors
    are filled up with zeros, so that products cover the components that both have.
    """
    whole = (table.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("x"))
             .where(F.size("x") > 0)
             .where(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))))
    longest = whole.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("x")))
    return whole.select("vec_id", F.transform(filled, lambda v: F.floor(v * scale).cast("double")).alias("vector"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: DataFrame, pivots: int, sample: int) -> np.ndarray:
    """Vectors far from each other, from a sample of about ``sample`` rows."""
    share = sample / max(1, vectors.count())
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").toArrow()
    drawn = np.unique(_matrix(drawn.column("vector")), axis=0)
    if not len(drawn):
        return drawn
    chosen, nearest = [0], _distances(drawn, drawn[:1])[:, 0]
    while len(chosen) < min(pivots, len(drawn)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, _distances(drawn, drawn[chosen[-1:]])[:, 0])
    return drawn[chosen]


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with their distances to all pivots."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _distances(_matrix(batch.column("vector")), pivots)
            offsets = np.arange(0, found.size + 1, len(pivots), dtype=np.int32)
            yield batch.append_column("distances", pa.ListArray.from_arrays(offsets, found.reshape(-1)))

    return vectors.mapInArrow(measure, "vec_id bigint, vector array<double>, distances array<double>")


class Best:
    """The k best (score, vec_id) of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.distances, self.squares = _distances(vectors, pivots), (vectors**2).sum(axis=1)
        self.least = np.full(len(ids), -np.inf)
        self.query, self.found, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def see(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        """Take in more candidates, for each query in bound order until no group's bound reaches its k-th score."""
        if not len(ids):
            return
        order = np.argsort(distances.argmin(axis=1), kind="stable")
        ids, vectors, distances = ids[order], vectors[order], distances[order]
        starts = np.arange(0, len(ids), GROUP)
        low, high = np.minimum.reduceat(distances, starts), np.maximum.reduceat(distances, starts)
        apart = np.zeros((len(self.ids), len(starts)))
        for p, own in enumerate(self.distances.T):
            np.maximum(apart, np.maximum(low[:, p] - own[:, None], own[:, None] - high[:, p]), out=apart)
        # The small slack covers rounding in the distances; scores themselves are exact.
        largest = np.maximum.reduceat((vectors**2).sum(axis=1), starts)
        bounds = (self.squares[:, None] + largest - np.maximum(apart - 1e-6 * (1 + apart), 0)**2) / 2 + 1e-3
        ranked = np.argsort(-bounds, axis=1)
        everyone = np.arange(len(self.ids))
        for group in ranked.T:
            asking = np.flatnonzero(bounds[everyone, group] >= self.least)
            if not len(asking):
                break
            asking = asking[np.argsort(group[asking], kind="stable")]
            for some in np.split(asking, np.flatnonzero(np.diff(group[asking])) + 1):
                rows = slice(starts[group[some[0]]], starts[group[some[0]]] + GROUP)
                scores = self.vectors[some] @ vectors[rows].T
                q, v = np.nonzero((scores >= self.least[some, None]) & (ids[rows] != self.ids[some, None]))
                self.query = np.concatenate((self.query, some[q]))
                self.found = np.concatenate((self.found, ids[rows][v]))
                self.scores = np.concatenate((self.scores, scores[q, v]))
            self._keep_best()

    def _keep_best(self) -> None:
        order = np.lexsort((self.found, -self.scores, self.query))
        query = self.query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, last = order[rank < self.k], order[rank == self.k - 1]
        self.least[self.query[last]] = self.scores[last]
        self.query, self.found, self.scores = self.query[order], self.found[order], self.scores[order]

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.query]), pa.array(self.found), pa.array(self.scores.astype(np.int64))],
                                          ["query_id", "vec_id", "score"])


def _search(table: DataFrame, queries: pa.Table, pivots: np.ndarray, k: int) -> DataFrame:
    """The k best of each partition for one block of queries."""
    asked = table.sparkSession.sparkContext.broadcast(
        (queries.column("vec_id").to_numpy(), _matrix(queries.column("vector")), pivots))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*asked.value, k)
        for batch in batches:
            best.see(batch.column("vec_id").to_numpy(), _matrix(batch.column("vector")), _matrix(batch.column("distances")))
        yield best.rows()

    return table.mapInArrow(search, RESULT)


def top_products(embeddings: DataFrame, is_query: Column, k: int = 20, pivots: int = 24, sample: int = 4096) -> DataFrame:
    """For each query row the ``k`` other rows with the largest integer inner products.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer rows if there are
    fewer candidates, ties to the smaller ``vec_id``. See ``integer_vectors`` for the vectors that
    take part; rows without ``vec_id`` take none. Repeated rows of a query's own id are left out;
    repeats of another vector's id each count. Scores are exact below 2**53.
    """
    ensure_context_checkpoint(embeddings.sparkSession)
    vectors = integer_vectors(embeddings).where("vec_id is not null")
    chosen = choose_pivots(vectors, pivots, sample)
    if not len(chosen):
        return embeddings.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    table = pivot_table(vectors, chosen).checkpoint()
    queries = table.where(is_query).dropDuplicates(["vec_id"]).select("vec_id", "vector")
    blocks = queries.count() // QUERY_BLOCK + 1
    # Each block is answered before the next one's vectors are fetched, so the driver holds one block.
    found = reduce(DataFrame.unionByName, [
        _search(table, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow(), chosen, k).checkpoint()
        for b in range(blocks)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
