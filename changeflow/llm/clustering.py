"""Exact k-means over integer vectors, with whole blocks assigned by their bounding boxes.

Vectors are laid out along a Hilbert curve through the directions in which they vary most, so
that neighbours in the table are neighbours in space. Each block of them has a zone map: the least
and greatest coordinate in every direction, and the sum of its vectors. The box bounds how much
farther one centroid can be than another, which leaves each block few candidates. A block with one
candidate adds its stored sum; only the others compare their vectors, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import run_folder

#: Components must be below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
BLOCK = 512
#: Directions and bits of each that the curve follows; 64 bits together.
CURVE_AXES, CURVE_BITS = 8, 8
BLOCKS = "ids array<bigint>, vectors binary, low binary, high binary, total binary"
RESULT = ("vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
          "centroid_sha256 string")


def integer_vectors(table: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component of the vectors that take part."""
    whole = (table.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("x"))
             .where(F.size("x") == length)
             .where(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))))
    scaled = F.transform("x", lambda v: F.when(F.abs(v) * scale < LARGEST - 1, F.floor(v * scale).cast("int"))
                         .otherwise(F.raise_error(F.lit("a component is too large for exact distances")).cast("int")))
    return whole.select("vec_id", scaled.alias("vector"))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def principal_axes(vectors: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean of the vectors, the directions in which they vary (most first), and the deviation along each."""
    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            rows = np.hstack((np.ones((batch.num_rows, 1)), _matrix(batch.column("vector"), length)))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.reshape(-1)})

    summed = (vectors.select("vector").mapInArrow(moments, "place bigint, value double")
              .groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place"))
    total = summed.column("value").to_numpy().reshape(length + 1, length + 1) if len(summed) else np.zeros((length + 1,) * 2)
    count = max(total[0, 0], 1)
    mean = total[0, 1:] / count
    spread, axes = np.linalg.eigh(total[1:, 1:] / count - np.outer(mean, mean))
    return mean, axes[:, ::-1], np.sqrt(np.maximum(spread[::-1], 0))


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell of a grid (rows of coordinates below 2**bits) along a Hilbert curve, by Skilling's method."""
    x = grid.T.astype(np.uint64)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for axis in range(len(x)):
            high = (x[axis] >> np.uint64(bit)) & one == one
            swapped = np.where(high, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << one) | ((row >> np.uint64(bit)) & one)
    return key


def zone_mapped(vectors: DataFrame, length: int, axes: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> DataFrame:
    """The vectors in blocks along the curve, written to the shared folder. Boxes are in the directions of ``axes``."""
    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = (_matrix(batch.column("vector"), length) - mean) @ axes[:, :CURVE_AXES]
            cells = np.clip((at / np.maximum(spread[:CURVE_AXES], 1e-9) + 4) / 8, 0, 1 - 1e-9) * (1 << CURVE_BITS)
            keys = hilbert_keys(cells.astype(np.uint64), CURVE_BITS) ^ np.uint64(1 << 63)  # signed, in the same order
            yield batch.append_column("curve", pa.array(keys.view(np.int64)))

    def blocked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                rows = _matrix(block.column("vector"), length)
                turned = rows @ axes
                yield pa.RecordBatch.from_pydict(
                    {"ids": pa.array([block.column("vec_id")], pa.list_(pa.int64())), "vectors": [rows.tobytes()],
                     "low": [turned.min(0).tobytes()], "high": [turned.max(0).tobytes()],
                     "total": [rows.sum(0, dtype=np.int64).tobytes()]})

    # Equal vectors may be a third of all, so ranges of the curve are divided by id as well.
    ordered = (vectors.mapInArrow(placed, "vec_id bigint, vector array<int>, curve bigint")
               .repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id"))
    folder = run_folder(vectors.sparkSession, "vector_blocks")
    ordered.select("vec_id", "vector").mapInArrow(blocked, BLOCKS).write.parquet(folder)
    return vectors.sparkSession.read.schema(BLOCKS).parquet(folder)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a point of the box; all in the box's directions.

    The centroid nearest to the middle of the box is compared with each other one. The difference
    of two squared distances is linear in the point, so a corner of the box has its least value.
    """
    middle, half = (low + high) / 2, (high - low) / 2
    squares = (centroids**2).sum(axis=1)
    best = int(np.argmin(squares - 2 * centroids @ middle))
    apart = centroids - centroids[best]
    reach = 2 * np.abs(apart) @ half
    least = squares - squares[best] - 2 * apart @ middle - reach
    # The slack covers rounding; ties stay candidates.
    return np.flatnonzero(least <= 1e-9 * (squares + squares[best] + reach + np.abs(middle).sum()) + 1e-3)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (of equals the smallest), and the squared distance, exactly."""
    best, found = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        apart = rows - centroid
        distance = np.einsum("ij,ij->i", apart, apart)
        best[distance < found] = number
        np.minimum(found, distance, out=found)
    return best, found


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray, moving: bool):
    """For each block its ids, candidates and stored sum, and the nearest candidates and distances of its vectors.

    While centroids are ``moving``, blocks with one candidate need no distances and give none.
    """
    turned = centroids @ axes
    for batch in batches:
        for ids, vectors, low, high, total in zip(*batch.columns):
            able = candidates(np.frombuffer(low.as_buffer()), np.frombuffer(high.as_buffer()), turned)
            if moving and len(able) == 1:
                yield ids, able, np.frombuffer(total.as_buffer(), np.int64), None, None
            else:
                rows = np.frombuffer(vectors.as_buffer(), np.int32).reshape(len(ids), -1).astype(np.int64)
                best, distance = nearest(rows, centroids[able])
                yield ids, able, rows, able[best], distance


def moved(blocks: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays."""
    k, length = centroids.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((k, length + 1), np.int64)
        for ids, able, rows, best, _ in _assigned(batches, centroids, axes, moving=True):
            if best is None:
                out[able[0]] += np.append(rows, len(ids))
            else:
                for c in able:
                    own = rows[best == c]
                    out[c] += np.append(own.sum(axis=0), len(own))
        yield pa.RecordBatch.from_pydict({"place": np.arange(out.size), "value": out.reshape(-1)})

    added = dict(blocks.mapInArrow(sums, "place bigint, value bigint").groupBy("place")
                 .agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect())
    new = centroids.copy()
    for c in range(k):
        *total, count = (int(added.get(c * (length + 1) + i, 0)) for i in range(length + 1))
        if count:
            new[c] = [t // count for t in total]
    return new


def clusters(embeddings: DataFrame, k: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024,
             salt: str = "3") -> DataFrame:
    """Each vector with its cluster after ``rounds`` rounds of k-means over floor(scale * x).

    Vectors of another length than ``length``, and those that are null or hold null or non-finite
    components, take no part. The first centroids are the vectors whose ``<salt>:<vec_id>`` has the
    smallest SHA-256. Ties of distance go to the smaller cluster; sums, means and distances are
    exact. Repeated rows each count, a null ``vec_id`` is clustered but begins no centroid before the
    others do, and fewer vectors than ``k`` make fewer clusters. Components of ``LARGEST`` or more
    after scaling fail the job. Columns: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all), centroid_sha256.
    """
    spark = embeddings.sparkSession
    vectors = integer_vectors(embeddings, length, scale)
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.withColumn("order", order).orderBy(F.asc_nulls_last("order"), "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.vector for r in first], np.int64)
    mean, axes, spread = principal_axes(vectors, length)
    blocks = zone_mapped(vectors, length, axes, mean, spread)
    for _ in range(rounds):
        before, centroids = centroids, moved(blocks, centroids, axes)
        if np.array_equal(before, centroids):  # further rounds would change nothing
            break

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, _, best, distance in _assigned(batches, centroids, axes, moving=False):
            yield pa.RecordBatch.from_arrays([ids.values, pa.array(best.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    found = blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")
    # One row per cluster reaches the driver.
    inertia = {c: int(d) for c, d in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.element_at(F.array(*(F.lit(v).cast(kind) for v in values)), F.col("cluster") + 1)
    return found.select("vec_id", "cluster", "distance",
                        of_cluster([inertia.get(c, 0) for c in range(len(names))], "bigint").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
                        of_cluster(names, "string").alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return clusters(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
