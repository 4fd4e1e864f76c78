"""Dividing documents into shards of near-equal bytes by sampled splitters.

Keys drawn in proportion to document size give the boundaries of many small ranges; records go
to ranges, and exact sizes per range then place the shard boundaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.session import ensure_context_checkpoint

#: Ranges per shard, and sampled keys per range.
RANGES, DRAWS = 64, 32


def _draw(rows: DataFrame, rate: float, salt: int) -> np.ndarray:
    """Keys of a sample in which a record's chance grows with its size; the same on every run."""
    chance = F.pmod(F.xxhash64("text_hash", "turn", F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(chance < F.col("size") * F.lit(rate)).select("text_hash", "turn").toArrow()
    keys = np.stack([drawn.column(c).to_numpy() for c in ("text_hash", "turn")], axis=1)
    return keys[np.lexsort((keys[:, 1], keys[:, 0]))]


def range_of(keys: np.ndarray, turns: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Number of splitters at or below each (key, turn)."""
    at = np.searchsorted(splitters[:, 0], keys, "left")
    last = np.searchsorted(splitters[:, 0], keys, "right")
    equal = np.flatnonzero(at < last)  # copies of a text that has splitters of its own
    for key in np.unique(keys[equal]):
        rows = equal[keys[equal] == key]
        own = splitters[at[rows[0]]:last[rows[0]], 1]
        at[rows] += np.searchsorted(own, turns[rows], "right")
    return at


def _with_range(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(splitters)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, turns = (batch.column(c).to_numpy() for c in ("text_hash", "turn"))
            yield batch.append_column("part", pa.array(range_of(keys, turns, shared.value)))

    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(assign, schema + ", part bigint")


def ranged(rows: DataFrame, total: int, ranges: int) -> tuple[DataFrame, list]:
    """Rows with their range, and each range's bytes and rows; overfull ranges are divided again."""
    rate = DRAWS * ranges / max(total, 1)
    drawn = _draw(rows, rate, 0)
    splitters = drawn[np.unique(np.linspace(0, len(drawn), ranges + 1).astype(int)[1:-1])] if len(drawn) else drawn
    salt = 0
    while True:
        parted = _with_range(rows, splitters)
        sizes = parted.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"),
                                           F.max("size").alias("largest")).orderBy("part").collect()
        full = [r.part for r in sizes if r.bytes - r.largest > 2 * total / ranges]
        if not full:
            return parted, sizes
        salt += 1
        more = _draw(parted.where(F.col("part").isin(full)), rate / 8, salt)
        splitters = np.unique(np.concatenate((splitters, more)), axis=0)


def shard_by_size(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every document with its shard and its slot there; the shards' bytes are near equal.

    Documents are ordered by a hash of their text, so copies are neighbours. They share a shard
    unless a boundary falls into a group of copies larger than both a fiftieth of a shard and
    the largest document; such a group is divided. A document's size is its UTF-8 bytes plus 1
    (null text: 1). Null ids, repeated rows and empty texts are placed like all others; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    ensure_context_checkpoint(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
                       F.monotonically_increasing_id().alias("turn")).checkpoint()
    total, count, largest = rows.agg(F.sum("size"), F.count("*"), F.max("size")).first()
    total, largest = total or 0, largest or 0
    ranges = shards * max(RANGES, count // (shards * 1_000_000))
    parted, sizes = ranged(rows, total, ranges)
    ends = np.cumsum([(r.bytes, r.rows) for r in sizes], axis=0).tolist()
    before = docs.sparkSession.createDataFrame(
        [(r.part, b - r.bytes, n - r.rows) for r, (b, n) in zip(sizes, ends)],
        "part bigint, bytes_before bigint, rows_before bigint")
    order = Window.partitionBy("part").orderBy("text_hash", "turn")
    # One row per range, so the broadcast side is small by construction.
    placed = (parted.withColumns({"end": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)),
                                  "place": F.row_number().over(order)})
              .join(F.broadcast(before), "part")
              .select("doc_id", "size", "text_crc32", "text_hash",
                      (F.col("bytes_before") + F.col("end") - F.col("size")).alias("begin"),
                      (F.col("rows_before") + F.col("place") - 1).alias("place")).checkpoint())
    cuts = _boundaries(placed, total, shards, max(total // (50 * shards), largest))
    shard = sum(((F.col("begin") >= cut).cast("int") for cut in cuts), F.lit(0))
    sharded = placed.withColumn("shard", shard)
    firsts = dict(sharded.groupBy("shard").agg(F.min("place")).collect())
    first = F.element_at(F.array(*(F.lit(firsts.get(s, 0)).cast("bigint") for s in range(shards))), F.col("shard") + 1)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          (F.col("place") - first).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def _boundaries(placed: DataFrame, total: int, shards: int, divisible: int) -> list[int]:
    """First byte of each shard but the first: the edge of a group or document next to the even division."""
    end = F.col("begin") + F.col("size")
    number = lambda byte: F.floor(byte * shards / F.lit(max(total, 1)))
    across = placed.where(number(F.col("begin")) < number(end)).select("text_hash", "begin", end.alias("end")).collect()
    groups = {r[0]: (r[1], r[2]) for r in placed.where(F.col("text_hash").isin([r.text_hash for r in across]))
              .groupBy("text_hash").agg(F.min("begin"), F.max(end)).collect()}
    cuts = []
    for k in range(1, shards):
        even = total * k / shards
        row = next((r for r in across if r.begin <= even <= r.end), None)
        edges = (row.begin, row.end) if row else (round(even),) * 2
        if row and groups[row.text_hash][1] - groups[row.text_hash][0] <= divisible:
            edges = groups[row.text_hash]
        cuts.append(min(edges, key=lambda edge: abs(edge - even)))
    return cuts


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_by_size(spark.read.parquet(f"{sf_dir}/documents.parquet"))
