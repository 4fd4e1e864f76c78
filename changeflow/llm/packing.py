"""Packing tokenised documents into training sequences of near-equal fill.

Groups of pieces are divided by Karmarkar-Karp differencing: the two partial partitions with
the largest spread are merged so that the fullest windows of one meet the emptiest of the
other, until one partition is left. If a window is over capacity, one more window is tried.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import bpe, words
from changeflow.session import ensure_context_checkpoint

CHUNKS = words.byte_table(lower=False)
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PLACED = PIECE + ", sequence_id bigint, offset bigint"


class ChunkIds:
    """Token ids of texts, built from the ids of each distinct chunk; ``end`` closes every text."""

    def __init__(self, vocabulary: str, end: int, most: int = 2_000_000) -> None:
        self.encode, self.end, self.most = bpe.ChunkEncoder(vocabulary), end, most
        self._clear()

    def _clear(self) -> None:
        self.slots = words.Slots()
        self.lengths, self.starts, self.ids = np.ones(1, np.int64), np.zeros(1, np.int64), np.array([self.end], "<u4")

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text begins."""
        found = words.words_of(column, CHUNKS)
        distinct, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.slots) > self.most:
            self._clear()
        slots, new = self.slots.take(distinct)
        raw, fresh = found.data.tobytes(), first[new]
        ids, lengths = self.encode([raw[a:b].decode() for a, b in
                                    zip(found.starts[fresh].tolist(), found.ends[fresh].tolist())])
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, ids))
        # Entry 0 is the end id, which follows the last chunk of every text.
        used = np.insert(slots[which] + 1, np.cumsum(found.counts()), 0)
        sizes = self.lengths[used]
        to = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[used] - to + sizes, sizes) + np.arange(sizes.sum())]
        return ids, np.concatenate(([0], to[used == 0]))


@lru_cache(maxsize=1)
def ids_of_chunks(vocabulary: str, end: int) -> ChunkIds:
    """The ids of this Python worker, kept from task to task."""
    return ChunkIds(vocabulary, end)


def cut_points(tokens: int, capacity: int, piece: int) -> list[int]:
    """Where a document of ``tokens`` ids is cut: full sequences first, then pieces of at most ``piece``."""
    full = tokens - tokens % capacity
    return [*range(0, full, capacity), *range(full, tokens, piece), tokens]


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window of each item after Karmarkar-Karp differencing into ``windows`` near-equal sums."""
    n = len(sizes)
    parent = np.full(2 * n, -1)
    made = n
    heap = []
    for i in np.argsort(-sizes, kind="stable"):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], nodes[0] = sizes[i], i
        heap.append((-int(sizes[i]), int(i), sums, nodes))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, tie, others, other_nodes = heapq.heappop(heap)
        sums, other_nodes = sums + others[::-1], other_nodes[::-1]
        both = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        joined = np.arange(made, made + len(both))
        parent[nodes[both]] = parent[other_nodes[both]] = joined
        nodes = np.maximum(nodes, other_nodes)
        nodes[both] = joined
        made += len(both)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), tie, sums, nodes[order]))
    window = np.full(made, -1)
    nodes = heap[0][3]
    window[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for node in range(made - 1, -1, -1):
        if parent[node] >= 0:
            window[node] = window[parent[node]]
    return window[:n]


def into_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window of each item, none over capacity, in as few near-equal windows as differencing finds."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = differencing(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


def token_pieces(docs: DataFrame, tokenizer: str, end: int, capacity: int, piece: int) -> DataFrame:
    """Each document's ids with ``end`` after them, cut into pieces; ``turn`` numbers a task's pieces."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(bpe.read_vocabulary(tokenizer))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids, turn = ids_of_chunks(vocabulary.value, end), TaskContext.get().partitionId()
        for block in words.text_blocks(batches):
            ids, offsets = chunk_ids.of(block.column("text"))
            raw, rows = memoryview(ids.tobytes()), []
            for row, (at, to) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                cuts = cut_points(to - at, capacity, piece)
                rows += [(row, a, b - a, zlib.crc32(raw[4 * (at + a):4 * (at + b)]), to - at)
                         for a, b in zip(cuts, cuts[1:])]
            row, start, length, crc, tokens = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(row)), *map(pa.array, (start, length, crc, tokens)),
                 pa.array(turn + np.arange(len(rows)))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "turn"])
            turn += len(rows)

    narrow = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return narrow.mapInArrow(cut, PIECE + ", turn bigint")


def pack(docs: DataFrame, tokenizer: str, end: int = 2, capacity: int = 4096, piece: int = 1024,
         group_windows: int = 256) -> DataFrame:
    """Place every token id of every document in exactly one sequence of at most ``capacity`` ids.

    A document is cut into full sequences and pieces of at most ``piece`` ids. Pieces are dealt
    in turn to groups of about ``group_windows`` sequences, and each group is packed on its own.
    Returns one row per piece with its sequence and offset there. A null or empty text is one
    end id; rows repeated in ``docs`` are packed once each; other columns are ignored.
    """
    ensure_context_checkpoint(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, end, capacity, piece).checkpoint()
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * group_windows)))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("length", ascending=False, kind="stable", ignore_index=True)
        full = int((group["length"] == capacity).sum())
        rest = group["length"].to_numpy()[full:]
        window = np.arange(len(group))
        if len(rest):
            window[full:] = full + into_windows(rest, capacity)
        group["sequence_id"] = (key[0] << 32) + window
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns=["turn", "part"])

    return (pieces.withColumn("part", F.pmod("turn", F.lit(groups)))
            .groupBy("part").applyInPandas(place, PLACED))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens of the 49k word vocabulary."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), bpe.tokenizer_file("word_bpe_49k.json"))
