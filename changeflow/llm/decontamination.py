"""Finding copies of benchmark items in training documents, also edited ones.

Shared runs of words link passages to benchmark items, however many documents have them;
Smith-Waterman alignment of passage and item then gives the share of the item that the passage repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import words

BLOCK_BYTES = 8 << 20


class ItemIndex:
    """Runs of ``k`` words of benchmark items, found in texts by hash."""

    def __init__(self, texts: pa.Array, k: int) -> None:
        found = words.words_of(texts)
        self.k, sizes = k, found.counts()
        self.items = np.split(found.hashes, np.cumsum(sizes)[:-1])
        runs = words.shingles(found.hashes, k)
        own = found.owner[:len(runs)] == found.owner[len(found.owner) - len(runs):]
        place = np.arange(len(runs)) - (np.cumsum(sizes) - sizes)[found.owner[:len(runs)]]
        order = np.argsort(runs[own], kind="stable")
        self.runs, self.item, self.place = runs[own][order], found.owner[:len(runs)][own][order], place[own][order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.runs & np.uint64((1 << 22) - 1)] = True

    def passages(self, column: pa.Array) -> Iterator[tuple]:
        """Text, item and words of each passage that shares a run with an item."""
        found = words.words_of(column)
        runs = words.shingles(found.hashes, self.k)
        at = np.flatnonzero(self.filter[runs & np.uint64(len(self.filter) - 1)])
        at = at[found.owner[at] == found.owner[at + self.k - 1]]
        low, high = (np.searchsorted(self.runs, runs[at], side) for side in ("left", "right"))
        many = high - low
        entry = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at = np.repeat(at, many)
        text, item, begin = found.owner[at], self.item[entry], at - self.place[entry]
        order = np.lexsort((begin, item, text))
        text, item, begin = text[order], item[order], begin[order]
        ends = np.cumsum(found.counts())
        starts = ends - found.counts()
        apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (
            np.diff(begin) > np.array([len(x) for x in self.items])[item[1:]] // 2)
        cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(text)] if len(text) else [0]
        for a, b in zip(cuts, cuts[1:]):
            size = len(self.items[item[a]])
            first, to = begin[a] - size // 2, begin[b - 1] + size + size // 2
            first, to = max(first, starts[text[a]]), min(to, ends[text[a]])
            yield text[a], item[a], found.hashes[first:to]


def local_alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score (1 a match, -1 a mismatch or gap) as a share of the item's length."""
    steps, best = np.arange(len(passage) + 1), 0
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, 1, -1), row[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + steps) - steps, 0)
        best = max(best, int(row.max()))
    return best / len(item)


def _matches(docs: DataFrame, items: pa.Table, k: int, least: float) -> DataFrame:
    """Alignments of one bounded block of benchmark items with all documents."""
    context = docs.sparkSession.sparkContext
    texts, ids = items.column("text").combine_chunks(), items.column("item_id").to_pylist()
    index = context.broadcast(ItemIndex(texts, k))

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.text_blocks(batches):
            found = []
            for text, item, passage in index.value.passages(block.column("text")):
                own = index.value.items[item]
                # No alignment scores more than the item's words that the passage has at all.
                if np.isin(own, passage).mean() >= least and (score := local_alignment(own, passage)) >= least:
                    found.append((text, ids[item], score))
            text = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [block.column("row").take(text), block.column("doc_id").take(text),
                 pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.float64())],
                ["row", "doc_id", "item_id", "score"])

    return docs.mapInArrow(match, "row bigint, doc_id bigint, item_id bigint, score double")


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row", F.xxhash64(F.col("doc_id").cast("bigint"), F.col("text").cast("string")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, k: int = 5, least: float = 0.6) -> DataFrame:
    """Documents that repeat at least ``least`` of a benchmark item, with the best score for each item.

    Every item is compared with every document, in blocks of a bounded size of benchmark text.
    Items of fewer than ``k`` words, null texts and texts without words match nothing. Rows with
    the same ``doc_id`` and text count once; other columns are ignored. ``row`` identifies the
    document where ``doc_id`` is null or repeated.
    """
    narrow = _numbered(docs).select("row", F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = [_matches(narrow, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow(), k, least)
             for b in range(blocks)]
    return reduce(DataFrame.unionByName, found).groupBy("row", "doc_id", "item_id").agg(F.max("score").alias("score"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, with their columns as they are."""
    rows = benchmark_matches(docs, benchmark).select(F.col("row").alias("matched")).distinct()
    key = F.xxhash64(docs["doc_id"].cast("bigint"), docs["text"].cast("string"))
    return docs.join(rows, key == rows["matched"], "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that repeats an item of the benchmark table."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                             spark.read.parquet(f"{sf_dir}/benchmark.parquet")).drop("row")
