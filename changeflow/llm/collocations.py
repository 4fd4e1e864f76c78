"""Phrases whose words occur together more often than their parts suggest.

The texts of each language are cut into shards, and each shard gets a bidirectional FM-index
over word numbers: its Burrows-Wheeler transform read forwards and backwards. A phrase is an
interval of rows in both. Extending the intervals by one word to the left or to the right gives
all longer phrases with their counts, and the counts of all shards are summed.

Phrases are counted one length at a time. A phrase can be frequent only if both phrases that
lack its first or last word are, so shards leave out most others. They know the frequent ones
from a bitmap of fixed size: a wrong hit costs a row, never a count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm import words
from changeflow.session import ensure_context_checkpoint

UNKNOWN = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORDS = words.byte_table(b"\t " + PIECE_ENDS)
SHARD_BYTES = 4 << 20
BITMAP_BITS = 1 << 26


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Stable sorting order of numbers below 2**32, by radix."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    high = (keys >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def transform(text: np.ndarray, depth: int) -> np.ndarray:
    """The word before each row, rows being the places of ``text`` sorted by their next ``depth`` words."""
    order = np.arange(len(text))
    for step in reversed(range(depth)):
        order = order[stable_order(np.roll(text, -step)[order])]
    return text[order - 1]


@dataclass
class Phrases:
    """Phrases of one length: their words, and the rows that begin (``first[0]``) or end (``first[1]``) with them."""

    words: np.ndarray
    first: tuple[np.ndarray, np.ndarray]
    size: np.ndarray

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.words[keep], (self.first[0][keep], self.first[1][keep]), self.size[keep])


class WordIndex:
    """Index of the word numbers of one shard; 0 stands between pieces, and no phrase spans it.

    Side 0 has the word before each row of the text, side 1 that after it, which is the word before each
    row of the text read backwards. A side is built when phrases are first extended to it.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.text, self.depth, self.sides = text, depth, {}

    def side(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The transform of a side, and the row that each of its rows leads to."""
        if number not in self.sides:
            words_before = transform(self.text[::-1] if number else self.text, self.depth)
            step = np.empty(len(words_before), np.int32)
            step[stable_order(words_before)] = np.arange(len(words_before), dtype=np.int32)
            self.sides[number] = words_before, step
        return self.sides[number]

    def single(self) -> Phrases:
        """All words."""
        size = np.bincount(self.text)
        first = (np.cumsum(size) - size)[1:]
        return Phrases(np.arange(1, len(size))[:, None], (first, first), size[1:])

    def extended(self, phrases: Phrases, left: bool) -> Phrases:
        """All phrases with one more word to the left, or to the right."""
        side = 0 if left else 1
        before, step = self.side(side)
        begins = np.cumsum(phrases.size) - phrases.size
        owner = np.repeat(np.arange(len(begins)), phrases.size)
        rows = np.arange(len(owner)) + (phrases.first[side] - begins)[owner]
        added = before[rows]
        order = stable_order(added)
        order = order[stable_order(owner[order])]
        rows, added, owner = rows[order], added[order], owner[order]
        new = np.flatnonzero(np.concatenate(([True], (added[1:] != added[:-1]) | (owner[1:] != owner[:-1])))[:len(added)])
        parent, word = owner[new], added[new]
        # In the other direction the rows of a phrase are sorted by the word that is added here.
        first = step[rows[new]], phrases.first[1 - side][parent] + new - begins[parent]
        columns = (word[:, None], phrases.words[parent]) if left else (phrases.words[parent], word[:, None])
        return Phrases(np.hstack(columns), first if left else first[::-1],
                       np.diff(new, append=len(added))).where(word > 0)


def numbered_pieces(texts: Iterable[pa.Array]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts, their hashes, and the texts as their numbers from 1 with 0 between pieces."""
    ends = np.zeros(256, bool)
    ends[list(PIECE_ENDS)] = True
    names, hashes, parts = [], [np.empty(0, np.uint64)], []
    for column in texts:
        found = words.words_of(column, WORDS)
        distinct, first, number = np.unique(found.hashes, return_index=True, return_inverse=True)
        seen = np.concatenate(([0], np.cumsum(ends[found.data], dtype=np.int32)))
        cut = (seen[found.starts[1:]] > seen[found.ends[:-1]]) | (found.owner[1:] != found.owner[:-1])
        text = np.zeros(len(number) + cut.sum() + 2, np.uint32)
        text[np.arange(1, len(number) + 1) + np.concatenate(([0], np.cumsum(cut)))[:len(number)]] = number + 1
        raw = found.data.tobytes()
        names += [raw[i:j].lower() for i, j in zip(found.starts[first], found.ends[first])]
        hashes.append(distinct)
        parts.append(text)
    distinct, first, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    begins = np.cumsum([len(h) for h in hashes])
    text = [np.concatenate(([0], number[i:j] + 1)).astype(np.uint32)[part] for i, j, part in zip(begins, begins[1:], parts)]
    return pa.array([names[i] for i in first], pa.binary()).cast(pa.string()), distinct, np.concatenate(text)


def language_hashes(column: pa.Array) -> np.ndarray:
    """A hash for each language name, which keeps the words of languages apart."""
    return words.words_of(pc.binary_join_element_wise(column, "", "."), words.byte_table(b"", lower=False)).hashes


def phrase_slots(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Places of phrases in the bitmap, from the hashes of their first words, their second words, and so on."""
    return (reduce(lambda out, own: words.mixed(out + own), hashes, np.uint64(0)) % np.uint64(BITMAP_BITS)).astype(np.int64)


def shard_counts(docs: DataFrame, length: int, longest: int, frequent: list[np.ndarray]) -> DataFrame:
    """Counts of the phrases of ``length`` words in each shard of columns ``text`` and ``lang``.

    ``frequent`` has a bitmap for each shorter length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def known(phrases: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        slots, bitmap = phrase_slots(hashes[column - 1] for column in phrases.T), shared.value[phrases.shape[1] - 1]
        return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    def phrases_of(text: np.ndarray, hashes: np.ndarray) -> Phrases:
        index = WordIndex(text, longest)
        found = index.single()
        for n in range(2, length + 1):
            found = index.extended(found.where(known(found.words, hashes)), left=n % 2 == 1)
            found = found.where(known(found.words[:, 1:], hashes) & known(found.words[:, :-1], hashes))
        return found

    def shard(blocks: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang in pc.unique(pa.chunked_array([b.column("lang") for b in blocks])):
            names, hashes, text = numbered_pieces(b.filter(pc.equal(b.column("lang"), lang)).column("text") for b in blocks)
            found = phrases_of(text, hashes + language_hashes(pa.array([lang.as_py()])))
            for at in range(0, len(found.size), 50_000):
                some = found.where(slice(at, at + 50_000))
                phrase = pc.binary_join_element_wise(*(names.take(pa.array(c - 1)) for c in some.words.T), " ")
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrase)), phrase, pa.array(some.size)],
                                                 ["lang", "phrase", "found"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for block in words.text_blocks(batches):
            held.append(block)
            size += len(words.text_buffers(block.column("text"))[0])
            if size >= SHARD_BYTES:
                yield from shard(held)
                held, size = [], 0
        if held:
            yield from shard(held)

    return docs.mapInArrow(count, "lang string, phrase string, found bigint")


def bitmap_of(phrases: DataFrame, length: int) -> np.ndarray:
    """A bitmap of ``BITMAP_BITS`` bits with a bit for each phrase of ``length`` words, built on the executors."""
    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = words.words_of(batch.column("phrase"), WORDS).hashes.reshape(-1, length)
            own = phrase_slots((hashes + language_hashes(batch.column("lang"))[:, None]).T)
            yield pa.RecordBatch.from_arrays([pa.array(own + 1)], ["place"])  # Spark's bitmaps begin at 1

    parts = (phrases.select("lang", "phrase").mapInArrow(slots, "place bigint")
             .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    out = np.zeros((BITMAP_BITS >> 15, 4096), np.uint8)
    for part in parts:
        out[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    return out.reshape(-1)


def frequent_phrases(docs: DataFrame, lang: Column, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words found ``least`` times or more in a language, and each language's word count."""
    rows = docs.select(F.col("text").cast("string"), lang.alias("lang"))
    levels, bitmaps, totals = [], [], None
    for length in range(1, longest + 1):
        counts = shard_counts(rows, length, longest, bitmaps).groupBy("lang", "phrase").agg(F.sum("found").alias("found"))
        if length == 1:
            counts = counts.checkpoint()
            totals = counts.groupBy("lang").agg(F.sum("found").alias("n"))
            counts = counts.where(F.col("found") >= least)
        else:
            counts = counts.where(F.col("found") >= least).checkpoint()
        levels.append(counts.withColumn("length", F.lit(length)))
        if length < longest:
            bitmaps.append(bitmap_of(counts, length))
    return reduce(DataFrame.unionByName, levels), totals


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how firmly their words hold together.

    Letters A-Z count as small. Phrases lie within pieces of text between any of ``.,;:!?`` and line
    ends, and occur ``least`` times or more. A phrase found ``a`` times that is cut into parts found
    ``l`` and ``r`` times has the score floor(1000000 * a * a / (l * r)); its lowest-scoring cut
    counts, of equals the first. A phrase is left out when a longer one that holds it occurs at least
    ``covered`` percent as often. Ties of score go to the more frequent phrase, then in byte order.

    Null texts are empty, and a null ``lang`` counts as ``und``. Repeated rows each count. Only
    ``text`` and ``lang`` are read. Columns: lang, rank, phrase, a, l, r, n (words of the language), score.
    """
    ensure_context_checkpoint(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    counted, totals = frequent_phrases(docs, lang, longest, least)
    phrases = counted.where("length > 1")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                             "right": F.expr("substring_index(phrase, ' ', k - length)")})
    for side, name in (("left", "l"), ("right", "r")):
        part = counted.select("lang", F.col("phrase").alias(side), F.col("found").alias(name))
        cuts = cuts.join(part, ["lang", side])
    a, l, r = (f"cast({c} AS decimal(15,0))" for c in ("found", "l", "r"))
    cuts = cuts.withColumn("score", F.expr(f"cast(1000000 AS decimal(7,0)) * {a} * {a} div ({l} * {r})"))
    scored = (cuts.groupBy("lang", "phrase", "found").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", F.col("found").alias("a"), "cut.l", "cut.r", "cut.score"))

    # Every shorter phrase within a phrase, with the count of the most frequent phrase around it.
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1),
        lambda at: F.array_join(F.slice(F.split("phrase", " "), at, size), " "))))
    around = (phrases.where("length > 2").select("lang", F.explode(spans).alias("phrase"), "found")
              .groupBy("lang", "phrase").agg(F.max("found").alias("around")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("around"), F.lit(0)) * 100 < F.col("a") * covered))

    # A language may have most phrases, so its best are found in parts first.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    part = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 firmest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
