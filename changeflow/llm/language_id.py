"""Language of whole texts by the nearest of several TF-IDF centroids per language.

A text is a vector of hashed character n-grams, weighted by inverse document frequency and
scaled to length one. Each language has a few centroids from spherical k-means, which keep
prose, tables and shouting apart. A text far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from changeflow.llm import words

BUCKETS = 1 << 13
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point: its lower case if it is a letter, else a space."""
    table = np.full(0x110000, ord(" "), np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of the 1- to 3-grams of a text's letters and word ends, by hash; all 0 without letters."""
    codes = letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate(([ord(" ")], codes, [ord(" ")])).astype(np.uint32)
    codes = codes[np.concatenate(([True], (codes[1:] != ord(" ")) | (codes[:-1] != ord(" "))))]
    if len(codes) < 3:
        return np.zeros(BUCKETS)
    grams, counts = codes * np.uint32(0x9E3779B1), np.zeros(BUCKETS)
    for n in (1, 2, 3):
        counts += np.bincount(grams >> np.uint32(19), minlength=BUCKETS)
        grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n:] * np.uint32(0x9E3779B1)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """``languages[i]`` is the language of centroid i."""

    weights: np.ndarray
    vectors: np.ndarray
    languages: list[str]

    def nearest(self, counts: np.ndarray) -> tuple[str, float]:
        """Language and cosine of the nearest centroid; the first of equals."""
        if not self.languages or not counts.any():
            return UNKNOWN, 0.0
        cosines = self.vectors @ _unit(np.log1p(counts) * self.weights)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def _clustered(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Centroids of spherical k-means, begun from texts far from each other."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack((centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]))
    for _ in range(rounds):
        member = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[member == c].sum(axis=0) if (member == c).any() else centres[c]
                                  for c in range(len(centres))]))
    return centres


def fit(labelled: DataFrame, clusters: int = 6, sample: int = 2000) -> Centroids:
    """Centroids from columns ``text`` and ``lang``, learned on about ``sample`` texts spread over the languages.

    Rows with a null text or language, or without letters, teach nothing.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    sizes = dict(rows.groupBy("lang").count().collect())
    share = sample / max(1, len(sizes))
    rate = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, share / n))), F.col("lang"))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < rate * (1 << 30)) if sizes else rows

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.text_blocks(batches):
            made = [ngram_counts(t.as_py()).astype(np.uint16 if len(t.as_py()) < 30_000 else np.uint32)
                    for t in block.column("text")]
            places = [np.flatnonzero(c) for c in made]
            yield pa.RecordBatch.from_arrays(
                [block.column("lang"), pa.array([p.astype(np.int32) for p in places], pa.list_(pa.int32())),
                 pa.array([c[p].astype(np.int32) for c, p in zip(made, places)], pa.list_(pa.int32()))],
                ["lang", "places", "counts"])

    table = drawn.mapInArrow(count, "lang string, places array<int>, counts array<int>").toArrow().sort_by("lang")
    places, counts = (np.split(table.column(c).combine_chunks().flatten().to_numpy(),
                               np.cumsum(pc.list_value_length(table.column(c)).to_numpy())[:-1]) if len(table) else []
                      for c in ("places", "counts"))
    taught = sum(len(p) > 0 for p in places)
    held = np.bincount(np.concatenate([np.empty(0, np.int32), *places]), minlength=BUCKETS)
    weights = (np.log((1 + taught) / (1 + held)) + 1).astype(np.float32)
    spoken, langs, centres = table.column("lang").to_pylist(), [], []
    for lang in sorted(set(spoken)):  # one language's texts at a time, so the driver holds few full vectors
        own = [i for i, name in enumerate(spoken) if name == lang and len(places[i])]
        vectors = np.zeros((len(own), BUCKETS), np.float32)
        for vector, i in zip(vectors, own):
            vector[places[i]] = np.log1p(counts[i])
        vectors *= weights
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        found = _clustered(vectors, clusters) if own else []
        langs += [lang] * len(found)
        centres += list(found)
    return Centroids(weights, np.array(centres, np.float32).reshape(len(centres), BUCKETS), langs)


def identify(docs: DataFrame, model: Centroids, farthest: float = 0.85) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Columns of these names are replaced. Rejected are texts whose distance (1 - cosine) to the
    nearest centroid is above ``farthest``. A null text or one without letters gets ``und``,
    score 0, and is rejected; whole texts of any length are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    own = ["lang_pred", "score", "rejected"]
    docs = docs.drop(*own)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.text_blocks(batches):
            found = [shared.value.nearest(ngram_counts(t.as_py())) for t in block.column("text")]
            langs, scores = [f[0] for f in found], np.array([f[1] for f in found], float)
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(langs, pa.string()), pa.array(scores), pa.array(1 - scores > farthest)],
                [*block.schema.names, *own])

    schema = StructType([*docs.schema, StructField(own[0], StringType()), StructField(own[1], DoubleType()),
                         StructField(own[2], BooleanType())])
    return docs.mapInArrow(predict, schema)


def remainder(column: str | Column, parts: int) -> Column:
    """Which of ``parts`` folds a row is in, by the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.where(remainder("doc_id", 5) != 0))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "rejected")
