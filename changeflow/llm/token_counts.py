"""Token counts of documents from counts per distinct chunk, without building ids per document."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import bpe, words

SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"

#: UTF-8 of the white space beyond ASCII: a run of it may join ASCII spaces, so such texts stay whole.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
BYTES = words.byte_table(lower=False)


def _chunks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, start, end, text and hash of each chunk: a word with the white space before it.

    White space at the end of a text is a chunk as well, so the chunks make up the text.
    """
    found = words.words_of(column, BYTES)
    ends, owner = found.ends, found.owner
    if spots := [m.start() for m in WIDE_SPACE.finditer(found.data.tobytes())]:
        whole = np.unique(np.searchsorted(found.offsets, spots, "right") - 1)
        keep = ~np.isin(owner, whole)
        ends, owner = ends[keep], owner[keep]
    filled = np.flatnonzero(np.diff(found.offsets))
    last = found.offsets[filled + 1]
    ends, first = np.unique(np.concatenate((ends, last)), return_index=True)
    owner = np.concatenate((owner, filled))[first]
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    return found.data, starts, ends, owner, words.hash_spans(found.data, starts, ends)


class ChunkCounts:
    """Pieces of every distinct chunk met so far; starts afresh beyond ``most`` chunks to bound memory."""

    def __init__(self, vocabulary: str, most: int = 2_000_000) -> None:
        self.encode, self.most = bpe.ChunkEncoder(vocabulary), most
        self.slots, self.pieces = words.Slots(), np.empty(0, np.int64)

    def per_text(self, column: pa.Array) -> np.ndarray:
        data, starts, ends, owner, hashes = _chunks(column)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.slots) > self.most:
            self.slots, self.pieces = words.Slots(), np.empty(0, np.int64)
        slots, new = self.slots.take(distinct)
        raw = data.tobytes()
        fresh = first[new]
        _, counted = self.encode([raw[a:b].decode() for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist())])
        self.pieces = np.concatenate((self.pieces, counted))
        return np.bincount(owner, self.pieces[slots][which], len(column)).astype(np.int64)


@lru_cache(maxsize=1)
def chunk_counts(vocabulary: str) -> ChunkCounts:
    """The counts of this Python worker, kept from task to task."""
    return ChunkCounts(vocabulary)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document's whole text, as the ``tokenizers`` library counts them.

    Distinct chunks are encoded once per Python worker and joined to the documents' chunks by hash, so
    nothing is shuffled. A null text counts as empty; a null ``doc_id`` stays null; repeated rows
    are counted one by one; columns other than ``doc_id`` and ``text`` are ignored.
    ``over_limit`` marks more than ``limit`` tokens. ``tokenizer`` is a byte-pair vocabulary file.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(bpe.read_vocabulary(tokenizer))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = chunk_counts(vocabulary.value)
        for block in words.text_blocks(batches):
            tokens = counts.per_text(block.column("text"))
            sizes = np.diff(words.text_buffers(block.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(count, SCHEMA)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document in the 50k byte-level vocabulary."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), bpe.tokenizer_file("byte_bpe_50k.json"))
