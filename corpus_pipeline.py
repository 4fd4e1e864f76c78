"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before kept, written to the shared folder and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import bpe, decontamination, language_id, near_dedup, packing, secret_scan
from changeflow.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are far from every language that the documents' labels name."""
    # Columns other than the text get names apart from those of the prediction.
    names = {c: c if c == "text" else f"doc_{i}" for i, c in enumerate(docs.columns)}
    found = language_id.identify(docs.withColumnsRenamed(names), language_id.fit(docs))
    return found.where("not rejected").select(*(F.col(new).alias(old) for old, new in names.items()))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_dedup.without_near_duplicates(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with credentials masked in their texts."""
    return secret_scan.without_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(docs, bpe.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_texts),
    ("benchmark", no_benchmark),
    ("secrets", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, f"corpus/{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
