"""Mixing the sources of a corpus to target weights.

Each source is cut into blocks of documents, and its target says how many words its blocks must give:
whole passes over all blocks, then some blocks of a permuted order, the last one in part. A splitting
tree deals these draws to the output shards: at each branch a multivariate hypergeometric draw says
how many of each source go to the left, so that every shard is a random sample of the mix and no draw is
lost or repeated. Documents are then shuffled within their shard.

Only sources, blocks and draws, some thousands of rows, are planned on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.session import ensure_context_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Cells that documents are hashed to; a block is a run of cells of one source.
CELLS = 1 << 14
PLAN = ("source string, block int, source_size bigint, target double, "
        "draws array<struct<turn: int, shard: int, most: bigint>>")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take of each source: ``share`` of all words by weight, at most ``most`` times a source's own.

    Weights repeat over the sources in code point order, null last. What a source cannot take
    goes to the others by weight, until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), names, {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > most * sizes[s]}
        if not full:
            return out | {s: weight[s] * unit for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return out


def block_draws(sizes: np.ndarray, target: float, random: np.random.Generator) -> list[tuple[int, int, int | None]]:
    """Draws (turn, block, most words) that take ``target`` words from blocks of these sizes; None takes the whole block."""
    total = int(sizes.sum())
    turns = int(target // total) if total else 0
    out = [(turn, int(b), None) for turn in range(turns) for b in random.permutation(len(sizes))]
    rest = round(target) - turns * total
    for b in random.permutation(len(sizes)):
        if rest <= 0:
            break
        out.append((turns, int(b), None if sizes[b] <= rest else rest))
        rest -= int(sizes[b])
    return out


def split_among(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """How many draws of each source go to each shard (one row per shard); shards get equal numbers, give or take one."""
    if shards == 1:
        return quotas[None]
    half = shards // 2
    left = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.vstack((split_among(left, half, random), split_among(quotas - left, shards - half, random)))


def drawn(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2, shards: int = 16,
          blocks: int = 4096, seed: int = 13) -> DataFrame:
    """Every document with what the mix takes of it: ``doc`` (its columns), ``size``, ``source_size``, ``target``, ``draws``.

    ``size`` is the number of words between white space. ``draws`` has the shard and the number of
    words of each time that the document is taken; fewer words than ``size`` are the first ones of
    the text. Each source gives its target to the word. About ``blocks`` blocks are cut, by size.

    Null and empty texts have no words and are drawn with their block. A null source is a source.
    Repeated rows each count; documents are told apart by ``doc_id`` and text, and runs agree.
    One row per source and block is held on the driver, so sources should be names, not documents.
    """
    spark = docs.sparkSession
    ensure_context_checkpoint(spark)
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    size = F.regexp_count(text, F.lit(WORD)).cast("bigint")
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col("doc.source").cast("string").alias("source"),
        F.xxhash64(F.lit(seed), F.col("doc.doc_id").cast("string"), text).alias("key"))
    rows = rows.withColumn("cell", F.pmod("key", F.lit(CELLS)).cast("int"))
    cells = rows.groupBy("source", "cell").agg(F.sum(size).alias("words"), F.count("*").alias("docs")).checkpoint()

    sources = cells.groupBy("source").agg(F.sum("words").alias("words"), F.sum("docs").alias("docs")).collect()
    sources.sort(key=lambda s: (s.source is None, s.source or ""))
    targets = source_targets({s.source: s.words for s in sources}, weights, share, most)
    everything = sum(s.words + s.docs for s in sources) or 1
    parts = [min(CELLS, max(1, round(blocks * (s.words + s.docs) / everything))) for s in sources]
    block = F.floor(F.col("cell") * F.col("parts") / CELLS).cast("int")
    named = F.broadcast(spark.createDataFrame([(s.source, p) for s, p in zip(sources, parts)], "name string, parts int"))
    held = (cells.join(named, F.col("source").eqNullSafe(F.col("name"))).groupBy("source", block.alias("block"))
            .agg(F.sum("words").alias("words")).collect())
    sizes = {s.source: np.zeros(p, np.int64) for s, p in zip(sources, parts)}
    for b in held:
        sizes[b.source][b.block] = b.words

    random = np.random.default_rng(seed)
    draws = [block_draws(sizes[s.source], targets[s.source], random) for s in sources]
    dealt = split_among(np.array([len(d) for d in draws], np.int64), shards, random) if sources else np.zeros((shards, 0), int)
    plan = []
    for s, taken, quota in zip(sources, draws, dealt.T):
        of_block = [[] for _ in sizes[s.source]]
        for (turn, b, limit), shard in zip(taken, np.repeat(np.arange(shards), quota).tolist()):
            of_block[b].append((turn, shard, limit))
        plan += [(s.source, b, s.words, targets[s.source], found) for b, found in enumerate(of_block)]

    planned = F.broadcast(spark.createDataFrame(plan, PLAN).withColumnsRenamed({"source": "name", "block": "number"}))
    placed = (rows.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn("block", block)
              .join(planned, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("number"))))
    partly = F.exists("draws", lambda d: d["most"].isNotNull())
    # At most one block per source is taken in part; only there the order of documents matters.
    order = Window.partitionBy("source", "block").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    whole = placed.where(~partly).withColumn("size", size).withColumn("before", F.lit(0).cast("bigint"))
    cut = placed.where(partly).withColumn("size", size).withColumn("before", F.sum("size").over(order) - F.col("size"))
    words = lambda d: F.least("size", F.greatest(F.lit(0), F.coalesce(d["most"] - F.col("before"), F.col("size"))))
    taken = F.transform("draws", lambda d: F.struct(d["turn"].alias("turn"), d["shard"].alias("shard"), words(d).alias("words")))
    return whole.unionByName(cut).select("doc", "size", "source_size", "target", "key", taken.alias("draws"))


def mixed(docs: DataFrame, seed: int = 13, **options) -> DataFrame:
    """The mix itself: the documents' columns with ``shard``, in random order within each shard.

    Options and odd rows are as in ``drawn``. A document taken twice has two rows. One document per
    source may be cut after some words, which are then joined by single spaces. A column named
    ``shard`` is replaced.
    """
    columns = [c for c in docs.columns if c != "shard"]
    rows = drawn(docs, seed=seed, **options).select("doc", "size", "key", F.explode("draws").alias("draw"))
    part = F.array_join(F.slice(F.split(F.regexp_replace("doc.text", r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+"),
                                F.lit(1), F.greatest(F.col("draw.words").cast("int"), F.lit(1))), " ")
    text = F.when(F.col("draw.words") < F.col("size"), part).otherwise(F.col("doc.text"))
    # A document that the last block has no room for is not taken.
    rows = rows.where((F.col("draw.words") > 0) | (F.col("size") == 0)).select(
        *(text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in columns),
        F.col("draw.shard").alias("shard"), F.xxhash64(F.lit(seed + 1), "key", "draw.turn").alias("_order"))
    return rows.repartitionByRange("shard", "_order").sortWithinPartitions("shard", "_order").drop("_order")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    found = drawn(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    taken = F.aggregate("draws", F.lit(0).cast("bigint"), lambda total, d: total + d["words"])
    return found.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")
