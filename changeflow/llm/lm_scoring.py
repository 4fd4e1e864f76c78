"""Scoring texts with a hierarchical Pitman-Yor language model learned from the corpus.

Each context (the word before) has a restaurant of its own, whose new tables are customers of one
shared parent restaurant, and the parent's base is uniform over the known words and one unknown.
Gibbs sweeps seat each word's customers anew given everyone else's tables; predictive
probabilities are averaged over the last sweeps.

Words are divided into parts by hash, and a part has all (word, context) pairs of its words. A
context meets words of many parts, so after each sweep its customers and tables are added up in
the part that its own hash belongs to, and sent back to the parts that have it. Counts are summed
before any shuffle, and only a few numbers per part reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import words
from changeflow.llm.language_id import remainder
from changeflow.session import run_folder, shuffles_released

TOKENS = words.byte_table(words.WHITE_SPACE)
END = np.uint64(0x5851F42D4C957F2D)
#: Discounts and strengths of the context restaurants and of their parent.
DISCOUNT, STRENGTH, PARENT_DISCOUNT, PARENT_STRENGTH = 0.8, 1.0, 0.6, 1.0
PART_BYTES = 16 << 20
LOW_BITS = np.uint64((1 << 40) - 1)
#: Words are told apart by 56 bits of their hash, and contexts by 48.
WORD_BITS, CONTEXT_BITS = ~np.uint64(0xFF), ~np.uint64(0xFFFF)

STATE = ("part int, words binary, runs binary, contexts binary, pairs binary, counts binary, tables binary, sums binary, "
         "samples binary, customers bigint, all_tables bigint, parent_tables bigint, known bigint")
PAIRS = "part int, words binary, before binary, counts binary"
#: Customers and tables of contexts: asked for by a part, or (part -1) all that belong to ``home``.
SIZES = "part int, home int, contexts binary, sizes binary"
OCCURRENCES = "part int, block bigint, words binary, before binary, runs binary, docs binary"
#: Sums per text of a block, or (home not null) tokens that still need the sizes of their context.
TEXT_SUMS = "block bigint, docs binary, sums binary"
SUMS = f"{TEXT_SUMS}, home int, contexts binary, parents binary, blocks binary"
SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")


def _batch(schema: str, *columns: list) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _array(value: pa.Scalar, kind: str) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", kind)


def _packed(values: np.ndarray) -> bytes:
    """Numbers, most of them small or in order, in a fraction of their room: first all their first bytes, then the second."""
    return zstandard.compress(np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def _unpacked(value: pa.Scalar | bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(value if isinstance(value, bytes) else value.as_buffer()), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def token_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token, the token before it, and its text; every text ends with an end token."""
    found = words.words_of(column, TOKENS)
    ends = np.cumsum(found.counts())
    tokens = np.insert(found.hashes, ends, END) & WORD_BITS
    owner = np.insert(found.owner, ends, np.arange(len(ends)))
    return tokens, np.concatenate(([END], tokens[:-1]))[:len(tokens)] & CONTEXT_BITS, owner


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    changes = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(np.concatenate(([True], changes))[:len(columns[0])])


def pair_order(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """An order that brings equal pairs together and follows the high bits of the tokens, which choose their part."""
    return np.argsort(tokens & ~LOW_BITS | words.mixed(tokens ^ words.mixed(before)) & LOW_BITS)


def summed(order: np.ndarray, tokens: np.ndarray, before: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in the given order, with the sums of their counts."""
    tokens, before = tokens[order], before[order]
    first = _starts(tokens, before)
    return tokens[first], before[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _by_part(keys: np.ndarray, parts: int) -> list[tuple[int, int, int]]:
    """Part, begin and end of each part's stretch of keys in order of their high bits; parts are equal ranges of hashes."""
    edges = np.array([(p << 24) // parts << 40 for p in range(parts)], np.uint64)
    cuts = [*np.searchsorted(keys & ~LOW_BITS, edges).tolist(), len(keys)]
    return [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _count(parts: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            tokens, before, counts = (np.concatenate(x) for x in zip(*held))
            held.clear()
            columns = summed(pair_order(tokens, before), tokens, before, counts)
            cuts = _by_part(columns[0], parts)
            return _batch(PAIRS, [p for p, _, _ in cuts], *([_packed(c[a:b]) for _, a, b in cuts] for c in columns))

        for block in words.text_blocks(batches):
            tokens, before, _ = token_pairs(block.column("text"))
            held.append(summed(pair_order(tokens, before), tokens, before, np.ones(len(tokens), np.int64)))
            if sum(len(k) for k, *_ in held) > 1_000_000:
                yield flush()
        if held:
            yield flush()

    return count


def _merge(table: pa.Table) -> pa.Table:
    """All counts of a part as its first state: one table for each pair."""
    tokens, before, counts = (np.concatenate([_unpacked(v, kind) for v in table.column(c)])
                              for c, kind in (("words", "u8"), ("before", "u8"), ("counts", "i8")))
    tokens, before, counts = summed(np.lexsort((before, tokens)), tokens, before, counts)
    starts = _starts(tokens)
    contexts, pairs = np.unique(before, return_inverse=True)
    return pa.Table.from_batches([_batch(
        STATE, [table.column("part")[0].as_py()], [_packed(tokens[starts])], [_packed(np.diff(starts, append=len(tokens)))],
        [_packed(contexts)], [_packed(pairs.astype(np.uint32))], [_packed(counts)], [_packed(np.ones(len(counts), np.int32))],
        [_packed(np.zeros(len(counts), np.int32))], [b""], [int(counts.sum())], [len(counts)], [len(starts)], [len(starts)])])


def _ask(parts: int):
    """The customers and tables that each part has in its contexts, for the parts that add them up."""
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                contexts, pairs = _unpacked(batch.column("contexts")[row], "u8"), _unpacked(batch.column("pairs")[row], "u4")
                sizes = np.stack([np.bincount(pairs, _unpacked(batch.column(c)[row], kind), len(contexts)).astype(np.int64)
                                  for c, kind in (("counts", "i8"), ("tables", "i4"))])
                cuts = _by_part(contexts, parts)
                yield _batch(SIZES, [batch.column("part")[row].as_py()] * len(cuts), [p for p, _, _ in cuts],
                             [_packed(contexts[a:b]) for _, a, b in cuts], [_packed(sizes[:, a:b]) for _, a, b in cuts])

    return ask


def _add(table: pa.Table) -> pa.Table:
    """Sizes of all contexts of a home: a row with all of them, and one for each part that asked."""
    asked = [_unpacked(v, "u8") for v in table.column("contexts")]
    contexts, at = np.unique(np.concatenate(asked), return_inverse=True)
    parts = np.concatenate([_unpacked(v, "i8").reshape(2, -1) for v in table.column("sizes")], axis=1)
    sizes = np.stack([np.bincount(at, p, len(contexts)).astype(np.int64) for p in parts])
    answers = np.split(at, np.cumsum([len(a) for a in asked])[:-1])
    return pa.Table.from_batches([_batch(SIZES, [-1, *table.column("part").to_pylist()], table.column("home").to_pylist()[:1] * (len(asked) + 1),
                                         [_packed(contexts)] + [b""] * len(asked), [_packed(sizes), *(_packed(sizes[:, a]) for a in answers)])])


def _sizes(table: pa.Table) -> np.ndarray:
    """Customers and tables of a part's contexts, in their order, from the answers of all homes."""
    answers = sorted(zip(table.column("home").to_pylist(), table.column("sizes")), key=lambda x: x[0])
    return np.concatenate([_unpacked(v, "i8").reshape(2, -1) for _, v in answers] or [np.zeros((2, 0), np.int64)], axis=1)


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables after seating each dish's customers one by one; ``weight`` is that of a new table.

    The first 16 are drawn singly. After them, the number of customers who join a table before the next
    new one is drawn at once: each makes joining likelier by one, as in an urn, so that number is
    geometric with a beta-distributed chance.
    """
    tables = np.ones(len(customers), np.int64)
    left = np.flatnonzero(customers > 1)
    for seated in range(1, 16):
        w = weight[left]
        tables[left] += draw.random(len(left)) * (w + seated - discount * tables[left]) < w
        left = left[customers[left] > seated + 1]
    seated = np.full(len(left), 16.0)
    while len(left):
        with np.errstate(divide="ignore"):
            joining = draw.standard_exponential(len(left)) / abs(np.log(draw.beta(seated - discount * tables[left], weight[left])))
        seated += np.floor(joining) + 1
        more = seated <= customers[left]
        left, seated = left[more], seated[more]
        tables[left] += 1
    return tables


@dataclass
class Totals:
    """Sums over all restaurants: customers, their tables, tables of the parent, and known words."""

    customers: int
    tables: int
    parent_tables: int
    known: int

    def parent(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of words with these customers and tables there."""
        new = (PARENT_STRENGTH + PARENT_DISCOUNT * self.parent_tables) / (self.known + 1)
        return (np.maximum(customers - PARENT_DISCOUNT * tables, 0) + new) / (PARENT_STRENGTH + self.tables)


def _sweep(totals: Totals, number: int, keep: bool):
    """One Gibbs sweep over a part; ``samples`` has each word's parent customers and tables per kept sweep."""
    def sweep(table: pa.Table) -> pa.Table:
        state = table.filter(pc.is_valid(table.column("words"))).to_pylist()[0]
        tables_of = _sizes(table.filter(pc.is_null(table.column("words"))))[1]
        part, samples = state["part"], state["samples"]
        runs, pairs = _unpacked(state["runs"], "i8"), _unpacked(state["pairs"], "u4")
        counts, tables, sums = (_unpacked(state[c], kind) for c, kind in (("counts", "i8"), ("tables", "i4"), ("sums", "i4")))
        draw, starts = np.random.default_rng((number, part)), np.cumsum(runs) - runs
        parent = np.add.reduceat(tables, starts, dtype=np.int64)
        weight = np.full(len(starts), (PARENT_STRENGTH + PARENT_DISCOUNT * totals.parent_tables) / (totals.known + 1))
        chance = totals.parent(parent, seat(parent, weight, PARENT_DISCOUNT, draw))
        tables = seat(counts, (STRENGTH + DISCOUNT * tables_of[pairs]) * np.repeat(chance, runs), DISCOUNT, draw)
        parent = np.add.reduceat(tables, starts)
        parent_tables = seat(parent, weight, PARENT_DISCOUNT, draw)
        if keep:
            sums = sums + tables.astype(np.int32)
            samples += np.stack((parent, parent_tables)).astype(np.int32).tobytes()
        return pa.Table.from_batches([_batch(
            STATE, [part], *([state[c]] for c in ("words", "runs", "contexts", "pairs", "counts")), [_packed(tables.astype(np.int32))],
            [_packed(sums)], [samples], [state["customers"]], [int(tables.sum())], [int(parent_tables.sum())], [len(starts)])])

    return sweep


def _totals(state: DataFrame) -> Totals:
    return Totals(*(x or 0 for x in state.agg(*(F.sum(c) for c in ("customers", "all_tables", "parent_tables", "known"))).first()))


def _occurrences(parts: int):
    """Every token with its context and text, by part; a row of part -1 has the block's document ids and folds."""
    def occur(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in words.text_blocks(batches):
            tokens, before, owner = token_pairs(block.column("text"))
            order = pair_order(tokens, before)
            tokens, before, owner = tokens[order], before[order], owner[order].astype(np.uint32)
            first = _starts(tokens, before)
            tokens, before, ends = tokens[first], before[first], np.append(first, len(owner))
            runs, some = np.diff(ends).astype(np.uint32), _by_part(tokens, parts)
            ids = block.column("doc_id").fill_null(0).to_numpy(), np.asarray(block.column("doc_id").is_valid())
            yield _batch(OCCURRENCES, [-1, *(p for p, _, _ in some)], [number] * (len(some) + 1),
                         [ids[0].tobytes(), *(_packed(tokens[a:b]) for _, a, b in some)],
                         [b"", *(_packed(before[a:b]) for _, a, b in some)],
                         [ids[1].tobytes(), *(_packed(runs[a:b]) for _, a, b in some)],
                         [np.asarray(block.column("held_out")).tobytes(), *(_packed(owner[ends[a]:ends[b]]) for _, a, b in some)])
            number += 1

    return occur


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key among the sorted ones, or their number if it is not there."""
    at = np.searchsorted(sorted_keys, keys)
    return np.where(np.append(sorted_keys, 0)[at] == keys, at, len(sorted_keys)) if len(sorted_keys) else at


def _shares(sizes: list[np.ndarray]) -> np.ndarray:
    """Weight of the parent in each context, by kept sweep; last, that of a context never seen."""
    return np.stack([np.append((STRENGTH + DISCOUNT * tables) / (STRENGTH + customers), 1.0) for customers, tables in sizes])


def _text_sums(docs: np.ndarray, runs: np.ndarray, values: Iterable[np.ndarray]) -> tuple[bytes, bytes]:
    texts, which = np.unique(docs, return_inverse=True)
    sums = np.stack([np.bincount(which, np.repeat(v.astype(float), runs), len(texts)) for v in values])
    return _packed(texts.astype(np.uint32)), _packed(sums)


def _score(kept: list[Totals], parts: int):
    """Sums per text of a block over one part's tokens: tokens, known tokens, base and model log10 probability.

    A token whose context never precedes a word of this part is passed on, to where the context's sizes are.
    """
    floor = kept[0].customers + 0.1 * (kept[0].known + 1)

    def score(occurrences: pa.Table, model: pa.Table) -> pa.Table:
        known, contexts, keys, seen = np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(1)
        own, shares, samples = np.zeros(1), np.ones((len(kept), 1)), np.zeros((len(kept), 2, 0))
        for row in model.filter(pc.is_valid(model.column("words"))).to_pylist():
            known, contexts = _unpacked(row["words"], "u8"), _unpacked(row["contexts"], "u8")
            runs, pairs, counts = _unpacked(row["runs"], "i8"), _unpacked(row["pairs"], "u4"), _unpacked(row["counts"], "i8")
            sizes = [_sizes(model.filter(pc.equal(model.column("sample"), s))) for s in range(len(kept))]
            keys = np.repeat(np.arange(len(known)), runs) * len(contexts) + pairs
            seen = np.append(np.add.reduceat(counts, np.cumsum(runs) - runs), 0)
            tables = _unpacked(row["sums"], "i4") / len(kept)
            own = np.append(np.maximum(counts - DISCOUNT * tables, 0) / (STRENGTH + sizes[0][0][pairs]), 0)
            shares, samples = _shares(sizes), np.frombuffer(row["samples"], "i4").reshape(len(kept), 2, -1)
        parents = np.stack([np.append(t.parent(*x), t.parent(np.zeros(1), np.zeros(1))) for t, x in zip(kept, samples)])
        out, away = [], []
        for block, tokens, before, runs, docs in zip(*(occurrences.column(c) for c in ("block", "words", "before", "runs", "docs"))):
            tokens, before, runs, docs = _unpacked(tokens, "u8"), _unpacked(before, "u8"), _unpacked(runs, "u4"), _unpacked(docs, "u4")
            word, context = _found(known, tokens), _found(contexts, before)
            here = context < len(contexts)
            at = _found(keys, np.where(here & (word < len(known)), word * len(contexts) + context, -1))
            chance = np.where(here, own[at] + (shares[:, context] * parents[:, word]).mean(0), 1.0)
            values = np.ones(len(tokens)), seen[word] > 0, np.log10((seen[word] + 0.1) / floor), np.log10(chance)
            out.append((block.as_py(), *_text_sums(docs, runs, values), None, None, None, None))
            some = np.repeat(~here, runs)
            away.append((np.repeat(before, runs)[some], docs[some], np.full(some.sum(), block.as_py()), np.repeat(parents[:, word], runs, axis=1)[:, some]))
        if away:
            before, docs, blocks, chances = (np.concatenate(x, axis=-1) for x in zip(*away))
            order = np.argsort(before)
            for home, a, b in _by_part(before[order], parts):
                some = order[a:b]
                out.append((None, _packed(docs[some]), None, home, _packed(before[some]), _packed(chances[:, some]), _packed(blocks[some])))
        return pa.Table.from_batches([_batch(SUMS, *(map(list, zip(*out)) if out else [[]] * 7))])

    return score


def _score_away(kept: int):
    """Sums per text over tokens whose word never follows their context, with the sizes of the context from its home."""
    def score(tokens: pa.Table, homes: pa.Table) -> pa.Table:
        contexts, shares = np.empty(0, np.uint64), np.ones((kept, 1))
        if homes.num_rows:
            rows = sorted(homes.to_pylist(), key=lambda r: r["sample"])
            contexts, shares = _unpacked(rows[0]["contexts"], "u8"), _shares([_unpacked(r["sizes"], "i8").reshape(2, -1) for r in rows])
        out, found = [], []
        for docs, before, parents, blocks in zip(*(tokens.column(c) for c in ("docs", "contexts", "parents", "blocks"))):
            chance = (shares[:, _found(contexts, _unpacked(before, "u8"))] * _unpacked(parents, "f8").reshape(kept, -1)).mean(0)
            found.append((_unpacked(blocks, "i8"), _unpacked(docs, "u4"), np.log10(chance)))
        if found:
            blocks, docs, scores = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(blocks)
            starts = _starts(blocks[order])
            for some in np.split(order, starts[1:]):
                nothing = np.zeros(len(some))
                out.append((int(blocks[some[0]]), *_text_sums(docs[some], np.ones(len(some), np.int64), (nothing, nothing, nothing, scores[some]))))
        return pa.Table.from_batches([_batch(TEXT_SUMS, *(map(list, zip(*out)) if out else [[]] * 3))])

    return score


def _documents(train_tokens: int):
    def gather(table: pa.Table) -> pa.Table:
        """A block's sums put together, with the documents' ids and folds."""
        sums, ids = None, None
        rows = list(zip(*(table.column(c) for c in ("part", "docs", "sums", "ids", "valid", "held"))))
        for part, *_, own, valid, held in rows:
            if part.as_py() == -1:
                ids, valid, held = _array(own, "i8"), _array(valid, "?"), _array(held, "?")
                sums = np.zeros((4, len(ids)))
                break
        for part, docs, partial, *_ in rows:
            if part.as_py() != -1:
                texts = _unpacked(docs, "u4")
                sums[:, texts] += _unpacked(partial, "f8").reshape(4, -1)
        names = [f.split()[0] for f in SCORES.split(", ")]
        whole = sums[:2].round().astype(np.int64)
        return pa.Table.from_arrays(
            [pa.array(ids, mask=~valid), pa.array(held), pa.array(whole[0]), pa.array(whole[1]),
             pa.array(np.full(len(ids), train_tokens)), pa.array(sums[2]), pa.array(sums[3])], names)

    return gather


def _stored(rows: DataFrame, folder: str, schema: str = STATE) -> DataFrame:
    with shuffles_released(rows.sparkSession):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(schema).parquet(folder)


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a state that this run wrote and has since replaced; each is as large as all distinct pairs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def score_texts(docs: DataFrame, held_out: Column, sweeps: int = 4, kept: int = 2) -> DataFrame:
    """Log10 probability of every whole text under a model of the rows that are not ``held_out``.

    Tokens are runs of anything but ASCII white space, with A-Z as a-z, and one end token per
    text. ``base_score`` is that of an additive (0.1) unigram model. ``n_known`` counts tokens
    that the training rows have. Null texts are empty. Rows with a null or repeated ``doc_id``
    are scored one by one; columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), held_out.alias("held_out"))
    parts = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    counted = rows.where("not held_out").select("text").mapInArrow(_count(parts), PAIRS)
    root = run_folder(spark, "text_model")
    folders = [f"{root}/counts", *(f"{root}/sweep-{n}" for n in range(sweeps))]

    def context_sizes(state: DataFrame, number: int) -> DataFrame:
        return _stored(state.mapInArrow(_ask(parts), SIZES).groupBy("home").applyInArrow(_add, SIZES), f"{folders[number]}/sizes", SIZES)

    state = _stored(counted.groupBy("part").applyInArrow(_merge, STATE), f"{folders[0]}/state")
    sizes, totals = [context_sizes(state, 0)], [_totals(state)]
    for number in range(1, sweeps + 1):
        model = state.unionByName(sizes[-1].where("part >= 0").drop("contexts"), allowMissingColumns=True)
        swept = model.groupBy("part").applyInArrow(_sweep(totals[-1], number, number > sweeps - kept), STATE)
        state = _stored(swept, f"{folders[number]}/state")
        _remove(spark, f"{folders[number - 1]}/state")
        sizes.append(context_sizes(state, number))
        totals.append(_totals(state))
        if number <= sweeps - kept + 1:
            _remove(spark, folders[number - 1])
    samples = reduce(DataFrame.unionByName, [s.withColumn("sample", F.lit(i)) for i, s in enumerate(sizes[-kept:])])

    # A part with a very common word is scored in several slices, each with the part's state.
    mean = max(1.0, totals[-1].customers / parts)
    loads = {r.part: r.customers for r in state.select("part", "customers").collect()}
    slices = F.array(*(F.lit(int(loads.get(p, 0) / mean / 2) + 1) for p in range(parts)))
    found = rows.mapInArrow(_occurrences(parts), OCCURRENCES)
    asked = found.where("part >= 0").withColumn("slice", F.pmod("block", F.element_at(slices, F.col("part") + 1)).cast("int"))
    model = (state.drop("tables").unionByName(samples.where("part >= 0").drop("contexts"), allowMissingColumns=True)
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.element_at(slices, F.col("part") + 1) - 1))))
    scored = _stored(asked.groupBy("part", "slice").cogroup(model.groupBy("part", "slice")).applyInArrow(_score(totals[-kept:], parts), SUMS),
                     f"{folders[-1]}/sums", SUMS)
    _remove(spark, f"{folders[-1]}/state")
    away = (scored.where("home is not null").groupBy("home").cogroup(samples.where("part = -1").groupBy("home"))
            .applyInArrow(_score_away(kept), TEXT_SUMS))
    away = _stored(away, f"{folders[-1]}/away", TEXT_SUMS)
    for used in (*folders[-kept:-1], f"{folders[-1]}/sizes"):
        _remove(spark, used)
    sums = scored.where("home is null").select("block", "docs", "sums").unionByName(away)
    nothing = F.lit(None).cast("binary")
    blocks = found.where("part = -1").select("block", "part", nothing.alias("docs"), nothing.alias("sums"),
                                             F.col("words").alias("ids"), F.col("runs").alias("valid"), F.col("docs").alias("held"))
    sums = sums.select("block", F.lit(0).alias("part"), "docs", "sums", nothing.alias("ids"), nothing.alias("valid"), nothing.alias("held"))
    return blocks.unionByName(sums).groupBy("block").applyInArrow(_documents(totals[-1].customers), SCORES)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, remainder("doc_id", 10) == 0)
