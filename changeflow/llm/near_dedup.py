"""Groups of near-duplicate documents by order MinHash and banded alignment.

A sketch keeps, for one hash function, the few k-mers of a text with the smallest hashes in
the order in which the text has them. Two texts share a sketch only if they share those k-mers
and their order, so sketches follow edit similarity where plain MinHash follows set overlap.

Texts that share a sketch are in one bucket. Each is first aligned with the least text of its
buckets, which joins most groups with few alignments; a bound on their edits, from bit sets of their
words and word pairs, rules many links out. All other pairs of a bucket whose texts are still apart
follow. They are compared inside a task, which returns only the links that join two groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import words
from changeflow.llm.components import connected_components
from changeflow.session import ensure_context_checkpoint, shuffles_released

LAST = np.uint64(2**64 - 1)
#: Words of the texts of a bucket that are compared at once: of those outside its largest component, and of all.
CELL = 1 << 19, 1 << 21
#: Bytes kept of a word's hash where texts are compared. Two texts of 1,000 words confuse two words in one of a million pairs.
WORD_BYTES = 5
#: Bytes of text that a task handles at once; its arrays take about 40 times as much.
BLOCK_BYTES = (1 << 19) - 1


def _numbered(kmers: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes of k-mers with their occurrence number in the text, so that repeats differ."""
    keys = words.mixed(kmers + owner.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))[:len(keys)]
    occurrence = np.empty(len(keys), np.uint64)
    occurrence[order] = np.arange(len(keys)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return words.mixed(kmers ^ (occurrence * np.uint64(0x9E3779B97F4A7C15)))


def text_kmers(found: words.Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbered k-mers of all texts in order, and the text of each. A text of fewer than k words is one k-mer."""
    sizes, hashes, owner = found.counts(), found.hashes, found.owner
    if len(hashes) == 0:
        return hashes, owner
    first = np.cumsum(sizes) - sizes
    kmers = np.concatenate((words.shingles(hashes, k), np.zeros(min(k - 1, len(hashes)), np.uint64)))[:len(hashes)]
    keep = np.arange(len(hashes)) - first[owner] <= np.maximum(sizes[owner] - k, 0)
    for row in np.flatnonzero((sizes > 0) & (sizes < k)):
        own = hashes[first[row]:first[row] + sizes[row]]
        kmers[first[row]] = words.shingles(own, len(own))[0]
    return _numbered(kmers[keep], owner[keep]), owner[keep]


def order_sketches(kmers: np.ndarray, owner: np.ndarray, texts: int, kept: int, tables: int) -> np.ndarray:
    """``tables`` sketches of each text, as hashes of ``kept`` k-mers in text order; 0 for a text without any."""
    out = np.zeros((texts, tables), np.uint64)
    if len(kmers) == 0:
        return out.view(np.int64)
    rows, begins = np.unique(owner, return_index=True)
    segment = np.repeat(np.arange(len(rows)), np.diff(begins, append=len(owner)))
    factors = words.mixed(np.arange(1, tables + 1, dtype=np.uint64)) | np.uint64(1)
    for table, factor in enumerate(factors):
        values, spots = kmers * factor, []
        for _ in range(kept):
            least = np.minimum.reduceat(values, begins)
            spot = np.full(len(rows), len(values))
            hits = np.flatnonzero(values == least[segment])
            np.minimum.at(spot, segment[hits], hits)
            spots.append(np.where(least == LAST, begins, spot))
            values[spots[-1]] = LAST
        ordered = np.sort(spots, axis=0)
        out[rows, table] = words.mixed(words.shingles(kmers[ordered].T.reshape(-1), kept)[::kept]
                                       + np.uint64(table + 1))
    return out.view(np.int64)


def word_bits(found: words.Words) -> pa.Array:
    """Each text's words, then its pairs of neighbouring words, as two hashed bit sets of 4 to 8 bits a word each."""
    width = 64 << np.ceil(np.log2(np.maximum(found.counts(), 16) / 16)).astype(np.int64)
    ends = 2 * np.cumsum(width)
    inside = found.owner[1:] == found.owner[:-1]
    bits = np.zeros(ends[-1] if len(ends) else 0, bool)
    for half, hashes, owner in ((2, found.hashes, found.owner), (1, words.shingles(found.hashes, 2)[inside], found.owner[1:][inside])):
        bits[(ends - half * width)[owner] + (hashes & (width[owner] - 1).astype(np.uint64)).astype(np.int64)] = True
    offsets = np.concatenate(([0], ends // 8)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(width), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(bits, bitorder="little"))])


def _halved(bits: np.ndarray) -> np.ndarray:
    """The same sets with half as many bits."""
    half = bits.shape[-1] // 2
    return bits[..., :half] | bits[..., half:]


def least_edits(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A lower bound on the word edits between texts, as an edit changes at most one word and two pairs of neighbours."""
    one, others = (x.reshape(*x.shape[:-1], 2, -1) for x in (one, others))
    if one.shape[-1] > others.shape[-1]:
        one = _halved(one)
    elif one.shape[-1] < others.shape[-1]:
        others = _halved(others)
    missing = np.maximum(*(np.bitwise_count(x).sum(-1, dtype=np.int64) for x in (one & ~others, others & ~one)))
    return np.maximum(missing[..., 0], (missing[..., 1] + 1) // 2)


def edit_distance(a: np.ndarray, b: np.ndarray, limit: int) -> int:
    """Word edits between two texts, or ``limit`` + 1 if there are more.

    A column of the usual table of edits is kept as two bit sets: the words of ``a`` at which it
    rises, and those at which it falls. Each word of ``b`` turns it into the next column at once.
    """
    n, m = len(a), len(b)
    if abs(n - m) > limit or n == 0:
        return min(max(n, m), limit + 1)
    spots: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        spots[word] = spots.get(word, 0) | 1 << i
    full, last = (1 << n) - 1, 1 << n - 1
    rises, falls, edits = full, 0, n
    for left, word in zip(range(m - 1, -1, -1), b.tolist()):
        same = spots.get(word, 0)
        level = ((same & rises) + rises ^ rises) | same | falls
        more, less = falls | ~(level | rises) & full, rises & level
        edits += bool(more & last) - bool(less & last)
        if edits - left > limit:  # each word left saves one edit at most
            return limit + 1
        more, less = (more << 1 | 1) & full, less << 1 & full
        rises, falls = less | ~(level | more) & full, more & level
    return edits


def aligned_edits(a: np.ndarray, b: np.ndarray, limit: int) -> int | None:
    """Word edits of an alignment through the words that each text has once, in their common order.

    Only the gaps between those words are aligned, each in its own band, so the work follows
    the number of edits. The result is at least the edit distance and rarely above it. None if the
    texts have too few words in common for any alignment within ``limit``.
    """
    (x, i, p), (y, j, q) = (np.unique(t, return_index=True, return_counts=True) for t in (a, b))
    _, u, v = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    if max(len(a), len(b)) - np.minimum(p[u], q[v]).sum() > limit:
        return None
    once = (p[u] == 1) & (q[v] == 1)
    i, j = i[u[once]], j[v[once]]
    order = np.argsort(i)
    i, j = i[order], j[order]
    if np.any(np.diff(j) < 0):
        i, j = i[chain := rising(j)], j[chain]
    i, j = np.concatenate(([-1], i, [len(a)])), np.concatenate(([-1], j, [len(b)]))
    wide, high = np.diff(i) - 1, np.diff(j) - 1
    even = wide == high
    gap = np.repeat(np.arange(len(wide)), np.where(even, wide, 0))
    step = np.arange(len(gap)) - np.repeat(np.cumsum(np.where(even, wide, 0)) - np.where(even, wide, 0),
                                           np.where(even, wide, 0)) + 1
    edits = np.bincount(gap, a[i[gap] + step] != b[j[gap] + step], len(wide)).astype(np.int64)
    edits[~even] = np.maximum(wide, high)[~even]
    total = int(edits.sum())
    for g in np.flatnonzero((edits > 2) | ~even & (np.minimum(wide, high) > 0)):
        part = slice(i[g] + 1, i[g + 1]), slice(j[g] + 1, j[g + 1])
        total += min(edit_distance(a[part[0]], b[part[1]], min(limit, int(edits[g]))), int(edits[g])) - int(edits[g])
    return min(total, limit + 1)


def rising(values: np.ndarray) -> list[int]:
    """Indices of a longest rising subsequence."""
    tails, at, before = [], [], []
    for i, v in enumerate(values.tolist()):
        k = bisect_left(tails, v)
        before.append(at[k - 1] if k else -1)
        tails[k:k + 1], at[k:k + 1] = [v], [i]
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of words that need no edit, or 0 if below ``least`` or without words."""
    longest = max(len(a), len(b), 1)
    limit = int((1 - least) * longest + 1e-9)
    edits = aligned_edits(a, b, limit)
    if edits is None:
        return 0.0
    if edits > limit:
        edits = edit_distance(a, b, limit)
    return 1 - edits / longest if edits <= limit and len(a) and len(b) else 0.0


def near_copies(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether ``similarity`` is above 0; faster for texts that are nearly as alike as ``least`` asks."""
    longest = max(len(a), len(b))
    if longest > 4096:  # the work of ``edit_distance`` grows with the square of this
        return similarity(a, b, least) > 0
    limit = int((1 - least) * longest + 1e-9)
    return edit_distance(a, b, limit) <= limit


def sketched(docs: DataFrame, k: int, kept: int, tables: int) -> DataFrame:
    """Document id, a 128-bit key of its text (equal texts have equal keys), its sketches, words and ``word_bits``."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.text_blocks(batches, size=BLOCK_BYTES):
            found = words.words_of(block.column("text"))
            made = order_sketches(*text_kmers(found, k), block.num_rows, kept, tables)
            lists = pa.ListArray.from_arrays(np.arange(0, made.size + 1, tables, dtype=np.int32), made.reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("key"), lists, pa.array(found.counts()), word_bits(found)],
                ["doc_id", "key", "sketches", "words", "bits"])

    return texts_by_key(docs).mapInArrow(sketch, "doc_id bigint, key binary, sketches array<bigint>, words bigint, bits binary")


def texts_by_key(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))


def candidate_links(texts: DataFrame) -> DataFrame:
    """Each text with the least text of every sketch bucket it is in."""
    # Sketches of different hash functions differ, as the function's number is hashed too.
    entries = texts.select("key", F.explode("sketches").alias("sketch")).where("sketch != 0")
    buckets = (entries.groupBy("sketch").agg(F.min("key").alias("least"), F.max("key").alias("most"))
               .where("least < most").drop("most"))
    return (entries.join(buckets, "sketch").where("key > least")
            .select(F.col("key").alias("a"), F.col("least").alias("b")).distinct())


def _limit(longest: np.ndarray, least: float) -> np.ndarray:
    return ((1 - least) * longest + 1e-9).astype(np.int64)


def plausible(links: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The links whose texts may be near copies by ``least_edits``."""
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(f"words_{x}").to_numpy() for x in "ab"]
            limit = _limit(np.maximum(*sizes), least)
            good = np.abs(sizes[0] - sizes[1]) <= limit
            for row in np.flatnonzero(good):
                one, other = (np.frombuffer(batch.column(f"bits_{x}")[row].as_buffer(), np.uint64) for x in "ab")
                good[row] = least_edits(one, other) <= limit[row]
            yield batch.select(["a", "b"]).filter(pa.array(good))

    for x in "ab":
        links = links.join(texts.select(F.col("key").alias(x), F.col("words").alias(f"words_{x}"), F.col("bits").alias(f"bits_{x}")), x)
    return links.mapInArrow(keep, "a binary, b binary")


def packed_words(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The words of the texts with these keys in order, as hashes of ``WORD_BYTES`` bytes."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in words.text_blocks(batches, size=BLOCK_BYTES):
            found = words.words_of(block.column("text"))
            data = np.ascontiguousarray(found.hashes.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES])
            offsets = np.concatenate(([0], np.cumsum(found.counts()) * WORD_BYTES)).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), block.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([block.column("key"), packed], ["key", "packed"])

    return first_texts(docs, keys).mapInArrow(pack, "key binary, packed binary")


def _meet_here(marks: np.ndarray, i: int, others: np.ndarray, table: int) -> np.ndarray:
    """Whether ``table`` is the one, of all in which two texts share a sketch, where they are aligned."""
    tables = marks.shape[1]
    turn = marks.sum(axis=1, dtype=np.int64) % tables  # spreads the pairs of a group over its buckets
    order = (np.arange(tables) + turn[others, None] + turn[i]) % tables
    return np.where(marks[others] == marks[i], order, tables).argmin(axis=1) == table


def linked_in_cell(hashes: np.ndarray, sizes: np.ndarray, marks: np.ndarray, table: int, component: np.ndarray,
                   asks: np.ndarray, there: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Near copies among texts, as few links as join all components that have any.

    ``hashes`` are the words of all texts end to end, ``sizes`` their numbers, in rising order. Texts that ask
    are compared with those that are there. A text is aligned only with texts that are not yet in
    its component, and that have enough words in common. ``marks`` are the texts' sketches: a pair that
    meets in several tables is aligned in one of them.
    """
    ends = np.cumsum(sizes)
    begins = ends - sizes
    distinct, spots = np.unique(_numbered(hashes, np.repeat(np.arange(len(sizes)), sizes)), return_inverse=True)
    own, component, found = np.zeros(len(distinct), np.uint8), component.copy(), []
    shortest = np.searchsorted(sizes, sizes - _limit(sizes, least))
    longest = np.searchsorted(sizes - _limit(sizes, least), sizes, "right")
    for i in np.flatnonzero(asks):
        at = slice(shortest[i], longest[i])
        apart = there[at] & (component[at] != component[i])
        if there[i]:  # texts before this one that ask have met it
            apart[:i - at.start] &= ~asks[at.start:i]
        if not apart.any():
            continue
        own[spots[begins[i]:ends[i]]] = 1
        common = np.add.reduceat(own[spots[begins[at.start]:ends[at.stop - 1]]], begins[at] - begins[at.start], dtype=np.int32)
        own[spots[begins[i]:ends[i]]] = 0
        most = np.maximum(sizes[at], sizes[i])
        likely = np.flatnonzero(apart & (most - common <= _limit(most, least)))
        likely = likely[_meet_here(marks, i, at.start + likely, table)]
        for j in at.start + likely[np.argsort((most - common)[likely], kind="stable")]:
            if component[j] != component[i] and near_copies(hashes[begins[i]:ends[i]], hashes[begins[j]:ends[j]], least):
                found.append((i, j))
                component[component == component[j]] = component[i]
    return found


def links_between_components(texts: DataFrame, components: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Links that join all components with near copies in one bucket: at most one for each text there.

    Texts outside the largest component of a bucket meet all texts there. They are aligned where they
    meet, so pairs that are no near copies never leave a task. Large buckets are divided into cells.
    """
    entries = (texts.select("key", "words", F.posexplode("sketches").alias("table", "sketch")).where("sketch != 0")
               .join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key")))
    sizes = entries.groupBy("sketch", "component").agg(F.sum("words").alias("size"))
    buckets = (sizes.groupBy("sketch").agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("n"))
               .where("n > main.size")
               .select("sketch", F.col("main.component").alias("main"), F.ceil((F.col("n") - F.col("main.size")) / CELL[0]).alias("high"),
                       F.ceil(F.col("n") / CELL[1]).alias("wide")))
    met = (entries.join(buckets, "sketch").withColumn("outside", F.col("component") != F.col("main"))
           .withColumn("component", F.xxhash64("component")).drop("main").checkpoint())
    total = met.agg(F.sum(F.col("words") * (F.col("high") + F.col("wide") - 1))).first()[0] or 0
    # The bucket's cells form a table. A text asks in the cells of one row, and is there in those of one column.
    spot = F.xxhash64("key")
    row, column = F.pmod(spot, "high"), F.pmod(F.shiftright(spot, 32), "wide")
    across = F.transform(F.sequence(F.lit(0), F.col("wide") - 1), lambda j: F.struct(
        F.xxhash64("sketch", row, j).alias("cell"), F.lit(True).alias("asks"), (j == column).alias("there")))
    down = F.transform(F.sequence(F.lit(0), F.col("high") - 1), lambda i: F.struct(
        F.xxhash64("sketch", i, column).alias("cell"), (F.col("outside") & (i == row)).alias("asks"), F.lit(True).alias("there")))
    dealt = met.select("key", "table", "component",
                       F.inline(F.when(F.col("outside"), F.concat(F.filter(across, lambda c: ~c["there"]), down)).otherwise(down)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sizes = pc.binary_length(table.column("packed")).to_numpy() // WORD_BYTES
        cell, component, asks, there = (table.column(c).to_numpy() for c in ("cell", "component", "asks", "there"))
        order = np.lexsort((sizes, cell))
        keys, packed, found = table.column("key"), table.column("packed"), []
        marks, tables = table.column("marks").combine_chunks().flatten().to_numpy().reshape(len(order), -1), table.column("table").to_numpy()
        for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            data = np.frombuffer(b"".join(packed.take(pa.array(rows)).to_pylist()), np.uint8).reshape(-1, WORD_BYTES)
            hashes = np.zeros((len(data), 8), np.uint8)
            hashes[:, :WORD_BYTES] = data
            links = linked_in_cell(hashes.view(np.uint64)[:, 0], sizes[rows], marks[rows], tables[rows[0]], component[rows],
                                   asks[rows], there[rows], least)
            found += [sorted((keys[rows[i]].as_py(), keys[rows[j]].as_py())) for i, j in links]
        return pa.table({"a": pa.array([a for _, a in found], pa.binary()), "b": pa.array([b for b, _ in found], pa.binary())})

    groups = int(total) // (2 * CELL[0]) + 1
    marks = F.transform("sketches", lambda s: F.shiftright(s, 32).cast("int"))
    return (dealt.join(packed_words(docs, met.select("key").distinct()), "key").join(texts.select("key", marks.alias("marks")), "key")
            .groupBy(F.pmod("cell", F.lit(groups)).alias("group")).applyInArrow(compare, "a binary, b binary").distinct())


def _pair_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return words.text_blocks(words.text_blocks(batches, "text_a", BLOCK_BYTES), "text_b", BLOCK_BYTES)


def first_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row with ``key`` and ``text`` for each of these keys."""
    return texts_by_key(docs).join(keys, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))


def with_texts(links: DataFrame, docs: DataFrame) -> DataFrame:
    """The links with ``text_a`` and ``text_b``.

    A large group links all its texts to one. That text is copied to as many parts as a shuffle
    has, at most once for each link, so that the group is handled by many tasks.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = first_texts(docs, ends)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = links.select("a", "b").withColumn("part", F.pmod(F.xxhash64("a"), F.lit(parts)))
    others = (dealt.select("b", "part").distinct()
              .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"))
    return dealt.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a").join(others, ["b", "part"])


def verified(links: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The links whose texts align with at least ``least`` similarity; adds ``similarity``."""
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _pair_blocks(batches):
            one, other = words.words_of(block.column("text_a")), words.words_of(block.column("text_b"))
            cuts = [np.cumsum(x.counts())[:-1] for x in (one, other)]
            pairs = zip(np.split(one.hashes, cuts[0]), np.split(other.hashes, cuts[1]))
            found = np.array([similarity(x, y, least) for x, y in pairs])
            keep = pa.array(found > 0)
            yield pa.RecordBatch.from_arrays(
                [block.column("a").filter(keep), block.column("b").filter(keep), pa.array(found[found > 0])],
                ["a", "b", "similarity"])

    return with_texts(links, docs).mapInArrow(align, "a binary, b binary, similarity double")


def _components(rows: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The component of each text that has near copies; ``rows`` are those of ``sketched``."""
    texts = rows.groupBy("key").agg(*(F.first(c).alias(c) for c in ("sketches", "words", "bits"))).checkpoint()
    tried = plausible(candidate_links(texts), texts, least).checkpoint()
    components = connected_components(verified(tried, docs, least).select("a", "b").checkpoint())
    found = links_between_components(texts, components, docs, least).checkpoint()
    return components if found.isEmpty() else connected_components(components.toDF("a", "b").unionByName(found))


def _classes(docs: DataFrame, least: float, k: int, kept: int, tables: int) -> tuple[DataFrame, DataFrame]:
    """Rows by text key, and each text's component with its first ``doc_id`` and number of copies."""
    ensure_context_checkpoint(docs.sparkSession)
    with shuffles_released(docs.sparkSession):
        rows = sketched(docs, k, kept, tables).checkpoint()
        components = _components(rows, docs, least)
    member = (rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
              .join(components.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    return rows.select("doc_id", "key"), member


def near_duplicates(docs: DataFrame, least: float = 0.8, k: int = 5, kept: int = 2, tables: int = 40) -> DataFrame:
    """One row per document with its class: the least ``doc_id`` among its copies and near copies.

    Texts are near copies when at most a share of 1 - ``least`` of their words differs after
    alignment (letters' case and punctuation aside), directly or over other copies. Sketches
    hold ``kept`` of a text's runs of ``k`` words, for ``tables`` hash functions. Null texts
    count as empty, and texts without words match only equal texts. Rows with a null or repeated
    ``doc_id`` keep their row; other columns are ignored. ``class_size`` counts rows.
    """
    rows, member = _classes(docs, least, k, kept, tables)
    classes = member.groupBy("component").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    # A class may hold a third of all texts, so its row is copied to the parts that its texts are dealt to.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = member.select("key", "component", F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))
    named = dealt.join(dealt.select("component", "part").distinct().join(classes, "component"), ["component", "part"])
    return rows.join(named, "key").select("doc_id", "class_id", "class_size")


def without_near_duplicates(docs: DataFrame, least: float = 0.8, k: int = 5, kept: int = 2,
                            tables: int = 40) -> DataFrame:
    """One document of each class of ``near_duplicates``, that with the least ``doc_id``, with its columns as they are."""
    _, member = _classes(docs, least, k, kept, tables)
    stay = member.groupBy("component").agg(F.min(F.struct("first_id", "key")).alias("stays")).select("stays.*")
    # The columns travel as one, so their names can't clash with those used here.
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("id"),
                        F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))).alias("text_key"))
    same = (keyed["text_key"] == stay["key"]) & keyed["id"].eqNullSafe(stay["first_id"])
    # A row that is repeated as a whole stays once.
    return keyed.join(stay, same).dropDuplicates(["key", "first_id"]).select("doc.*")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
