"""Near-duplicate classes against an alignment of all pairs, and recall on edited copies."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from changeflow.llm import near_dedup, words


def word_edits(a, b):
    """Levenshtein distance over words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(draw, text, share):
    out = list(text)
    for i in draw.sample(range(len(out)), int(share * len(out))):
        out[i] = f"new{draw.randrange(10**9)}"
    return out


def test_alignment_never_rejects_a_near_copy():
    draw = random.Random(8)
    for _ in range(300):
        a = [draw.randrange(12) for _ in range(draw.randrange(20, 60))]
        b = list(a)
        for _ in range(draw.randrange(12)):  # moved blocks, repeats and losses
            at, to = draw.randrange(len(b)), draw.randrange(len(b))
            b.insert(to, b.pop(at)) if draw.random() < 0.5 else b.insert(at, draw.randrange(12))
        x, y = (np.array(t, np.uint64) * np.uint64(0x9E3779B97F4A7C15) for t in (a, b))
        want = 1 - word_edits(a, b) / max(len(a), len(b))
        assert (near_dedup.similarity(x, y, 0.8) > 0) == (want >= 0.8 - 1e-9)


def test_bound_counts_every_word_of_a_replaced_passage():
    text = [f"w{i}" for i in range(200)]
    other = text[:80] + [f"new{i}" for i in range(60)] + text[140:]
    one, two = (np.frombuffer(b, np.uint64) for b in near_dedup.word_bits(words.words_of(pa.array([" ".join(text), " ".join(other)]))).to_pylist())
    assert 40 < near_dedup.least_edits(one, two) <= word_edits(text, other) == 60


def test_classes_equal_an_alignment_of_all_pairs(spark):
    """Made-up texts: families of edited copies, half of them with the same long template."""
    draw = random.Random(6)
    template = [f"form{i}" for i in range(60)]
    texts = []
    for family in range(60):
        own = [f"f{family}w{draw.randrange(500)}" for _ in range(100 if family % 2 else 50)]
        if family % 2 == 0:
            own = template + own
        texts += [own] + [edited(draw, own, draw.choice([0.02, 0.05, 0.1])) for _ in range(draw.randrange(4))]
    draw.shuffle(texts)
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            if len(set(texts[i]) & set(texts[j])) > 70 and word_edits(texts[i], texts[j]) <= 0.2 * max(len(texts[i]), len(texts[j])):
                one, other = sorted((root(i), root(j)))
                parent[other] = one
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(rows).collect()}
    assert got == {i: root(i) for i in range(len(texts))}


def test_most_pairs_with_many_edits_are_found(spark):
    draw = random.Random(7)
    rows = []
    for n in range(200):
        text = [f"t{n}w{i}" for i in range(200)]
        rows += [(2 * n, " ".join(text)), (2 * n + 1, " ".join(edited(draw, text, 0.15)))]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert sum(got[2 * n + 1] == 2 * n for n in range(200)) >= 180


def test_all_near_copies_of_a_bucket_meet(spark):
    """Made-up texts: pairs of near copies that all hold one template, with a single sketch each."""
    draw = random.Random(9)
    template = [f"form{i}" for i in range(120)]
    rows = []
    for n in range(150):
        own = [f"p{n}w{i}" for i in range(60)]
        rows += [(2 * n, " ".join(template + own)), (2 * n + 1, " ".join(template + edited(draw, own, 0.3)))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    bucket = {r.doc_id: r.sketches[0] for r in near_dedup.sketched(docs, 5, 1, 1).select("doc_id", "sketches").collect()}
    together = [n for n in range(150) if bucket[2 * n] == bucket[2 * n + 1]]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs, kept=1, tables=1).collect()}
    assert len(together) > 50
    assert [n for n in together if got[2 * n + 1] != 2 * n] == []
    assert len({got[2 * n] for n in range(150)}) == 150


def test_links_of_a_large_group_grow_with_its_texts(spark):
    """Made-up texts: edits of one text, most pairs of which differ slightly more than near copies do."""
    draw = random.Random(10)
    base = [f"w{i}" for i in range(200)]
    texts = [edited(draw, base, draw.choice([0.09, 0.11, 0.13])) for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    rows = near_dedup.sketched(docs, 5, 1, 1).checkpoint()
    alone = spark.createDataFrame([], "node binary, component binary")
    links = near_dedup.links_between_components(rows, alone, docs, 0.8).collect()
    made = rows.collect()
    hashes = [words.words_of(pa.array([" ".join(texts[r.doc_id])])).hashes for r in made]

    def groups(pairs):
        group = {r.key: r.key for r in made}
        for a, b in pairs:
            group = {key: group[a] if own == group[b] else own for key, own in group.items()} if group[a] != group[b] else group
        return {frozenset(k for k in group if group[k] == own) for own in group.values()}
    together = [(i, j) for i in range(150) for j in range(i) if made[i].sketches == made[j].sketches]
    near = [(made[i].key, made[j].key) for i, j in together if near_dedup.edit_distance(hashes[i], hashes[j], 40) <= 40]
    assert groups(near) == groups((r.a, r.b) for r in links)
    assert len(links) < 150 < len(near) < len(together)


def test_a_task_sketches_texts_in_little_memory():
    texts = pa.array([" ".join(f"t{n}w{i}" for i in range(400)) for n in range(1500)])
    tracemalloc.start()
    for block in words.text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])], size=near_dedup.BLOCK_BYTES):
        found = words.words_of(block.column("text"))
        near_dedup.order_sketches(*near_dedup.text_kmers(found, 5), block.num_rows, 2, 40)
        near_dedup.word_bits(found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
