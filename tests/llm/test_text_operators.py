"""The text operators against the tokenizer library, brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm import (bpe, decontamination, language_id, lm_scoring, near_dedup, packing, secret_scan, sharding,
                            token_counts, topk, warc)

# Rows made up for these tests: prose, odd white space, special strings, empty and null texts, repeats.
PROSE = " ".join(f"w{i * i % 97} and the x{i}" for i in range(120))
TEXTS = [PROSE, PROSE, PROSE.replace("x7 ", "y7 "), "a  b\n\n c ", "<|endoftext|> it's  12 ᾈ \x1c Z\x85", "", None,
         "aaaa" * 900, " ".join(f"other{i}" for i in range(2500)), "Grüße, große Straße"]
SCHEMA = "doc_id bigint, text string, score double, row string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0.5, "clash", "en") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, empty):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert got[i] == (len((text or "").encode()), n, n > 512)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_places_every_id_once(docs, empty):
    path = bpe.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, capacity=256, piece=64).collect()
    for i, text in enumerate(TEXTS[1:], 1):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        for r in pieces:
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for sequence in {r.sequence_id for r in rows}:
        filled = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == filled
            filled += r.length
        assert filled <= 256
    assert packing.pack(empty, path).count() == 0


def test_edit_distance_equals_the_full_table():
    draw = np.random.default_rng(3)
    for _ in range(200):
        a, b = (draw.integers(0, 4, draw.integers(0, 20)).astype(np.uint64) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + int(x != y)))
            row = new
        assert near_dedup.edit_distance(a, b, 40) == row[-1]


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(TEXTS))] == [0, 0, 0, 3, 4, 5, 5, 7, 8, 9]
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 8
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_copies_that_share_a_licence_with_other_texts(spark):
    # Texts made up for this test: all hold one licence of 175 words; each second text is a near copy of the one before.
    licence = " ".join(f"licence{i}" for i in range(175))
    own = [[f"own{n}x{i}" for i in range(75)] for n in range(150)]
    texts = [f"{licence} {' '.join(o)}" for o in own] + [f"{licence} {' '.join(o[:70])} last{n}" for n, o in enumerate(own)]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i % 150 for i in range(300)}


def test_shards_are_even_and_gapless(spark, docs, empty):
    many = docs.crossJoin(spark.range(40)).withColumn("doc_id", F.col("doc_id") * 40 + F.col("id"))
    rows = sharding.shard_by_size(many, 4).collect()
    assert len(rows) == many.count()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    for shard in sizes:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_size(empty).count() == 0


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = np.round(draw.normal(size=(300, 8)), 1).astype(float)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_products(table, F.col("vec_id") % 20 == 0, 5).collect()}
    whole = np.floor(vectors * 64)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [got[q, n] for n in range(1, 6)] == [(i, int(scores[i])) for i in best]
    assert topk.top_products(table.where("vec_id > 900"), F.lit(True)).count() == 0


def test_text_scores(docs, empty):
    rows = lm_scoring.score_texts(docs.where("doc_id is not null"), F.col("doc_id") == 2).collect()
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i in (0, *range(len(TEXTS))) if i != 2 for w in tokens[i])
    total, known = sum(counts.values()), len(counts)
    for r in rows:
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens, r.held_out) == (len(tokens[r.doc_id]), total, r.doc_id == 2)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id]) and r.base_score == pytest.approx(base)
    held = next(r for r in rows if r.held_out)
    assert held.score > held.base_score
    assert lm_scoring.score_texts(empty, F.lit(False)).count() == 0


def test_warc_round_trip(spark, tmp_path):
    page = "<p>" + "x" * 1000
    pages = spark.createDataFrame([(1, "http://a/\n", page, 0), (5, None, page, 0), (3, "u", "short", 0), (4, "u", "short", 0),
                                   (6, "v", None, 0), (None, "w", page, 0)], "page_id int, url string, html string, digest int")
    folder = (tmp_path / "archives").as_uri()
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 5), 5: ("response", None), 3: ("response", None), 4: ("response", None), 6: ("response", None),
        None: ("revisit", 5)}
    assert rows[5].payload.decode() == page and rows[1].payload_bytes == len(page) and rows[6].payload_bytes == 0


def test_languages_of_held_out_documents(spark, sf, empty):
    stored = spark.read.parquet(f"{sf}/documents.parquet")
    found = language_id.document_languages(spark, sf).where("held_out").join(stored.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    assert language_id.identify(empty, language_id.fit(empty)).count() == 0


def test_secrets_are_masked(spark, empty):
    # Keys and numbers made up for this test.
    texts = [f"note {i} password=a1b2c3d4e5f6{i:04d} end" for i in range(30)] + [f"card 41111111{i:08d} end" for i in range(30)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate([*texts, "", None])], "doc_id int, text string, n_chars int")
    found = secret_scan.find_secrets(docs).collect()
    assert {r.doc_id for r in found} == set(range(30))
    assert all(texts[r.doc_id][r.start:r.start + r.length].startswith("a1b2") for r in found)
    masked = {r.doc_id: r for r in secret_scan.without_secrets(docs).collect()}
    assert masked[3].text == "note 3 password=[SECRET] end" and masked[3].n_chars == len(masked[3].text)
    assert masked[40].text == texts[40] and masked[61].text is None
    assert secret_scan.find_secrets(empty).count() == 0


def test_rare_secrets_are_learned_among_many_numbers(spark):
    # Keys and numbers made up for this test.
    texts = [f"number 41111111{i:08d} end" for i in range(3000)] + [f"password=a1b2c3d4e5f6{i:04d} end" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id for r in secret_scan.find_secrets(docs, sample=30).collect()} == set(range(3000, 3020))


def test_dictionary_counts_the_words_of_all_documents(spark):
    docs = spark.createDataFrame([(i, "common " + "rare " * (i == 2999) * 9000) for i in range(3000)], "doc_id int, text string")
    assert secret_scan.dictionary(docs, size=1) == ["rare"]


def test_assigned_values_of_any_characters_are_candidates(spark):
    # Passwords made up for this test.
    texts = ['password="correct-horse-battery" end', "pwd: p@ss!w0rd, end", "secret = 'two words'", "no secret here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: (r.value, texts[r.doc_id][r.start:]) for r in secret_scan.candidates(docs).collect()}
    assert {i: v for i, (v, _) in found.items()} == {0: "correct-horse-battery", 1: "p@ss!w0rd", 2: "two words"}
    assert all(rest.startswith(v) for v, rest in found.values())


def test_edited_benchmark_copies_in_many_documents(spark):
    item = [f"item{i}" for i in range(38)]
    edited = " ".join("changed" if i in (5, 13, 21, 29) else w for i, w in enumerate(item))
    docs = spark.createDataFrame([(i, " ".join(item) if i < 2 else f"{edited} end{i}") for i in range(102)], "doc_id int, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    assert {r.doc_id for r in decontamination.benchmark_matches(docs, items).collect()} == set(range(102))


def test_benchmark_copies(spark, docs, empty):
    item = " ".join(f"item{i}" for i in range(30))
    edited = " ".join(w for i, w in enumerate(item.split()) if i % 9)
    more = spark.createDataFrame([(100, f"before {item} after"), (101, f"{PROSE} {edited}"), (102, "item1 item2 item3 item4 item5")],
                                 "doc_id int, text string").unionByName(docs.select("doc_id", "text"))
    items = spark.createDataFrame([(7, item), (8, "and the"), (9, None)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.benchmark_matches(more, items).collect()}
    assert set(got) == {(100, 7), (101, 7)} and got[100, 7] == 1.0
    assert decontamination.without_benchmark(more, items).count() == more.count() - 2
    assert decontamination.benchmark_matches(empty, items).count() == 0
