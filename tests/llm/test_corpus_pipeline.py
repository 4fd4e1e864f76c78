"""The stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import corpus_pipeline

# Columns with the names that the stages use themselves.
CLASHES = ("score", "rejected", "lang_pred", "key", "first_id", "text_key", "row", "matched", "spans", "found_in", "doc")


def test_filtering_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    # Words, a key and a benchmark item made up for this test.
    item = " ".join(f"item{chr(97 + i)}" for i in range(26))
    prose = [" ".join(f"the {chr(97 + (i * 7 + j * j) % 26)}{chr(97 + (i + j) % 26)}ord{chr(97 + i)}" for j in range(60))
             for i in range(12)]
    texts = [*prose, prose[3], f"{prose[4]} more", f"{prose[5]} {item} the end {' '.join(prose[6].split()[:20])}",
             f"{prose[7][::-1]} password=a1b2c3d4e5f6g7h8 end", "", None]
    rows = [(i, t, "en", "web", len(t or ""), *(f"{c}{i}" for c in CLASHES)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                 + ", ".join(f"{c} string" for c in CLASHES))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == names
    kept = {r.doc_id: r for r in docs.collect()}
    assert sorted(kept) == [*range(12), 15]
    assert all(kept[i][c] == f"{c}{i}" for i in kept for c in CLASHES)
    assert kept[15].text.endswith("password=[SECRET] end") and kept[15].n_chars == len(kept[15].text)
    assert all(kept[i].text == texts[i] for i in range(12))
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select("doc_id").distinct().count() == len(kept)
