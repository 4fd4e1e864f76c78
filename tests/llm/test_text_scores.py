"""The language model behind text scores: its restaurants, its seating, and its division into parts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import lm_scoring

FIXED = "doc_id bigint, text string"


def _held(rows):
    return {r.doc_id: r.score for r in rows.where("held_out").collect()}


@pytest.mark.parametrize("part_bytes", [1 << 24, 1 << 13])
def test_every_context_has_its_own_words(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(lm_scoring, "PART_BYTES", part_bytes)
    texts = [f"left{i} right{i}" for i in range(4000)]
    strange = [f"left{i} right{i + 1}" for i in range(20)]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts * 5 + texts[:20] + strange)], FIXED)
    scores = _held(lm_scoring.score_texts(docs, F.col("doc_id") >= 20_000))
    # The first word is one of 4,000. The other two tokens always follow theirs: with one to three tables
    # of five customers, each has a probability of 0.43 to 0.7.
    usual = np.array([scores[20_000 + i] for i in range(20)])
    assert np.all(np.abs(usual + np.log10(4000)) < 2 * -np.log10(0.43) + 0.1)
    assert all(scores[20_020 + i] < usual[i] - 2 for i in range(20))


def test_parts_do_not_change_the_model(spark, monkeypatch):
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{w}" for w in draw.zipf(1.4, 30) % 500) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), FIXED)
    whole = _held(lm_scoring.score_texts(docs, F.col("doc_id") % 10 == 0))
    monkeypatch.setattr(lm_scoring, "PART_BYTES", 1 << 13)
    divided = _held(lm_scoring.score_texts(docs, F.col("doc_id") % 10 == 0))
    assert len(whole) == 60 and all(divided[i] == pytest.approx(s, rel=0.03) for i, s in whole.items())


@pytest.mark.parametrize(("customers", "weight"), [(12, 1.0), (300, 0.02), (300, 4.0), (1500, 40.0)])
def test_seating_is_that_of_customers_one_by_one(customers, weight):
    draw, rows = np.random.default_rng(3), 20_000
    tables = np.ones(rows)
    for seated in range(1, customers):
        tables += draw.random(rows) * (weight + seated - 0.8 * tables) < weight
    found = lm_scoring.seat(np.full(rows, customers), np.full(rows, weight), 0.8, draw)
    assert found.mean() == pytest.approx(tables.mean(), rel=0.02)
    assert found.std() == pytest.approx(tables.std(), rel=0.05)
