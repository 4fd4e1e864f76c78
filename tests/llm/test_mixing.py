"""Mixing: targets by hand, sums to the word, and the same mix on every run."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from changeflow.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    draw = np.random.default_rng(4)
    rows = [(i, " ".join(["w"] * int(draw.integers(0, 40))), draw.choice(["a", "b", "c", "é", "z"], p=[.5, .2, .1, .1, .1]).item(), 7)
            for i in range(3000)]
    rows += [(5000, " long \t text " * 4000, "b", 1), (5001, None, None, 1), (5002, "null source", None, 1), (5003, "", "empty", 1),
             (5004, "x", "one", 1), rows[3], rows[3]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, shard int")


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_targets_are_reshared_until_none_is_above_its_limit():
    got = mixing.source_targets({"b": 100, "a": 10, None: 40, "c": 50}, (3, 1, 2), 1.5, 2)
    # a is full at 20, then null and c share with b: 280 left for weights 1, 2 and 3.
    assert got == pytest.approx({"a": 20, "b": 280 - 180, "c": 100, None: 80})
    assert mixing.source_targets({}, (1,), 1.5, 2) == {}


def test_each_source_gives_its_target(docs):
    rows = [r.asDict(recursive=True) for r in mixing.drawn(docs, blocks=64).collect()]
    assert Counter(r["doc"]["doc_id"] for r in rows) == Counter(r.doc_id for r in docs.collect())
    sizes, taken, target, shards = Counter(), Counter(), {}, Counter()
    for r in rows:
        own = sum(d["words"] for d in r["draws"])
        assert r["size"] == words(r["doc"]["text"]) and 0 <= own <= 2 * r["size"]
        source = r["doc"]["source"]
        sizes[source] += r["size"]
        taken[source] += own
        target[source] = r["target"]
        shards.update({d["shard"]: d["words"] for d in r["draws"]})
    assert all(r["source_size"] == sizes[r["doc"]["source"]] for r in rows)
    assert target == pytest.approx(mixing.source_targets(dict(sizes), (3, 1, 2), 1.5, 2))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert set(shards) == set(range(16))


def test_the_mix_has_the_words_drawn_and_agrees_on_every_run(docs):
    once = [tuple(r) for r in mixing.mixed(docs, blocks=64).collect()]
    again = [tuple(r) for r in mixing.mixed(docs.repartition(3), blocks=64).collect()]
    assert Counter(once) == Counter(again)
    drawn = mixing.drawn(docs, blocks=64).collect()
    assert sum(words(r[1]) for r in once) == sum(d.words for r in drawn for d in r.draws)


def test_draws_are_split_evenly():
    quotas = np.array([1000, 10, 0, 501])
    dealt = mixing.split_among(quotas, 7, np.random.default_rng(1))
    assert (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 2


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.drawn(empty).count() == 0 and mixing.mixed(empty).count() == 0
