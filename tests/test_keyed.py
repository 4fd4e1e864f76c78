"""Keyed writes against a row-at-a-time dictionary model.

Changes are generated at random (hot keys included), applied by Spark in any order and
partitioning, and compared with replaying them one by one in position order.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from changeflow.operators import keyed

SCHEMA = "k INT, v STRING, n INT, _op STRING, _seq BIGINT"


def random_changes(rng: random.Random, n: int, keys: int):
    seqs = rng.sample(range(1, 10 * n), n)
    out = []
    for s in seqs:
        k = 0 if rng.random() < 0.3 else rng.randrange(keys)   # key 0 is hot
        op = "DELETE" if rng.random() < 0.25 else "UPSERT"
        v = None if rng.random() < 0.1 else f"v{s}"
        out.append((k, v, rng.randrange(100), op, s))
    return out


def replay(target: dict, changes):
    state = dict(target)
    for k, v, n, op, _s in sorted(changes, key=lambda c: c[4]):
        if op == "UPSERT":
            state[k] = (v, n)
        else:
            state.pop(k, None)
    return state


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("parts", [1, 5])
def test_apply_changelog_equals_replay(spark, seed, parts):
    rng = random.Random(seed)
    changes = random_changes(rng, 300, 40)
    target_rows = {k: (f"t{k}", k) for k in range(0, 60, 2)}
    t = spark.createDataFrame([(k, v, n) for k, (v, n) in target_rows.items()], "k INT, v STRING, n INT")
    c = spark.createDataFrame(rng.sample(changes, len(changes)), SCHEMA).repartition(parts)
    got = {r.k: (r.v, r.n) for r in keyed.apply_changelog(t, c, ["k"]).collect()}
    assert got == replay(target_rows, changes)


def test_compaction_keeps_tombstones_and_keyless_rows(spark):
    c = spark.createDataFrame([(1, "a", 1, "UPSERT", 1), (1, None, None, "DELETE", 2), (2, "b", 2, "UPSERT", 3)],
                              SCHEMA)
    last = {r.k: r._op for r in keyed.compact_changes(c, ["k"]).collect()}
    assert last == {1: "DELETE", 2: "UPSERT"}
    assert keyed.compact_changes(c, []).count() == 3


def test_upsert_columns_keeps_undeclared_values_and_defaults_new_keys(spark):
    t = spark.createDataFrame([(1, "keep", 5)], "k INT, v STRING, n INT")
    rows = spark.createDataFrame([(1, 9, 10), (2, 7, 11), (2, None, 12)], "k INT, n INT, _seq BIGINT")
    got = {r.k: (r.v, r.n) for r in keyed.upsert_columns(t, rows, ["k"], ["k", "n"], {"v": "dflt"}).collect()}
    # The declared column takes the last value, null included; undeclared ones keep or default.
    assert got == {1: ("keep", 9), 2: ("dflt", None)}


def test_insert_if_absent_and_delete_by_key(spark):
    t = spark.createDataFrame([("a", 1), ("b", 2)], "s STRING, w INT")
    rows = spark.createDataFrame([("a", 1), ("c", 3), ("c", 3), ("A", 1)], "s STRING, w INT")
    assert sorted(map(tuple, keyed.insert_if_absent(t, rows).collect())) == [("A", 1), ("a", 1), ("b", 2), ("c", 3)]
    deletes = spark.createDataFrame([("a", 99), ("zz", 0)], "s STRING, other INT")
    assert [tuple(r) for r in keyed.delete_by_key(t, deletes, ["s"]).collect()] == [("b", 2)]


def test_append_is_idempotent_on_replayed_positions_and_refuses_deletes(spark):
    c = spark.createDataFrame([(1, "x", 1, "UPSERT", 1), (1, "x", 1, "UPSERT", 1), (1, "x", 1, "UPSERT", 2)], SCHEMA)
    assert keyed.append_rows(None, c).count() == 2
    bad = c.withColumn("_op", F.lit("DELETE"))
    with pytest.raises(Exception):
        keyed.append_rows(None, bad).collect()
