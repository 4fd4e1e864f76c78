"""History and reports against brute-force versions on rows the tests build."""

from __future__ import annotations

import math
import random

import pytest

from changeflow.operators import history, metrics


def exact_quantile(values, q):
    """The smallest value with at least q*n values at or below it."""
    s = sorted(values)
    k = max(1, math.ceil(q * len(s) - 1e-12))
    return s[k - 1]


@pytest.mark.parametrize("seed", [3, 4])
def test_quantiles_within_relative_error(spark, seed):
    rng = random.Random(seed)
    rows = []
    for g in ("a", "hot"):
        n = 3000 if g == "hot" else 200
        for _ in range(n):
            # Mostly sub-second lags with a long tail of hours and days, some zero and negative.
            v = rng.choice([rng.expovariate(1 / 400), rng.expovariate(1 / 3.6e6), 0.0, -rng.random() * 50])
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    got = {r.g: r for r in metrics.quantiles_relative(df, ["g"], "v", [0.5, 0.95, 0.99]).collect()}
    for g in ("a", "hot"):
        vals = [v for gg, v in rows if gg == g]
        assert got[g].n == len(vals)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            want = exact_quantile(vals, q)
            have = getattr(got[g], name)
            assert abs(have - want) <= 0.02 * abs(want) + 1e-9, (g, q, have, want)


def walk(edges, start):
    """Brute force: follow the latest later edge from each reached key."""
    out_of = {}
    for s, d, q in edges:
        out_of.setdefault(s, []).append((q, d))
    q0, cur = max(out_of[start])
    hops, last = 1, q0
    while True:
        later = [(q, d) for q, d in out_of.get(cur, []) if q > last]
        if not later:
            return cur, hops
        last, cur = max(later)
        hops += 1


def test_key_change_chains_equal_brute_force(spark):
    rng = random.Random(5)
    edges = set()
    while len(edges) < 60:
        edges.add((rng.randrange(20), rng.randrange(20), rng.randrange(1000)))
    edges = [e for e in edges if e[0] != e[1]]
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT, seq BIGINT")
    got = {r.original_id: (r.final_id, r.hops) for r in history.key_change_chains(df).collect()}
    want = {s: walk(edges, s) for s in {e[0] for e in edges}}
    assert got == want


def test_net_changes_classify_inserts_deletes_updates(spark):
    # Key 1 updated, 2 deleted, 3 inserted, 4 changed and changed back, 5 untouched.
    rows = [
        (1, "a", "UPSERT", 1, "r", 0), (2, "b", "UPSERT", 2, "r", 0), (4, "d", "UPSERT", 3, "r", 0),
        (5, "e", "UPSERT", 4, "r", 0),
        (1, "a2", "UPSERT", 10, "u", 150), (2, None, "DELETE", 11, "d", 160), (3, "c", "UPSERT", 12, "c", 170),
        (4, "x", "UPSERT", 13, "u", 180), (4, "d", "UPSERT", 14, "u", 190), (1, "late", "UPSERT", 15, "u", 900),
    ]
    df = spark.createDataFrame(rows, "id BIGINT, v STRING, _op STRING, _seq BIGINT, _src_op STRING, _ts_ms BIGINT")
    got = dict(history.net_changes_between(df, ["id"], 100, 500).collect())
    assert got == {1: "updated", 2: "deleted", 3: "inserted"}


def test_top_keys_rank_ties_by_name(spark):
    rows = [(s, "shop", "t", k, "UPSERT", "c", True) for s, k in enumerate(["b", "a", "a", "c", "b", "z"])]
    df = spark.createDataFrame(rows, "log_seq BIGINT, src_db STRING, src_table STRING, pk STRING, _op STRING, "
                                     "op STRING, keyed BOOLEAN")
    got = [(r.rank, r.pk, r.changes) for r in metrics.top_keys(df, 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
