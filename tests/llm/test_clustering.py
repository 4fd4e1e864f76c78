"""Clusters against k-means over all vectors in plain integers, and the curve and boxes on their own."""

from __future__ import annotations

from hashlib import sha256
from itertools import product

import numpy as np

from changeflow.llm import clustering


def by_hand(rows, k, rounds, length, scale):
    kept = [(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and np.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    inertia = sum(d for d, _ in found)
    return sorted((i, n, d, sum(e for e, m in found if m == n), inertia,
                   sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for (i, _), (d, n) in zip(kept, found))


def test_equals_plain_k_means(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(5, 6)) * 3
    rows = [(i, (centres[i % 5] + draw.normal(size=6) * (0.1 if i % 3 else 2)).tolist()) for i in range(3000)]
    rows += [rows[7]] * 40 + [(i, [0.25] * 6) for i in range(5000, 5900)]
    rows += [(9001, None), (9002, [1.0] * 5), (9003, [1.0] * 5 + [None]), (9004, [1.0] * 5 + [float("nan")]), (9005, [])]
    table = spark.createDataFrame([(i, v, 1, "clash") for i, v in rows],
                                  "vec_id bigint, embedding array<double>, cluster int, vector string").repartition(6)
    for k, rounds in ((8, 10), (3, 1)):
        got = clustering.clusters(table, k, rounds, length=6)
        assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, k, rounds, 6, 1024)


def test_few_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    assert clustering.clusters(spark.createDataFrame([], schema)).collect() == []
    two = [(1, [0.5] * 64), (2, [0.5] * 64)]
    assert sorted(tuple(r) for r in clustering.clusters(spark.createDataFrame(two, schema)).collect()) == by_hand(two, 8, 10, 64, 1024)


def test_curve_visits_every_cell_step_by_step():
    for axes, bits in ((2, 4), (3, 3)):
        cells = np.array(list(product(range(1 << bits), repeat=axes)))
        keys = clustering.hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    draw = np.random.default_rng(2)
    alone = 0
    for _ in range(200):
        centroids = draw.normal(size=(8, 5)) * 100
        points = draw.normal(size=(50, 5)) * draw.choice([1, 10, 60]) + draw.normal(size=5) * 80
        able = clustering.candidates(points.min(0), points.max(0), centroids)
        best = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        assert set(best) <= set(able)
        alone += len(able) == 1
    assert alone > 50
