"""Clusters against a plain computation with Python integers."""

import hashlib
import math
import random

import numpy as np

from flowmetrics.llm import centroids as ce
from flowmetrics.llm.vectors import whole_vectors


def plain_clusters(rows, clusters, rounds):
    """rows: (vec_id, integer vector)."""

    def squared(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(v):
        return min((squared(v, c), j) for j, c in enumerate(centers))

    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in rows[:clusters]]
    for _ in range(rounds):
        groups = [[] for _ in centers]
        for _, v in rows:
            groups[nearest(v)[1]].append(v)
        centers = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centers)]
    found = [(i, *nearest(v)[::-1]) for i, v in rows]
    inertia = [sum(d for _, k, d in found if k == j) for j in range(len(centers))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((i, j, d, inertia[j], sum(inertia), digest[j]) for i, j, d in found)


def test_clusters_equal_a_plain_computation(spark):
    rng = random.Random(4)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centers)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(40)]  # copies
    rows += [(7, rows[1][1]), (7, rows[1][1]), (8, [0.0] * 6), (-5, [-1e3] * 6)]
    unusable = [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None])]
    unusable += [(904, [float("nan")] + [0.0] * 5), (905, [float("-inf")] + [0.0] * 5)]
    table = spark.createDataFrame([(*r, "x") for r in rows + unusable], "vec_id long, embedding array<double>, cluster string")
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    for clusters, rounds in ((5, 6), (8, 0), (1, 2)):
        got = ce.clustered(whole_vectors(table, 1024, 6), clusters, rounds)
        assert sorted(map(tuple, got.collect())) == plain_clusters(whole, clusters, rounds)


def test_few_equal_or_missing_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert ce.clustered(whole_vectors(spark.createDataFrame([(1, None)], schema), 1024)).collect() == []
    rows = [(i, [0.5, 0.25]) for i in range(3)]
    got = ce.clustered(whole_vectors(spark.createDataFrame(rows, schema), 1024, 2)).collect()
    assert sorted(map(tuple, got)) == plain_clusters([(i, [512, 256]) for i, _ in rows], 8, 10)
    some = spark.createDataFrame([(None, [1.0, 2.0]), (2, [3.0, 4.0])], schema)
    assert sorted(r["cluster"] for r in ce.clustered(whole_vectors(some, 1024)).collect()) == [0, 1]


def test_bounds_hold_and_discard(spark):
    rng = np.random.default_rng(1)
    near = rng.integers(-(2**20), 2**20, (6, 8))
    vectors = near[rng.integers(0, 6, 500)] + rng.integers(-9_000, 9_000, (500, 8))
    pivots = near + rng.integers(-500, 500, near.shape)
    to_pivots = np.stack([ce.squared_distances(vectors, p) for p in pivots], axis=1)
    exact = np.stack([ce.squared_distances(vectors, c) for c in near], axis=1)
    bounds = ce.Assigner(near, pivots).bounds(to_pivots)
    assert (bounds <= exact).all()
    assert (bounds > exact.min(axis=1, keepdims=True)).mean() > 0.8  # most centroids need no measuring
    same = ce.Assigner(near, near).bounds(exact)
    assert (same <= exact).all() and np.allclose(same, exact, rtol=1e-6, atol=1)
