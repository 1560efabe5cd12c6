"""Clusters of small vectors against a version that compares everything."""

import hashlib
import math

import numpy as np
import pytest

from bazaarlens.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, rest double"


def plain_clusters(rows, clusters, rounds, size):
    vectors = [
        (key, [math.floor(1024 * float(np.float32(x))) for x in v])
        for key, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    hashed = sorted((hashlib.sha256(f"3:{key}".encode()).hexdigest(), v) for key, v in vectors if key is not None)
    centroids = [v for _, v in hashed[:clusters]]

    def distance(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    def nearest(v):
        return min((distance(v, c), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in vectors]
        for k in range(len(centroids)):
            own = [v for (_, v), at in zip(vectors, found) if at == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    found = [(key, *nearest(v)[::-1]) for key, v in vectors]
    inertia = [sum(d for _, at, d in found if at == k) for k in range(len(centroids))]
    return [(key, at, d, inertia[at], sum(inertia), centroids[at]) for key, at, d in found]


@pytest.mark.parametrize("leading", [2, 6])
def test_same_clusters_as_comparing_everything(spark, leading):
    rng = np.random.default_rng(12)
    data = rng.normal(size=(300, 6)) + rng.integers(0, 4, (300, 1)) * 2
    data[100:180] = data[100]  # copies tie
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    rows += [(7, [0.0] * 6), (7, [0.0] * 6), (None, [1.0] * 6)]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [None] * 6), (904, [float("nan")] * 6), (905, [float("inf")] * 6)]
    vectors = spark.createDataFrame([(*row, 0, 0.0) for row in rows + odd], SCHEMA).repartition(5)
    got = cluster_vectors(vectors, clusters=5, rounds=4, size=6, leading=leading)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    expected = plain_clusters(rows, 5, 4, 6)
    assert sorted(map(repr, (tuple(row) for row in got.collect()))) == sorted(map(repr, expected))


def test_large_components_stay_exact(spark):
    rows = [(k, [float(x), 100_000.0, -100_000.0]) for k, x in enumerate([1, 2, 99_999, 100_000, 5])]
    vectors = spark.createDataFrame([(*row, 0, 0.0) for row in rows], SCHEMA)
    got = cluster_vectors(vectors, clusters=2, rounds=3, size=3)
    assert sorted(tuple(row) for row in got.collect()) == sorted(plain_clusters(rows, 2, 3, 3))


def test_fewer_vectors_than_clusters_and_none(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], 0, 0.0), (2, [9e9, 1.0], 0, 0.0)], SCHEMA)
    assert [tuple(row) for row in cluster_vectors(one, size=2).collect()] == [(1, 0, 0, 0, 0, [512, 256])]
    assert cluster_vectors(one.limit(0), size=2).collect() == []
