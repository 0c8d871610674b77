"""Clusters of vectors, compared with plain k-means on whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from billtide.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, distance int"


def expected(rows, clusters, iterations, dimensions, scale=1024):
    kept = [(i, [math.floor(float(x) * scale) for x in v]) for i, v, _ in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    starts = sorted(kept, key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))[:clusters]
    centroids = [v for _, v in starts]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min(range(len(centroids)), key=lambda c: (square(v, centroids[c]), c)) for _, v in kept]
    for _ in range(iterations):
        best = assign()
        for c in range(len(centroids)):
            members = [v for (_, v), b in zip(kept, best) if b == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    best = assign()
    distance = [square(v, centroids[b]) for (_, v), b in zip(kept, best)]
    inertia = [sum(d for d, b in zip(distance, best) if b == c) for c in range(len(centroids))]
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, b, d, inertia[b], sum(inertia), name[b]) for (i, _), b, d in zip(kept, best, distance))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    single = lambda x: float(np.float32(x))
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [single(c + rng.gauss(0, 0.5)) for c in rng.choice(centres)], 7) for i in range(400)]
    rows += [(i, rows[3][1], 7) for i in range(400, 500)] + [rows[9], rows[9]]  # copies and repeated rows
    odd = [None, [], [1.0] * 5, [1.0] * 7, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [-0.0] * 6, [900.0, -900.0] * 3]
    return rows + [(500 + i, v, 7) for i, v in enumerate(odd)]


@pytest.mark.parametrize("clusters, iterations", [(8, 10), (3, 1), (1, 2), (600, 1)])
def test_clusters_are_those_of_plain_k_means(spark, rows, clusters, iterations):
    found = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters, iterations, dimensions=6)
    assert sorted(map(tuple, found.collect())) == expected(rows, clusters, iterations, 6)


def test_no_vectors_and_vectors_too_large(spark, rows):
    empty = clustering.cluster_vectors(spark.createDataFrame([(1, None, 7)], SCHEMA), dimensions=6)
    assert empty.collect() == [] and empty.columns[:3] == ["vec_id", "cluster", "distance"]
    with pytest.raises(Exception, match="too large for exact distances"):
        clustering.cluster_vectors(spark.createDataFrame([(1, [1e30] * 6, 7)], SCHEMA), dimensions=6)


def test_pivots_rule_out_most_centroids_but_never_the_nearest():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-2000, 2000, (20, 8))
    vectors = np.repeat(centroids, 30, 0) + rng.integers(-50, 50, (600, 8))
    pivots = clustering.choose_pivots(vectors[::7], 6)
    best, distance = clustering.nearest(vectors, clustering.pivot_distances(vectors, pivots), centroids, pivots)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
