"""Clusters of small tables against plain means over all centroids."""

from __future__ import annotations

import hashlib

import numpy as np

from tiffin.llm.centroids import cluster, nearest_centroid


def test_search_equals_comparing_all_centroids():
    rng = np.random.default_rng(1)
    for width, spread in ((2, 3), (5, 4), (64, 300)):  # few places, so that there are many ties
        for _ in range(20):
            centroids, vectors = (rng.integers(-spread, spread, (n, width)) for n in (rng.integers(1, 30), 200))
            best, distance = nearest_centroid(vectors, centroids)
            apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
            assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    vectors = [np.float32(rng.standard_normal(6) + 3 * rng.integers(3)).tolist() for _ in range(300)]
    vectors += vectors[:40]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 5, [float("nan")] * 6, [float("-inf")] + [1.0] * 5, [None] + [1.0] * 5, [1e30] * 6]
    table = spark.createDataFrame(rows + [(900 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, cluster string")

    points = np.floor(256 * np.array(vectors, np.float64)).astype(int)
    first = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:9]
    centroids = points[first]
    for _ in range(4):
        found = ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[found == c].sum(axis=0) // (found == c).sum() if (found == c).any() else old for c, old in enumerate(centroids)])
    apart = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    got = cluster(table.repartition(5), width=6, clusters=9, rounds=4)
    assert got.centroids.tolist() == centroids.tolist()
    assert {r.vec_id: (r.cluster, r.distance) for r in got.rows.collect()} == \
        {i: (int(a.argmin()), int(a.min())) for i, a in enumerate(apart)}


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<double>")
    got = cluster(table, width=2)
    # Both centroids start at the same place. The first takes all rows and moves, the second stays.
    assert got.centroids.tolist() == [[1280, 1280], [256, 512]]
    assert {r.vec_id: r.cluster for r in got.rows.collect()} == {1: 1, 2: 1, None: 0}
    assert cluster(table.limit(0), width=2).rows.count() == 0
