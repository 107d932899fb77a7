"""Clusters of vectors against plain integer k-means. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from vitrine.llm.centroids import VantageTree, centroid_digests, cluster_vectors


def _plain(rows: list[tuple[int, list[float]]], k: int = 8, rounds: int = 10) -> tuple[dict, list]:
    points = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def nearest(p: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        held = [[] for _ in centroids]
        for p in points.values():
            held[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(h) for x in zip(*h, strict=True)] if h else c for h, c in zip(held, centroids, strict=True)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centroids


def test_clusters_equal_plain_version(spark):
    rng = random.Random(2)
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [rng.gauss(m, 0.4) for m in rng.choice(middles)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # many copies of one vector
    odd = [(2000, None), (2001, []), (2002, [1.0] * 63), (2003, [1.0] * 65), (2004, [None] + [1.0] * 63), (2005, [math.nan] + [1.0] * 63), (2006, [math.inf] + [1.0] * 63)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    clusters, centroids = cluster_vectors(vectors.repartition(6))
    want, last = _plain(rows)
    assert {r.vec_id: (r.cluster, r.distance) for r in clusters.collect()} == want
    assert centroids.tolist() == last
    assert centroid_digests(centroids)[0] == hashlib.sha256(",".join(map(str, last[0])).encode()).hexdigest()


def test_few_equal_and_no_vectors(spark):
    vectors = spark.createDataFrame([(i, [0.5] * 64) for i in range(5)] + [(None, [0.5] * 64)], "vec_id long, embedding array<float>")
    clusters, centroids = cluster_vectors(vectors)
    assert [(r.cluster, r.distance) for r in clusters.collect()] == [(0, 0)] * 6 and len(centroids) == 6
    clusters, centroids = cluster_vectors(vectors.limit(0))
    assert clusters.count() == 0 and not len(centroids)


def test_tree_finds_the_smallest_number_of_equally_near_points():
    rng = np.random.default_rng(3)
    points, vectors = rng.integers(-3, 4, (60, 2)), rng.integers(-5, 6, (500, 2))  # small whole numbers give many ties
    squared = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    found, best = VantageTree(points).nearest(vectors)
    assert (found == squared.argmin(axis=1)).all() and (best == squared.min(axis=1)).all()
