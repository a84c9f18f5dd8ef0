"""Clusters against plain k-means in whole numbers, and the bounds against sampled points."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from hourcast.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds):
    kept = [(k, [math.floor(64 * float(np.float32(x))) for x in v]) for k, v in rows]
    seeds = sorted(kept, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))[:clusters]
    centroids = [v for _, v in seeds]
    for step in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in kept]
        nearest = [d.index(min(d)) for d in distances]
        if step == rounds:
            return centroids, sorted((k, c, min(d)) for (k, _), c, d in zip(kept, nearest, distances, strict=True))
        for c in range(len(centroids)):
            own = [v for (_, v), at in zip(kept, nearest, strict=True) if at == c]
            if own:
                centroids[c] = [sum(part) // len(own) for part in zip(*own, strict=True)]


@pytest.mark.parametrize("spread", [0.1, 1.0, 70_000.0])
def test_clusters_equal_plain_k_means(spark, spread):
    rng = np.random.default_rng(11)
    middles = rng.normal(size=(6, 4)) * spread * 3
    rows = [(k, (middles[k % 6] + rng.normal(size=4) * spread).tolist()) for k in range(600)]
    rows += rows[:40]
    docs = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA).repartition(5)
    assigned, clusters = centroid_clusters.cluster_vectors(docs, clusters=7, rounds=4, dimensions=4)
    centroids, expected = plain_clusters(rows, 7, 4)
    assert [row["centroid"] for row in clusters.orderBy("cluster").collect()] == centroids
    assert sorted(tuple(row) for row in assigned.collect()) == expected
    total = sum(distance for _, _, distance in expected)
    assert {row["inertia"] for row in centroid_clusters.report(assigned, clusters).collect()} == {total}


def test_no_member_of_a_sphere_gets_nearer_than_the_bound():
    rng = np.random.default_rng(5)
    gains = []
    for _ in range(300):
        old, radii = rng.normal(size=(4, 3)) * 4, rng.uniform(0, 3, size=4)
        new = old + rng.normal(size=(4, 3)) * rng.uniform(0, 2)
        bound = centroid_clusters.approaches(old, new, radii)
        ways = rng.normal(size=(500, 3))
        ways /= np.sqrt((ways**2).sum(axis=1))[:, None]
        for i in range(4):
            members = old[i] + ways * radii[i]
            near = [np.sqrt(((members - old[j]) ** 2).sum(axis=1)) - np.sqrt(((members - new[j]) ** 2).sum(axis=1)) for j in range(4) if j != i]
            assert np.max(near) <= bound[i] + 1e-9
            gains.append(bound[i] / max(np.sqrt(((new[j] - old[j]) ** 2).sum()) for j in range(4) if j != i))
    assert np.mean(gains) < 0.9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], None), (2, None, None), (3, [], None), (4, [1.0, None], None), (5, [float("nan"), 0.0], None)]
    rows += [(6, [float("inf"), 0.0], None), (7, [1.0, 2.0, 3.0], None), (8, [1.0, 2.0], None), (8, [1.0, 2.0], None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = centroid_clusters.report(*centroid_clusters.cluster_vectors(docs, dimensions=2)).collect()
    assert sorted((row["vec_id"], row["cluster"], row["distance"], row["inertia"]) for row in found) == [(1, 0, 0, 0), (8, 0, 0, 0), (8, 0, 0, 0)]
    assert centroid_clusters.report(*centroid_clusters.cluster_vectors(docs.limit(0))).count() == 0
    with pytest.raises(Exception, match="beyond"):
        centroid_clusters.cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], None)], SCHEMA), dimensions=2)
