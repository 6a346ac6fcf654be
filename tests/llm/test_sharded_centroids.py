"""Clusters against a plain loop over all vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from cinemetry.llm import sharded_centroids as kmeans


def expected(rows, clusters, rounds, dimensions):
    """{row number: (cluster, distance)} and the centroids, in Python integers."""
    kept = {i: [math.floor(256 * x) for x in v] for i, (_, v) in enumerate(rows)
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), kept[i]))
    centroids = [kept[i] for i in order[:clusters]]
    for step in range(rounds + 1):
        found = {}
        for i, v in kept.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found[i] = (distances.index(min(distances)), min(distances))
        if step < rounds:
            for c in range(len(centroids)):
                members = [kept[i] for i in kept if found[i][0] == c]
                if members:
                    centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    return found, centroids


@pytest.mark.parametrize("shards", [1, 3])
def test_clusters_equal_a_plain_loop(spark, monkeypatch, shards):
    monkeypatch.setattr(kmeans, "ROWS_AT_ONCE", 7)
    rng = random.Random(6)
    rows = [(i, [rng.choice([-1.5, 0, 2]) + rng.random() for _ in range(8)]) for i in range(150)]
    # Made up for the test: unusable vectors, ties, repeated rows and very large components.
    rows += [(200, None), (201, []), (202, [1.0] * 7), (203, [1.0] * 7 + [None]), (204, [float("nan")] * 8),
             (205, [float("-inf")] + [0.0] * 7), (206, [0.0] * 8), (206, [0.0] * 8), (207, [200_000.0] + [0.0] * 7)]
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    got, centroids = kmeans.cluster_vectors(docs, clusters=6, rounds=3, dimensions=8, shards=shards)
    found, wanted = expected(rows, 6, 3, 8)
    assert centroids.tolist() == wanted
    assert sorted(map(tuple, got.collect())) == sorted((rows[i][0], *f) for i, f in found.items())


def test_few_vectors_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, [0.5] * 4), (2, [0.25] * 4)], "vec_id long, embedding array<float>")
    got, centroids = kmeans.cluster_vectors(docs, dimensions=4, shards=2)
    assert len(centroids) == 2 and sorted(r.distance for r in got.collect()) == [0, 0]
    got, centroids = kmeans.cluster_vectors(docs.limit(0))
    assert got.collect() == [] and not len(centroids)


def test_reported_totals(spark, small_dir):
    found = kmeans.embedding_clusters(spark, small_dir).toPandas()
    assert found.inertia.nunique() == 1 and found.inertia[0] == found.distance.sum()
    sums = found.groupby("cluster").distance.sum()
    assert (found.cluster_inertia == found.cluster.map(sums)).all()
    assert (found.groupby("cluster").centroid_sha256.nunique() == 1).all()
    assert np.all((found.cluster >= 0) & (found.cluster < 40))
