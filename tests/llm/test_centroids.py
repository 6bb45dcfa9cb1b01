"""Vector clustering against plain rounds over Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from arborist.llm.centroids import cluster_vectors, nearest_centroid

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, dimensions, clusters, rounds):
    points = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v, _ in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    digest = lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1])
    centroids = [v for _, v in sorted((p for p in points if p[0] is not None), key=digest)[:clusters]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min(range(len(centroids)), key=lambda k: (gap(v, centroids[k]), k)) for _, v in points]
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), c in zip(points, found) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return sorted(
        (i is None, i or 0, k, gap(v, centroids[k]), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
        for (i, v), k in zip(points, assign())
    )


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(2)
    # Few distinct values, so many vectors are as near to one centroid as to another.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(4)], "x") for i in range(400)]
    rows += [rows[0], (None, [0.1, 0.2, 0.3, 0.4], None), (900, None, "x"), (901, [1.0], "x"), (902, [], "x")]
    rows += [(903, [1.0, None, 0.0, 0.0], "x"), (904, [math.nan, 0.0, 0.0, 0.0], "x"), (905, [math.inf] * 4, "x")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), dimensions=4, rounds=5).collect()
    expected = plain_clusters(rows, 4, 8, 5)
    assert sorted((r.vec_id is None, r.vec_id or 0, r.cluster, r.distance, r.centroid_sha256) for r in got) == expected
    total = sum(r.distance for r in got)
    for r in got:
        assert r.inertia == total
        assert r.cluster_inertia == sum(x.distance for x in got if x.cluster == r.cluster)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0], ""), (2, [5.0, 1.0], "")], SCHEMA)
    assert {r.distance for r in cluster_vectors(few, dimensions=2).collect()} == {0}
    assert cluster_vectors(few.where("false"), dimensions=2).collect() == []


def test_components_too_large_to_be_exact_are_an_error(spark):
    with pytest.raises(Exception, match="exceeds"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], "")], SCHEMA), dimensions=2).collect()


def test_equally_near_centroids_give_the_smaller_number():
    centroids = np.array([[4, 0], [0, 0], [2, 2], [0, 0]])
    assert nearest_centroid(np.array([[2, 0], [0, 0], [2, 1]]), centroids).tolist() == [0, 1, 2]
