"""Clusters, bounds and ties against plain integer arithmetic, on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from tablewright.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, vector string, bound string"


def plain_clusters(rows, clusters, rounds, seed=2, scale=256):
    """Cluster by measuring every vector against every centroid, with Python's integers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    draw = lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1])
    centres = [v for _, v in sorted(kept, key=draw)[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for turn in range(rounds + 1):
        found = [min((apart(v, c), j) for j, c in enumerate(centres)) for _, v in kept]
        if turn < rounds:
            for j in range(len(centres)):
                own = [v for (_, v), (_, k) in zip(kept, found) if k == j]
                if own:
                    centres[j] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, j, d, tuple(centres[j])) for (i, _), (d, j) in zip(kept, found))


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters_equal_plain_arithmetic(spark, clusters):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) / 3).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)]  # a third of all vectors are one
    rows += [(2000, [0.0] * 8), (2001, [-0.001] * 8), (2002, [30_000.0] * 8), (3, rows[3][1])]
    odd = [(3000, None), (3001, []), (3002, [1.0] * 7), (3003, [1.0] * 7 + [None]), (3004, [1.0] * 7 + [float("nan")]),
           (3005, [float("-inf")] + [1.0] * 7), (3006, [3e38] * 8)]
    frame = spark.createDataFrame([(i, v, "c", "v", "b") for i, v in rows + odd], SCHEMA)
    out = centroids.cluster_vectors(frame, clusters=clusters, rounds=3, dimensions=8).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"], tuple(r["centroid"])) for r in out) == plain_clusters(rows, clusters, 3)
    for r in out:
        assert r["cluster_inertia"] == sum(x["distance"] for x in out if x["cluster"] == r["cluster"])
        assert r["inertia"] == sum(x["distance"] for x in out)


def test_no_usable_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0], "c", "v", "b")], SCHEMA)
    assert centroids.cluster_vectors(frame).count() == 0
    assert centroids.cluster_vectors(frame.limit(0)).count() == 0


def test_approach_bounds_every_point_and_is_less_than_the_move():
    rng = np.random.default_rng(1)
    shorter = 0
    for _ in range(300):
        centre, old = rng.normal(size=(2, 5)) * 3
        new, radius = old + rng.normal(size=5), rng.uniform(0.1, 3)
        bound = centroids.approach(centre, radius, old, new)
        points = rng.normal(size=(500, 5))
        points = centre + radius * points / np.linalg.norm(points, axis=1)[:, None]
        closer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        assert closer.max() <= bound + 1e-9 <= np.linalg.norm(new - old) + 2e-9
        shorter += bound < 0.9 * np.linalg.norm(new - old)
    assert shorter > 100


def test_bounds_spare_most_vectors():
    rng = np.random.default_rng(2)
    centres = rng.integers(-2000, 2000, (10, 16))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-100, 100, (500, 16))
    cluster, distance, bound, measured = centroids.nearest(vectors, centres)
    moved = centres + rng.integers(-20, 20, centres.shape)
    radii = np.array([np.sqrt(distance[cluster == i].max()) for i in range(10)])
    loosened = centroids.loosening(centres, moved, radii)
    again = centroids.nearest(vectors, moved, cluster, bound - loosened[cluster])
    assert measured == 500 and again[3] < 50
    assert (again[0] == centroids.nearest(vectors, moved)[0]).all()
