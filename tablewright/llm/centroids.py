"""Cluster embedding vectors around centroids, in exact integer arithmetic.

Between two rounds most vectors stay with their centroid, and a bound proves it without
measuring them against all others.  Each vector carries a lower bound on its distance to
every centroid but its own.  When centroids move, that bound has to be loosened by as much
as any of them can have come closer.  The plain answer is the longest move.  Here the
vectors of a cluster are known to lie in a sphere, and seen from the middle of a centroid's
move, the plane through the move and the centre of the sphere shows how much of the move can
be towards the sphere at all.  Vectors whose bound no longer decides are measured against
every centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import run_folder

#: Squared distances between vectors of 64 components up to this fit into 64 bits.
LARGEST = 1 << 27
#: Up to this, sums of their products are exact in doubles, which multiply much faster.
EXACT_IN_DOUBLES = 1 << 22
SLACK = 1e-9  # relative error allowed for in bounds, far above that of doubles
ROWS = 8192  # vectors measured at a time


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Vectors of another length, or with a component that is NULL, not finite or beyond
    ``LARGEST`` after scaling, are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return vectors.filter((F.size("embedding") == dimensions) & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), scaled.cast("array<int>").alias("vector")
    )


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector (row) to every centroid (column)."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    kind = np.float64 if largest <= EXACT_IN_DOUBLES else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> float:
    """By how much at most the distance to a centroid shrinks, for points of a sphere, when it moves.

    Points that a move of length d brings closer by s or more lie within a branch of a
    hyperbola, and so within its asymptotes: a cone around the direction of the move, with
    its tip in the middle of the move and a half-angle of arccos(s / d).  The point of the
    sphere with the smallest angle to that direction therefore bounds s.
    """
    move = new - old
    length = float(np.linalg.norm(move))
    if not length:
        return 0.0
    sight = centre - (old + new) / 2
    away = float(np.linalg.norm(sight))
    if away <= radius:
        return length
    angle = np.arccos(np.clip(sight @ move / (away * length), -1, 1)) - np.arcsin(radius / away)
    return length * max(0.0, float(np.cos(max(0.0, angle))))


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, how much closer any other centroid can have come to one of its vectors."""
    clusters = range(len(old))
    old, new = old.astype(float), new.astype(float)
    return np.array([
        max((approach(old[i], radii[i], old[j], new[j]) for j in clusters if j != i), default=0.0) for i in clusters
    ])


def nearest(
    vectors: np.ndarray, centroids: np.ndarray, cluster: np.ndarray | None = None, bound: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (the first of equally near ones).

    ``cluster`` and ``bound`` are the cluster each vector was in and a lower bound on its
    distance to all other centroids.  Returns cluster, squared distance, the new bound, and
    how many vectors had to be measured against every centroid.
    """
    if cluster is None:
        cluster, distance = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        bound, unsure = np.zeros(len(vectors)), np.arange(len(vectors))
    else:
        apart = vectors.astype(np.int64) - centroids[cluster]
        distance = (apart * apart).sum(axis=1)
        unsure = np.flatnonzero(np.sqrt(distance) * (1 + SLACK) >= bound * (1 - SLACK))
    cluster, bound = cluster.copy(), bound.copy()
    if len(unsure):
        every = squared_distances(vectors[unsure], centroids)
        rows = np.arange(len(unsure))
        cluster[unsure] = own = every.argmin(axis=1)
        distance[unsure] = every[rows, own]
        others = every.astype(float)
        others[rows, own] = np.inf
        bound[unsure] = np.sqrt(others.min(axis=1))
    return cluster, distance, bound, len(unsure)


def _assign_batches(centroids: np.ndarray, loosened: np.ndarray | None):
    """Assign batches of ``vec_id, vector`` and, after the first round, ``cluster, bound``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                state = ()
                if loosened is not None:
                    cluster = batch.column(2).to_numpy().astype(np.int64)
                    state = (cluster, batch.column(3).to_numpy() - loosened[cluster])
                cluster, distance, bound, _ = nearest(vectors, centroids, *state)
                columns = [pa.array(cluster.astype(np.int32)), pa.array(bound), pa.array(distance)]
                yield pa.record_batch([batch.column(0), batch.column(1), *columns], ["vec_id", "vector", "cluster", "bound", "distance"])

    return run


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors that come first by the SHA-256 of ``<seed>:<vec_id>``, at most ``clusters`` of them."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Cluster the column ``embedding``: one row per usable vector, see ``whole_vectors``.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the centroid), ``centroid``
    (its components), ``cluster_inertia`` and ``inertia`` (sums of ``distance`` over the
    cluster and over all vectors).  A round assigns every vector to its nearest centroid, of
    equally near ones the first, and moves each centroid to the mean of its vectors, rounded
    down; a centroid without vectors stays.  After the last round vectors are assigned once
    more.  Repeated rows count as often as they occur, and there are fewer clusters than
    asked for when there are fewer vectors.  Other columns are ignored; a table without
    usable vectors gives no rows.

    Each round is one pass over the vectors that writes them with their bound to the shared
    checkpoint folder, and one sum per cluster.  Only centroids and sums are gathered.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "centroids")
    whole_vectors(vectors, dimensions, scale).write.parquet(f"{folder}/vectors")
    now = spark.read.parquet(f"{folder}/vectors")
    centroids, loosened = first_centroids(now, clusters, seed), None
    totals = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(dimensions)]
    for turn in range(rounds + 1):
        if not len(centroids):
            break
        assigned = now.mapInArrow(
            _assign_batches(centroids, loosened), "vec_id bigint, vector array<int>, cluster int, bound double, distance bigint"
        )
        last = turn == rounds
        (assigned.drop("vector", "bound") if last else assigned).write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
        found = now.groupBy("cluster").agg(
            F.count("*").alias("n"), F.max("distance").alias("far"), F.sum("distance").alias("inertia"), *([] if last else totals)
        ).collect()
        if not last:
            old, radii = centroids, np.zeros(len(centroids))
            centroids = old.copy()
            for row in found:
                centroids[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(dimensions)]
                radii[row["cluster"]] = np.sqrt(row["far"]) * (1 + SLACK)
            loosened = loosening(old, centroids, radii)
    else:
        everything = sum(row["inertia"] for row in found)
        facts = [(row["cluster"], centroids[row["cluster"]].tolist(), row["inertia"], everything) for row in found]
        known = spark.createDataFrame(facts, "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint")
        return now.join(F.broadcast(known), "cluster").select(
            "vec_id", "cluster", "distance", "centroid", "cluster_inertia", "inertia"
        )
    return spark.createDataFrame(
        [], "vec_id bigint, cluster int, distance bigint, centroid array<bigint>, cluster_inertia bigint, inertia bigint"
    )
