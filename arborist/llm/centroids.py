"""Clustering vectors around centroids, with exact integer arithmetic.

Every component becomes a whole number, so sums and distances have no rounding
error and the result does not depend on how the rows are dealt to tasks.

A vector finds its nearest centroid by a tournament. For two centroids a and b,
the vectors nearer to b are those on one side of a plane, their bisector: the
product with a normal exceeds a threshold. Normals and thresholds of all pairs
are computed once for each set of centroids. The winner so far meets the next
centroid, so k - 1 sign tests leave one winner, and only its distance is computed.
A test that gives zero is a tie and keeps the centroid with the smaller number.

Results for unusual rows: vectors that are NULL, have another length or hold NULL
or non-finite values are left out. Repeated rows are vectors of their own. Rows
without an id are clustered but start no centroid. With fewer vectors than
clusters, each vector starts one. A component too large for exact distances in 64
bits raises an error. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from arborist.llm.common import stored

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
# Components are multiplied by this and rounded down.
SCALE = 1024
SEED = 3


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds by pair: b is nearer than a exactly if ``v @ normals[a, b] > thresholds[a, b]``."""
    squares = (centroids**2).sum(1)
    return 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None]


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of each vector's nearest centroid; ties go to the smaller number."""
    normals, thresholds = bisectors(centroids)
    winner = np.zeros(len(vectors), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", vectors, normals[winner, rival]) - thresholds[winner, rival]
        winner[side > 0] = rival
    return winner


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _totals(centroids: np.ndarray):
    """Emit each task's sum of components and number of vectors by cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), centroids.shape[1])
            winner = nearest_centroid(vectors, centroids)
            np.add.at(totals, winner, vectors)
            counts += np.bincount(winner, minlength=len(centroids))
        cluster, place = np.divmod(np.arange(totals.size), centroids.shape[1])
        columns = [cluster.astype(np.int32), place.astype(np.int32), totals.ravel(), counts[cluster]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "place", "total", "n"])

    return add


def _assign(centroids: np.ndarray):
    """Emit the id of each vector with its cluster and squared distance."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), centroids.shape[1])
            winner = nearest_centroid(vectors, centroids)
            distance = ((vectors - centroids[winner]) ** 2).sum(1)
            columns = [batch.column(0), pa.array(winner.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    return assign


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay. One row per component reaches the driver."""
    totals = vectors.select("vector").mapInArrow(_totals(centroids), "cluster int, place int, total long, n long")
    sums = totals.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n"))
    moved = centroids.copy()
    for cluster, place, total, n in sums.collect():
        if n:
            moved[cluster, place] = int(total) // n
    return moved


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = DIMENSIONS,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """The cluster of each vector, after ``rounds`` rounds of assigning vectors and moving centroids.

    Centroids start at the vectors whose ids have the smallest digests with ``seed``.
    Returns the id column, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all vectors) and
    ``centroid_sha256``, the digest of the centroid's components.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    usable = (F.size(vector_col) == dimensions) & F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    largest = int((2**61 / dimensions) ** 0.5)
    too_large = F.raise_error(F.lit(f"a vector component exceeds {largest // scale} in size"))
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) <= largest, F.floor(x)).otherwise(too_large.cast("long")))
    kept = stored(vectors.where(usable).select(F.col(id_col).alias("id"), whole.alias("vector")), "integer-vectors")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = kept.where("id is not null").orderBy(digest, "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in starts], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, _moved(kept, centroids)
        if np.array_equal(before, centroids):
            break

    found = StructType([kept.schema["id"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    nearest = kept.mapInArrow(_assign(centroids), found) if len(centroids) else spark.createDataFrame([], found)
    assigned = stored(nearest, "vector-clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    report = spark.createDataFrame(
        [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    joined = assigned.join(F.broadcast(report), "cluster")
    return joined.select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
