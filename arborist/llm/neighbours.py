"""Approximate nearest neighbours with cross-polytope hashing.

A pseudo-random rotation (random signs and a Hadamard transform, three times)
turns each unit vector, and the signed axis nearest to the result is its bucket:
2d buckets per table. A query visits the buckets whose axes are nearest to it,
over all tables together, and the vectors found there are compared exactly on
the original values.

Buckets are stored as blocks of bounded size and queries too, so a bucket that
holds a large share of all vectors becomes many pairs of blocks. Equal vectors
are one entry with its smallest ids: no query needs more of them than it returns.

Results for unusual rows: vectors that are NULL, zero, or hold NULL or non-finite
values take no part, nor do those whose length differs from the most common one.
Repeated rows are copies with the same id and count once. A query that found too
few neighbours visits all buckets, so it gets every vector there is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arborist.llm.common import stored

NEIGHBOURS = 10
TABLES = 2
# Share of all buckets that a query visits. On unit vectors without any structure,
# the hardest case, this finds about 98% of the true neighbours.
PROBED_SHARE = 0.5
BLOCK_ROWS = 4_000
SEED = 17


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, on rows padded to a power of two."""
    size = signs.shape[1]
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    for sign in signs:
        out *= sign
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2)
            out = out.reshape(len(vectors), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def axis_scores(vectors: np.ndarray, tables: int) -> np.ndarray:
    """Closeness of each vector to every signed axis: shape (rows, tables, 2d)."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], (tables, 3, size))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = np.stack([rotate(unit, s) for s in signs], 1)
    return np.concatenate([turned, -turned], 2)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _buckets(tables: int, probes: int | None):
    """Emit ``bucket, vector`` rows: one per table, or the ``probes`` nearest buckets of all tables."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            scores = axis_scores(_matrix(batch.column(0)), tables)
            axes = scores.shape[2]
            if probes is None:
                buckets = scores.argmax(2) + np.arange(tables) * axes
            else:
                flat = scores.reshape(len(scores), -1)
                buckets = np.argsort(-flat, 1, kind="stable")[:, :probes]
            rows = np.repeat(np.arange(len(buckets)), buckets.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.ravel().astype(np.int32))] + [c.take(pa.array(rows)) for c in batch.columns],
                names=["bucket", "vector", "entry"],
            )

    return assign


def _compare(neighbours: int):
    """Exact distances between a block of queries and a block of vectors; the nearest of each query."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                query, query_vectors, entry, vectors = (c.slice(i, 1).flatten() for c in batch.columns)
                queries, points = _matrix(query_vectors), _matrix(vectors)
                query, entry = query.to_numpy(), entry.to_numpy()
                rough = (points**2).sum(1) - 2 * queries @ points.T
                last = min(neighbours, len(points)) - 1
                bound = np.partition(rough, last, 1)[:, last : last + 1]
                row, column = np.nonzero(rough <= bound + 1e-9 * (1 + np.abs(bound)))
                exact = np.sqrt(((queries[row] - points[column]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[row]), pa.array(entry[column]), pa.array(exact)], names=["query", "entry", "score"]
                )

    return compare


def _blocks(rows: DataFrame, names: tuple[str, str], block_rows: int) -> DataFrame:
    """Collect the rows of each bucket into blocks of about ``block_rows``."""
    per_bucket = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
    spread = rows.join(F.broadcast(per_bucket), "bucket").withColumn("part", F.pmod(F.xxhash64("entry"), "parts"))
    return spread.groupBy("bucket", "part").agg(
        F.collect_list("entry").alias(names[0]), F.collect_list("vector").alias(names[1])
    ).drop("part")


def _search(entries: DataFrame, queries: DataFrame, neighbours: int, tables: int, probes: int) -> DataFrame:
    """``query, entry, score`` of the nearest entries found in the probed buckets.

    There are ``2d * tables`` buckets, so their sizes fit a broadcast.
    """
    bucketed = "bucket int, vector array<double>, entry long"
    points = stored(entries.mapInArrow(_buckets(tables, None), bucketed), "vector-buckets")
    visits = stored(queries.mapInArrow(_buckets(tables, probes), bucketed), "query-buckets")
    pairs = _blocks(visits, ("query", "query_vector"), BLOCK_ROWS // 4).join(
        _blocks(points, ("entry", "vector"), BLOCK_ROWS), "bucket"
    )
    found = pairs.select("query", "query_vector", "entry", "vector").repartition(
        F.xxhash64(F.element_at("query", 1), F.element_at("entry", 1))
    ).mapInArrow(_compare(neighbours), "query long, entry long, score double")
    return found.distinct()


def nearest(
    vectors: DataFrame,
    is_query,
    neighbours: int = NEIGHBOURS,
    tables: int = TABLES,
    probed_share: float = PROBED_SHARE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``neighbours`` nearest other vectors of each row for which ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``; ``score`` is the Euclidean
    distance and equal distances are ordered by id.
    """
    values = F.col(vector_col).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    valid = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), values.alias("vector"), is_query.alias("asks")
    )
    common = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # The smallest id of a group of equal vectors names the entry.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    sized = valid.where(F.size("vector") == common.n)
    ids = sized.select("id", "vector").distinct().withColumn("place", place).where(F.col("place") <= neighbours + 1)
    entries = stored(
        ids.groupBy("vector").agg(F.min("id").alias("entry"), F.collect_list("id").alias("ids")), "distinct-vectors"
    )
    asking = stored(
        sized.where("asks").select("id", "vector").distinct()
        .join(entries.select("vector", "entry"), "vector").select("id", "entry", "vector"),
        "query-vectors",
    )
    distinct_queries = asking.select("vector", "entry").dropDuplicates(["entry"])
    buckets = tables * 2 * (1 << max(0, common.n - 1).bit_length())
    pool = entries.select("vector", "entry")

    def ranked(queries: DataFrame, probes: int) -> DataFrame:
        found = _search(pool, queries, neighbours + 1, tables, probes)
        order = F.row_number().over(Window.partitionBy("query").orderBy("score", "entry"))
        near = found.withColumn("place", order).where(F.col("place") <= neighbours + 1).drop("place")
        every = near.join(entries.select("entry", F.explode("ids").alias("vec_id")), "entry")
        answers = asking.select(F.col("id").alias("query_id"), F.col("entry").alias("query")).join(every, "query")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return (
            answers.where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", rank)
            .where(F.col("rank") <= neighbours)
            .select("query_id", "query", "rank", "vec_id", "score")
        )

    first = stored(ranked(distinct_queries, max(1, round(buckets * probed_share))), "neighbours")
    done = first.where(F.col("rank") == neighbours).select(F.col("query").alias("entry")).distinct()
    short = stored(distinct_queries.join(done, "entry", "left_anti").select("vector", "entry"), "short-queries")
    if not short.isEmpty():
        again = stored(ranked(short, buckets), "neighbours")
        first = first.join(short.select(F.col("entry").alias("query")), "query", "left_anti").unionByName(again)
    return first.select("query_id", "rank", "vec_id", "score")
