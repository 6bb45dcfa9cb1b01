"""The descendant walk, stored once and brought up to date with new releases of the relations.

A row of the walk is an edge whose parent was reached one level before, and a concept is
reached at a level as long as any row leads to it there. So the rows that lead to a concept
are its support, and only a concept whose support begins or ends passes a change on:

1. edges that came or went change rows wherever their parent was reached before,
2. concepts that are now reached, or no longer, change the rows of all their present edges
   one level down, which can again begin or end support.

Step 2 is repeated until nothing changes. Its cost follows the rows that change; the
stored walk is only scanned for the support of the concepts concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.operators.graph import DEFAULT_MAX_DEPTH, WalkDepthError, downward_edges, seed_edges, walk_descendants
from arborist.session import checkpoint_path
from arborist.sources.change_log import ChangeLog, net_changes
from arborist.sources.sinks import store_keys

_TABLES = {"edges": "start string, end string", "walk": "parent_cui string, child_cui string, level int"}


def _signed(rows: DataFrame, copies: int) -> DataFrame:
    return rows.withColumn("copies", F.lit(copies).cast("long"))


def open_walk_store(
    spark: SparkSession, relations: DataFrame, seed: str, root: str, max_depth: int = DEFAULT_MAX_DEPTH
) -> ChangeLog:
    """The walk stored at ``root``; if there is none, the one over ``relations`` is stored first."""
    log = ChangeLog(spark, root, _TABLES)
    if not log.versions():
        walk = walk_descendants(relations, seed, max_depth)
        log.commit("first release", edges=_signed(downward_edges(relations), 1), walk=_signed(walk, 1))
    return log


def _turned(walk: DataFrame, earlier: DataFrame | None, latest: DataFrame) -> DataFrame:
    """Concepts and levels that the ``latest`` changes made reached (``turn`` is 1) or unreached (-1)."""
    place = ["child_cui", "level"]
    # Spark broadcasts a stored table by its file size, so the walk is only shuffled for large changes.
    concerned = store_keys(latest.groupBy(*place).agg(F.sum("copies").alias("now")), "changed-support")
    known = _signed(walk, 1).select(*place, "copies")
    if earlier is not None:
        known = known.unionByName(earlier.select(*place, "copies"))
    support = known.join(concerned.select(*place), place, "left_semi").groupBy(*place).agg(F.sum("copies").alias("before"))
    before = F.coalesce("before", F.lit(0))
    turn = (before + F.col("now") > 0).cast("long") - (before > 0).cast("long")
    return concerned.join(support, place, "left").select(*place, turn.alias("turn")).where("turn != 0")


def update_walk(
    log: ChangeLog, relations: DataFrame, seed: str, state: str, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Bring the stored walk from ``seed`` to the release ``relations``, as the version ``state``.

    Returns the rows that came (``copies`` is 1) or went (-1). Fails without changing the store if
    the new walk has rows beyond ``max_depth``.
    """
    spark, walk = log.spark, log.current("walk")
    edges = store_keys(downward_edges(relations), "release-edges")
    edge_changes = store_keys(net_changes(_signed(edges, 1).unionByName(_signed(log.current("edges"), -1))), "edge-changes")

    first = seed_edges(relations, seed).withColumn("level", F.lit(1))
    changes = _signed(first, 1).unionByName(_signed(walk.where("level = 1"), -1))
    reached = walk.select(F.col("child_cui").alias("start"), "level").join(
        edge_changes.select("start"), "start", "left_semi"
    )
    below = lambda rows, copies: rows.select(
        F.col("start").alias("parent_cui"), F.col("end").alias("child_cui"), (F.col("level") + 1).alias("level"), copies
    )
    changes = net_changes(changes.unionByName(below(reached.distinct().join(edge_changes, "start"), "copies")))

    paths: list[str] = []
    while True:
        path = checkpoint_path(spark, "walk-changes")
        changes.write.parquet(path)
        latest = spark.read.schema(changes.schema).parquet(path)
        if latest.isEmpty():
            break
        earlier = spark.read.schema(changes.schema).parquet(*paths) if paths else None
        paths.append(path)
        turned = _turned(walk, earlier, latest).where(F.col("level") <= max_depth)
        turned = store_keys(turned.withColumnRenamed("child_cui", "start"), "turned-concepts")
        changes = below(edges.join(turned, "start"), F.col("turn").alias("copies"))
    every = spark.read.schema(changes.schema).parquet(*paths) if paths else changes
    net = store_keys(net_changes(every), "walk-changes")
    if not net.where((F.col("level") > max_depth) & (F.col("copies") > 0)).isEmpty():
        raise WalkDepthError(f"the new walk has rows beyond the bound of {max_depth} levels")
    log.commit(state, edges=edge_changes, walk=net)
    return log.changes("walk")
