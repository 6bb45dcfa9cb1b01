"""Whole-graph reachability: ancestor closure of edges, cycles and components.

Each algorithm is an iteration of joins and aggregations. Every round's result
is written to the checkpoint directory and read back, which cuts the lineage
(a lost executor recomputes one round, not the whole history) and gives the
driver an exact row count to decide whether to go on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.operators.graph import STEP_KINDS
from arborist.operators.sizing import BROADCAST_BYTES, total_bytes
from arborist.operators.terms import MAPPED_FROM, THESAURUS
from arborist.session import checkpoint_dir, small_tasks

MAPPED_TO = "mapped_to"


class CycleError(RuntimeError):
    """Raised when edges that must form an acyclic graph contain a cycle."""


class _Rounds:
    """Stores round results under one fresh folder in the checkpoint directory."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"
        self.count = 0

    def store(self, df: DataFrame) -> tuple[DataFrame, str]:
        self.count += 1
        path = f"{self.root}/round-{self.count:04d}"
        with small_tasks(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def read(self, paths: list[str], schema) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def directed_edges(relations: DataFrame, kinds, sab: str = THESAURUS) -> DataFrame:
    """Distinct ``src -> dst`` (``cui1 -> cui2``) edges of one vocabulary and kinds."""
    return (
        relations.where(
            (F.col("sab") == sab)
            & F.col("rel").isin(*kinds)
            & F.col("cui1").isNotNull()
            & F.col("cui2").isNotNull()
        )
        .select(F.col("cui1").alias("src"), F.col("cui2").alias("dst"))
        .distinct()
    )


def _smallest_labels(labels: DataFrame, edges: DataFrame, rounds: _Rounds) -> DataFrame:
    """``node, label``: the smallest label among a node and all nodes that reach it.

    Labels may be NULL at first. Each round, only nodes whose label changed pass it on.
    """
    state = labels.withColumn("fresh", F.col("label").isNotNull())
    while True:
        state, _ = rounds.store(state)
        fresh = state.where("fresh").select(F.col("node").alias("src"), "label")
        if fresh.isEmpty():
            return state.drop("fresh")
        offers, _ = rounds.store(
            edges.join(fresh, "src").groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        )
        smaller = F.col("offer").isNotNull() & (F.col("label").isNull() | (F.col("offer") < F.col("label")))
        state = state.join(offers, "node", "left").select(
            "node", F.least("label", "offer").alias("label"), smaller.alias("fresh")
        )


def _trimmed(edges: DataFrame, rounds: _Rounds) -> DataFrame:
    """The edges left once nodes without an incoming or an outgoing edge are gone, round after round."""
    edges, _ = rounds.store(edges)
    size, left = -1, edges.count()
    while left not in (0, size):
        has_in = edges.select(F.col("dst").alias("src")).distinct()
        has_out = edges.select(F.col("src").alias("dst")).distinct()
        kept = edges.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi")
        edges, _ = rounds.store(kept.select("src", "dst"))
        size, left = left, edges.count()
    return edges


def _acyclic_shortest_reach(edges: DataFrame, rounds: _Rounds) -> DataFrame:
    """All ``(src, dst, steps)`` of an acyclic graph with the fewest steps.

    Round k holds the distinct pairs joined by a path of exactly k edges; in
    an acyclic graph the rounds end after the longest path, so no round needs
    to be checked against the pairs already found. The shortest length is one
    minimum per pair at the end, combined on the map side. A pair ``(c, c)``
    means a cycle, which would never end the rounds: it raises
    :class:`CycleError` in the round that finds it.
    """
    stored_edges, _ = rounds.store(edges)
    frontier, path = rounds.store(stored_edges.withColumn("steps", F.lit(1)))
    schema = frontier.schema
    paths = [path]
    steps = 1
    loops = frontier.where(F.col("src") == F.col("dst")).limit(1).count()
    while True:
        if loops:
            raise CycleError("the edges contain a cycle")
        extended = (
            frontier.select("src", F.col("dst").alias("mid"))
            .join(stored_edges.select(F.col("src").alias("mid"), "dst"), "mid", "inner")
            .select("src", "dst")
            .distinct()
            .withColumn("steps", F.lit(steps + 1))
        )
        frontier, path = rounds.store(extended)
        size, loops = frontier.agg(
            F.count(F.lit(1)), F.count(F.when(F.col("src") == F.col("dst"), 1))
        ).first()
        if size == 0:
            break
        paths.append(path)
        steps += 1
    return rounds.read(paths, schema).groupBy("src", "dst").agg(F.min("steps").alias("steps"))


def parent_edge_closure(relations: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Every ancestor of every concept along ``PAR`` edges, with the fewest steps.

    Raises :class:`CycleError` when the parent edges contain a cycle.
    """
    rounds = _Rounds(relations.sparkSession, "closure")
    reach = _acyclic_shortest_reach(directed_edges(relations, ("PAR",), sab), rounds)
    return reach.select(
        F.col("src").alias("cui"), F.col("dst").alias("ancestor_cui"), F.col("steps").cast("int")
    )


def walk_cycle_check(relations: DataFrame, sab: str = THESAURUS, kinds=STEP_KINDS) -> DataFrame:
    """Concepts that lie on a directed cycle of ``PAR``/``RB`` edges.

    First the graph is trimmed: a node with no incoming or no outgoing edge
    cannot lie on a cycle. In an acyclic graph this leaves nothing. On what
    remains, each node learns the smallest node that reaches it. Where that is
    the node itself, it lies on cycles with exactly those nodes of its label that
    lead back to it. These are taken out, and the rest is trimmed and labelled
    again. No step holds more rows than there are edges. A self-edge counts.
    """
    rounds = _Rounds(relations.sparkSession, "cycles")
    found = relations.sparkSession.createDataFrame([], "cui string")
    edges = _trimmed(directed_edges(relations, kinds, sab), rounds)
    while not edges.isEmpty():
        nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
        labels = _smallest_labels(nodes.withColumn("label", F.col("node")), edges, rounds)
        inner, _ = rounds.store(
            edges.join(labels.select(F.col("node").alias("src"), "label"), "src")
            .join(labels.select(F.col("node").alias("dst"), "label"), ["dst", "label"])
            .select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        )
        starts = labels.select("node", F.when(F.col("node") == F.col("label"), F.col("node")).alias("label"))
        done = _smallest_labels(starts, inner, rounds).where("label is not null").select(F.col("node").alias("src"))
        ends = done.withColumnRenamed("src", "dst")
        on_cycle = inner.join(done, "src", "left_semi").join(ends, "dst", "left_semi")
        found = found.union(rounds.store(on_cycle.select(F.col("src").alias("cui")).distinct())[0])
        edges = _trimmed(edges.join(done, "src", "left_anti").join(ends, "dst", "left_anti").select("src", "dst"), rounds)
    return found


def _smallest_lower_neighbour(edges: DataFrame) -> DataFrame:
    """``node, m``: the smallest neighbour below each node that has one.

    Edges are stored once as ``hi > lo``, so a node's smaller neighbours are
    the ``lo`` of its rows as ``hi``; the minimum is combined on the map side.
    """
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame, m: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id of the node's neighbourhood.

    Edge ``(hi, lo)`` becomes ``(hi, m(lo))`` where ``m(lo)`` is the smallest
    neighbour of ``lo`` (``lo`` itself when it has none below it).
    """
    return (
        edges.join(m.withColumnRenamed("node", "lo"), "lo", "left")
        .select("hi", F.coalesce("m", "lo").alias("lo"), F.col("m").isNotNull().alias("moved"))
        .groupBy("hi", "lo")
        .agg(F.max("moved").alias("moved"))
    )


def _small_star(edges: DataFrame, m: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them.

    For each node ``hi`` with smallest lower neighbour ``m``: ``(hi, m)``, and
    ``(lo, m)`` for every other lower neighbour ``lo``. Edges that ``moved`` in the
    large-star step before stay marked.
    """
    joined = edges.join(m.withColumnRenamed("node", "hi"), "hi", "inner")
    relinked = joined.where(F.col("lo") != F.col("m")).select(
        F.col("lo").alias("hi"), F.col("m").alias("lo"), F.lit(True).alias("moved")
    )
    kept = joined.select("hi", F.col("m").alias("lo"), "moved")
    return relinked.unionByName(kept).groupBy("hi", "lo").agg(F.max("moved").alias("moved"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node, component`` for the undirected edges in the two columns of ``pairs``.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014) until neither
    moves an edge. Each undirected edge is stored once as ``hi > lo``; both
    steps only re-point edges to smaller ids of the same component, so the
    edge count never grows, and the fixed point is a set of stars whose
    centre is each component's smallest id. The number of rounds grows with
    the logarithm of the component size, not with its diameter.

    Every step is one map-side combined minimum per node and one equi-join on
    the node. There are at most as many minima as edges, so if the edges fit a
    broadcast, the minima do too. Otherwise they are stored before the join: both inputs
    then come straight from a shuffle, and adaptive execution can split a hub's edges.
    NULL ends and self-edges are left out.
    """
    rounds = _Rounds(pairs.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in pairs.columns[:2])
    edges, _ = rounds.store(
        pairs.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    fits = (edges.agg(total_bytes(edges)).first()[0] or 0) <= BROADCAST_BYTES

    def minima(edges: DataFrame) -> DataFrame:
        m = _smallest_lower_neighbour(edges)
        return F.broadcast(m) if fits else rounds.store(m)[0]

    while True:
        large = _large_star(edges, minima(edges))
        if not fits:
            large, _ = rounds.store(large)
        small, _ = rounds.store(_small_star(large, minima(large)))
        edges = small.select("hi", "lo")
        if small.where("moved").isEmpty():
            break
    leaves = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return rounds.store(leaves.unionByName(centres))[0]


def mapping_components(relations: DataFrame) -> DataFrame:
    """Connected components of the undirected supplemental mapping graph.

    Returns ``cui, component, size``. The sizes are stored before they meet the
    members, so the largest component can be split over tasks.
    """
    labels = connected_components(
        relations.where(F.col("rela").isin(MAPPED_FROM, MAPPED_TO)).select("cui1", "cui2")
    )
    rounds = _Rounds(relations.sparkSession, "component-sizes")
    sizes, _ = rounds.store(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    sized = labels.join(sizes, "component", "inner").select(F.col("node").alias("cui"), "component", "size")
    return rounds.store(sized)[0]
