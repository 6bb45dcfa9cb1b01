"""Walking the relation graph level by level.

The walk starts at a seed's own ``PAR`` edges (level 1: parent is ``cui2``,
child the seed) and then follows every ``PAR`` or ``RB`` edge whose parent was
a child one level before. An edge reached at several levels appears once per
level; nothing is pruned with a visited set.

Instead of a recursive query that enumerates every route, the edges are
filtered and deduplicated once and stored, and each level joins the stored edges
with the distinct concepts reached one level before. A step depends only on
the concept and the level, so this yields exactly the distinct rows of the
recursive definition.

Several levels are walked per job, as one chain of joins. Edges that fit an eighth of a
broadcast are sent to all tasks, once per job. Larger ones are shuffled once per job, and nothing
of them or of the reached concepts passes through the driver: even a few broadcast rows take a whole
memory page there, on every level. Every completed job is written to the checkpoint directory and recorded in
a small progress table: the write cuts the lineage, and a restarted run with the same
state folder resumes after the last stored level. A walk that still has rows beyond
``max_depth`` (a cycle, or a deeper graph than expected) raises :class:`WalkDepthError`
instead of returning a truncated result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from arborist.operators.sizing import BROADCAST_BYTES, broadcast_if_small, total_bytes
from arborist.operators.terms import THESAURUS
from arborist.session import checkpoint_dir, input_fingerprint, small_tasks
from arborist.sources.versions import read_if_present

PARENT = "PAR"
BROADER = "RB"
STEP_KINDS = (PARENT, BROADER)
DEFAULT_MAX_DEPTH = 100
# Levels that one job walks.
LEVELS_PER_JOB = 8

WALK_SCHEMA = StructType(
    [
        StructField("parent_cui", StringType(), True),
        StructField("child_cui", StringType(), True),
        StructField("level", IntegerType(), True),
    ]
)
SEEDED_WALK_SCHEMA = StructType([StructField("seed", StringType(), True)] + WALK_SCHEMA.fields)
UPWARD_WALK_SCHEMA = StructType(
    [
        StructField("child_cui", StringType(), True),
        StructField("parent_cui", StringType(), True),
        StructField("level", IntegerType(), True),
    ]
)

_PROGRESS_SCHEMA = StructType(
    [
        StructField("step", IntegerType(), False),
        StructField("measure", LongType(), False),
        StructField("path", StringType(), False),
    ]
)


class WalkDepthError(RuntimeError):
    """Raised when a walk would produce rows beyond its depth bound."""


def walk_state_dir(spark: SparkSession, name: str, *identity: object) -> str:
    """State folder of one walk under the checkpoint directory.

    The folder name hashes ``identity`` (seed, bounds and the input files), so
    a rerun over the same snapshot resumes, and a changed input starts afresh.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/walks/{name}-{input_fingerprint(*identity)}"


def fresh_state_dir(spark: SparkSession, name: str) -> str:
    """A new, unshared state folder for a walk that need not resume."""
    return f"{checkpoint_dir(spark).rstrip('/')}/walks/{name}-{uuid.uuid4().hex}"


def _read_progress(spark: SparkSession, state_dir: str) -> dict[int, tuple[int, str]]:
    """The measure and place of each stored step."""
    done = read_if_present(spark, f"{state_dir}/progress", _PROGRESS_SCHEMA)
    return {r.step: (r.measure, r.path) for r in done.collect()} if done else {}


def _store(spark: SparkSession, state_dir: str, step: int, df: DataFrame, measure: Column) -> tuple[int, str]:
    """Write a step, note it as done and return the aggregate ``measure`` of its rows (0 without rows) and its place."""
    path = f"{state_dir}/step-{step:04d}-{uuid.uuid4().hex[:8]}"
    with small_tasks(spark):
        df.write.parquet(path)
    found = spark.read.schema(df.schema).parquet(path).agg(measure).first()[0] or 0
    note = spark.createDataFrame([(step, found, path)], _PROGRESS_SCHEMA)
    note.coalesce(1).write.mode("append").parquet(f"{state_dir}/progress")
    return found, path


def _to_join_once(nodes: DataFrame) -> DataFrame:
    """Edges or reached ``nodes``, to be joined by shuffling, however few they are."""
    return nodes.hint("merge")


def _following_levels(nodes: DataFrame, edges: DataFrame, level: int, levels: int) -> DataFrame:
    """The edges met on ``levels`` levels from ``level`` on, starting at the distinct ``nodes``.

    ``nodes`` has ``start`` and perhaps a column that tells walks apart; ``edges`` has ``start, end``.
    The distinct nodes of a level are shuffled once and read by all later levels.
    """
    kept = [F.col(c) for c in nodes.columns if c != "start"]
    reached = [nodes.withColumn("level", F.lit(level))]
    for ahead in range(1, levels):
        nodes = nodes.join(edges, "start").select(*kept, F.col("end").alias("start")).distinct()
        reached.append(nodes.withColumn("level", F.lit(level + ahead)))
    return reduce(DataFrame.unionByName, reached).join(edges, "start").select(*kept, "start", "end", "level")


def run_levels(
    spark: SparkSession,
    state_dir: str,
    first_level: DataFrame,
    edges: DataFrame,
    schema: StructType,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Walk ``edges`` (``start, end``, distinct) level by level and return all levels in ``schema``.

    ``first_level`` has the distinct rows of level 1 without their level: the two ends of an edge,
    last the one to go on from, perhaps after a column that tells walks apart. Stops at the first empty
    level and raises :class:`WalkDepthError` when level ``max_depth + 1`` is not empty.
    """
    *tags, begin, end, level_col = schema.fieldNames()
    progress = _read_progress(spark, state_dir)
    if 0 not in progress:
        progress[0] = _store(spark, state_dir, 0, edges, total_bytes(edges))
    edge_bytes, edge_path = progress[0]
    edges = spark.read.schema(edges.schema).parquet(edge_path)
    small = edge_bytes <= BROADCAST_BYTES // 8
    edges = F.broadcast(edges) if small else _to_join_once(edges)

    def nodes_after(rows: DataFrame) -> DataFrame:
        return rows.select(*tags, F.col(end).alias("start")).distinct()

    deepest, paths, step = 0, [], 1
    while True:
        until = min(deepest + LEVELS_PER_JOB, max_depth + 1)
        if step not in progress:
            if step == 1:
                rows = first_level.withColumn(level_col, F.lit(1))
                if until > 1:
                    more = _following_levels(nodes_after(first_level), edges, 2, until - 1)
                    rows = rows.unionByName(more.withColumnsRenamed({"start": begin, "end": end}))
            else:
                last = spark.read.schema(schema).parquet(paths[-1]).where(F.col(level_col) == deepest)
                rows = _following_levels(nodes_after(last), edges, deepest + 1, until - deepest)
                rows = rows.withColumnsRenamed({"start": begin, "end": end})
            progress[step] = _store(spark, state_dir, step, rows, F.max(level_col).cast("long"))
        reached, path = progress[step]
        if reached > max_depth:
            raise WalkDepthError(f"walk has rows at level {reached}, beyond the bound of {max_depth} levels")
        if reached:
            paths.append(path)
        if reached < until:
            break
        deepest, step = reached, step + 1
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def step_edges(relations: DataFrame, sab: str = THESAURUS, kinds=STEP_KINDS) -> DataFrame:
    """Distinct ``(cui1, cui2)`` of one vocabulary's edges of the given kinds."""
    return (
        relations.where(
            (F.col("sab") == sab)
            & F.col("rel").isin(*kinds)
            & F.col("cui1").isNotNull()
            & F.col("cui2").isNotNull()
        )
        .select("cui1", "cui2")
        .distinct()
    )


def walk_descendants(
    relations: DataFrame,
    seed: str,
    max_depth: int = DEFAULT_MAX_DEPTH,
    state_dir: str | None = None,
    sab: str = THESAURUS,
) -> DataFrame:
    """Walk ``PAR``/``RB`` edges downward from ``seed``; ``parent_cui, child_cui, level``.

    Level 1 has every ``PAR`` edge of the seed, also one whose parent is NULL.
    A seed without a ``PAR`` edge gives an empty result with this schema.
    Pass the same ``state_dir`` to resume an interrupted run.
    """
    spark = relations.sparkSession
    state = state_dir or fresh_state_dir(spark, "descendants")
    first = seed_edges(relations, seed, sab)
    return run_levels(spark, state, first, downward_edges(relations, sab), WALK_SCHEMA, max_depth)


def seed_edges(relations: DataFrame, seed: str, sab: str = THESAURUS) -> DataFrame:
    """Level 1 of a descendant walk: the distinct ``PAR`` edges of the seed, also one whose parent is NULL."""
    own = relations.where((F.col("sab") == sab) & (F.col("rel") == PARENT) & (F.col("cui1") == seed))
    return own.select(F.col("cui2").alias("parent_cui"), F.lit(seed).alias("child_cui")).distinct()


def downward_edges(relations: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """The distinct steps of a walk from parents to children: ``start, end``."""
    return step_edges(relations, sab).select(F.col("cui2").alias("start"), F.col("cui1").alias("end"))


def walk_ancestors(
    relations: DataFrame,
    seed: str,
    max_depth: int = DEFAULT_MAX_DEPTH,
    state_dir: str | None = None,
    sab: str = THESAURUS,
) -> DataFrame:
    """Walk ``PAR``/``RB`` edges upward from ``seed``; ``child_cui, parent_cui, level``.

    Level 1 is every such edge leaving the seed; level n+1 follows the edges
    leaving a parent reached at level n.
    """
    spark = relations.sparkSession
    state = state_dir or fresh_state_dir(spark, "ancestors")
    edges = step_edges(relations, sab).select(F.col("cui1").alias("start"), F.col("cui2").alias("end"))
    first = edges.where(F.col("start") == seed).select(F.col("start").alias("child_cui"), F.col("end").alias("parent_cui"))
    return run_levels(spark, state, first, edges, UPWARD_WALK_SCHEMA, max_depth)


def multi_seed_walk(
    relations: DataFrame,
    seeds: DataFrame,
    max_depth: int = DEFAULT_MAX_DEPTH,
    state_dir: str | None = None,
    sab: str = THESAURUS,
) -> DataFrame:
    """Run the descendant walk from every seed at once, tagging rows with their seed.

    ``seeds`` has one column ``seed``. Reached concepts are keyed by ``(seed, cui)``
    and joined with the stored edges on the concept, so all walks share their
    jobs. Returns ``seed, parent_cui, child_cui, level``.
    """
    spark = relations.sparkSession
    state = state_dir or fresh_state_dir(spark, "multi-seed")
    seed_set = seeds.select(F.col("seed").cast("string").alias("cui1")).distinct()
    own = relations.where((F.col("sab") == sab) & (F.col("rel") == PARENT) & F.col("cui1").isNotNull())
    first = (
        own.select("cui1", "cui2")
        .join(seed_set, "cui1", "left_semi")
        .select(F.col("cui1").alias("seed"), F.col("cui2").alias("parent_cui"), F.col("cui1").alias("child_cui"))
        .distinct()
    )
    return run_levels(spark, state, first, downward_edges(relations, sab), SEEDED_WALK_SCHEMA, max_depth)


def label_edges(edges: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add code, name and path from the concept lookup to both ends of each edge.

    Each end is left-joined on ``cui``, so an end with several lookup rows
    multiplies the edge and an end with none gets NULL labels. Returns distinct
    rows, unsorted. The lookup is broadcast when its size is within
    :data:`~arborist.operators.sizing.BROADCAST_BYTES`, so the walk's
    edges are not shuffled for labelling.
    """
    lookup = broadcast_if_small(lookup.select("cui", "dui", "term", "treenum"))
    child = lookup.select(
        F.col("cui").alias("child_cui"),
        F.col("dui").alias("child_dui"),
        F.col("term").alias("child_term"),
        F.col("treenum").alias("child_treenum"),
    )
    parent = lookup.select(
        F.col("cui").alias("parent_cui"),
        F.col("dui").alias("parent_dui"),
        F.col("term").alias("parent_term"),
        F.col("treenum").alias("parent_treenum"),
    )
    return (
        edges.select("parent_cui", "child_cui", "level")
        .join(child, "child_cui", "left")
        .join(parent, "parent_cui", "left")
        .select(
            "parent_cui",
            "child_cui",
            "level",
            "child_dui",
            "child_term",
            "child_treenum",
            "parent_dui",
            "parent_term",
            "parent_treenum",
        )
        .distinct()
    )


LABELLED_WALK_ORDER = ("parent_cui", "child_cui", "level")


def shortest_walk_levels(walk: DataFrame) -> DataFrame:
    """For each concept reached as a child: first level and number of distinct levels."""
    return walk.groupBy(F.col("child_cui").alias("cui")).agg(
        F.min("level").cast("int").alias("first_level"),
        F.countDistinct("level").cast("int").alias("levels"),
    )
