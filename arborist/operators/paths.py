"""Operators over dotted tree paths: expansion, closure and path levels.

Expanding a path into its prefixes is a generator (``explode`` of a
``sequence``) and needs no shuffle and no recursion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.functions.paths import parent_path, path_prefix, prefix_depths
from arborist.operators.sizing import is_small


def expand_paths(
    df: DataFrame,
    path_col: str,
    prefix_col: str = "parent_treenum",
    depth_col: str = "depth",
    proper: bool = False,
) -> DataFrame:
    """One row per prefix of ``path_col``: the input columns plus prefix and depth.

    Depth 1 is the first segment; the full path itself comes last with depth
    equal to the segment count, unless ``proper`` leaves it out. Repeated input
    rows stay repeated; NULL paths give no rows.
    """
    expanded = df.where(F.col(path_col).isNotNull()).select(
        *df.columns, F.explode(prefix_depths(path_col, proper)).alias(depth_col)
    )
    return expanded.select(
        *df.columns,
        path_prefix(path_col, F.col(depth_col)).alias(prefix_col),
        F.col(depth_col).cast("int").alias(depth_col),
    )


def ancestor_closure(nodes: DataFrame, descriptors: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every proper ancestor path of every node, labelled with the headings there.

    ``nodes`` holds ``dui, term, treenum, termtype``; ``descriptors`` holds
    ``dui, term, treenum``. Each node yields one row per proper prefix and per
    descriptor row at that prefix, or one row with NULL labels when no heading
    sits there. One-segment nodes have no rows. No deduplication. Node columns
    named in ``carry`` are passed through after the closure columns.

    The headings are broadcast when their size is within
    :data:`~arborist.operators.sizing.BROADCAST_BYTES`. Otherwise each distinct path
    that has nodes right below it is expanded and labelled once, and the nodes are joined
    with the ancestors of that path. Either way the expanded nodes (nodes
    times depth, the largest table here) are never shuffled. ``nodes`` is then read
    twice, so pass nodes that are cheap to read.
    """
    targets = nodes.select(
        F.col("dui").alias("target_dui"),
        "term",
        F.col("treenum").alias("target_treenum"),
        "termtype",
        *carry,
    )
    labels = descriptors.select(
        F.col("treenum").alias("parent_treenum"),
        F.col("dui").alias("parent_dui"),
        F.col("term").alias("parent_term"),
    )
    if is_small(labels):
        prefixes = expand_paths(targets, "target_treenum", proper=True)
        labelled = prefixes.join(F.broadcast(labels), "parent_treenum", "left")
    else:
        below = targets.withColumn("path_above", parent_path("target_treenum")).where("path_above is not null")
        prefixes = expand_paths(below.select("path_above").distinct(), "path_above")
        labelled = below.join(prefixes.join(labels, "parent_treenum", "left"), "path_above")
    return labelled.select(
        "target_dui",
        "term",
        "target_treenum",
        "termtype",
        "parent_treenum",
        "parent_dui",
        "parent_term",
        *carry,
    )


def path_levels(scoped: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every level of every in-scope path, labelled with the path's own concept.

    ``dui`` and ``term`` describe the concept that owns the full path (looked
    up by ``cui``), not the ancestor; only ``parent_treenum`` and ``depth``
    describe the ancestor. Repeated positions add nothing. The lookup is
    joined before the expansion, so the join moves one row per path instead of
    one per level. Returns distinct rows, unsorted.
    """
    paths = scoped.select("cui", F.col("hcd").alias("treenum")).distinct()
    labels = lookup.select("cui", "dui", "term")
    labelled = paths.join(labels, "cui", "left").distinct()
    levels = expand_paths(labelled, "treenum")
    return levels.select("cui", "parent_treenum", "treenum", "depth", "dui", "term")


PATH_LEVEL_ORDER = ("cui", "treenum", "depth")
