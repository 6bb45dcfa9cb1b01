"""Analyses of the tree as stored in dotted paths.

All of them start from :func:`thesaurus_paths`, the distinct ``(cui, hcd)`` of
the thesaurus with a non-NULL path taken as stored (malformed paths included).
Subtree questions ("what lies below p") are answered by expanding every path
into its proper prefixes and grouping on the prefix, which is an equi-join or
aggregation instead of a comparison of all path pairs. A top-level heading
with a large subtree only makes its prefix a hot grouping key, and Spark
combines those groups on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.functions.paths import parent_path, path_prefix, prefix_depths, segment_count, top_segment
from arborist.operators.terms import MAIN_HEADING, THESAURUS
from arborist.sources.sinks import store_keys


def thesaurus_paths(positions: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Distinct ``(cui, hcd)`` of one vocabulary's positions with a path, as stored."""
    return (
        positions.where((F.col("sab") == sab) & F.col("hcd").isNotNull())
        .select("cui", "hcd")
        .distinct()
    )


def _proper_prefixes(paths: DataFrame) -> DataFrame:
    """``cui, hcd, prefix, k, s``: each proper prefix (first k of s segments)."""
    with_s = paths.select("cui", "hcd", segment_count("hcd").alias("s"))
    exploded = with_s.select("cui", "hcd", "s", F.explode(prefix_depths("hcd", proper=True)).alias("k"))
    return exploded.select("cui", "hcd", path_prefix("hcd", F.col("k")).alias("prefix"), "k", "s")


def position_prefixes(positions: DataFrame) -> DataFrame:
    """One row per prefix of every path, itself included: ``cui, hcd, prefix, depth``."""
    paths = thesaurus_paths(positions)
    expanded = paths.select("cui", "hcd", F.explode(prefix_depths("hcd")).alias("depth"))
    return expanded.select(
        "cui", "hcd", path_prefix("hcd", F.col("depth")).alias("prefix"), F.col("depth").cast("int")
    )


def path_parent_child_edges(positions: DataFrame) -> DataFrame:
    """Direct parent-child adjacency derived from the paths.

    A child path without its last segment names its parent path; every
    concept owning that parent path is a parent. One-segment paths have none.
    """
    paths = thesaurus_paths(positions)
    children = paths.select(
        F.col("cui").alias("child_cui"),
        F.col("hcd").alias("child_treenum"),
        parent_path("hcd").alias("parent_treenum"),
    ).where(F.col("parent_treenum").isNotNull())
    parents = paths.select(F.col("cui").alias("parent_cui"), F.col("hcd").alias("parent_treenum"))
    return (
        children.join(parents, "parent_treenum", "inner")
        .select("parent_cui", "parent_treenum", "child_cui", "child_treenum")
        .distinct()
    )


def descendant_counts(positions: DataFrame) -> DataFrame:
    """For every path: distinct paths and distinct concepts anywhere below it.

    Matching is by whole segments (``C04.5`` is not below ``C04.55``). Leaves
    get 0 and 0.
    """
    paths = thesaurus_paths(positions)
    below = (
        _proper_prefixes(paths)
        .groupBy("prefix")
        .agg(
            F.countDistinct("hcd").alias("descendant_paths"),
            F.countDistinct("cui").alias("descendant_concepts"),
        )
    )
    distinct_paths = paths.select(F.col("hcd").alias("prefix")).distinct()
    return distinct_paths.join(below, "prefix", "left").select(
        F.col("prefix").alias("treenum"),
        F.coalesce("descendant_paths", F.lit(0)).cast("long").alias("descendant_paths"),
        F.coalesce("descendant_concepts", F.lit(0)).cast("long").alias("descendant_concepts"),
    )


def subtree_members(positions: DataFrame, root: str = "C04", sab: str = THESAURUS) -> DataFrame:
    """Concepts and paths in the subtree rooted at ``root``, with depth below it (root = 0)."""
    root_depth = root.count(".") + 1
    inside = positions.where(
        (F.col("sab") == sab) & ((F.col("hcd") == root) | F.col("hcd").startswith(root + "."))
    )
    return (
        inside.select("cui", "hcd")
        .distinct()
        .withColumn("depth", (segment_count("hcd") - F.lit(root_depth)).cast("int"))
    )


def concept_depths(positions: DataFrame) -> DataFrame:
    """Per concept: number of distinct paths and its shallowest and deepest segment count."""
    paths = thesaurus_paths(positions).withColumn("s", segment_count("hcd"))
    return paths.groupBy("cui").agg(
        F.count(F.lit(1)).alias("paths"),
        F.min("s").cast("int").alias("min_depth"),
        F.max("s").cast("int").alias("max_depth"),
    )


def leaf_headings(positions: DataFrame, atoms: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Main headings none of whose paths has another path below it; ``cui, paths``."""
    paths = thesaurus_paths(positions, sab)
    internal = _proper_prefixes(paths).select(F.col("prefix").alias("hcd")).distinct()
    headings = atoms.where((F.col("sab") == sab) & (F.col("tty") == MAIN_HEADING)).select("cui")
    heading_paths = paths.join(headings, "cui", "left_semi")
    with_children = heading_paths.join(internal, "hcd", "left_semi").select("cui")
    return (
        heading_paths.join(with_children, "cui", "left_anti")
        .groupBy("cui")
        .agg(F.count(F.lit(1)).alias("paths"))
    )


def multi_branch_headings(positions: DataFrame) -> DataFrame:
    """Concepts placed under two or more top-level trees: ``cui, tops, branches``."""
    tops = thesaurus_paths(positions).select("cui", top_segment("hcd").alias("top")).distinct()
    grouped = tops.groupBy("cui").agg(F.array_sort(F.collect_list("top")).alias("tops"))
    return grouped.select("cui", "tops", F.size("tops").cast("int").alias("branches")).where(
        F.col("branches") >= 2
    )


def concept_ancestor_pairs(positions: DataFrame) -> DataFrame:
    """Concept-level ancestors from paths, with the shortest distance in segments.

    Each proper prefix of a concept's path that is itself the path of some
    concept makes that concept an ancestor at distance ``s - k``. A concept is
    its own ancestor only when one of its paths lies below another of its own.
    """
    paths = thesaurus_paths(positions)
    nearest = (
        _proper_prefixes(paths)
        .groupBy("cui", "prefix")
        .agg(F.min(F.col("s") - F.col("k")).alias("distance"))
    )
    owners = paths.select(F.col("cui").alias("ancestor_cui"), F.col("hcd").alias("prefix"))
    return (
        nearest.join(owners, "prefix", "inner")
        .groupBy("cui", "ancestor_cui")
        .agg(F.min("distance").cast("int").alias("distance"))
    )


def tree_shape_profile(positions: DataFrame) -> DataFrame:
    """Distinct paths and concepts at each depth of each top-level tree."""
    paths = thesaurus_paths(positions).select(
        "cui", "hcd", top_segment("hcd").alias("top"), segment_count("hcd").alias("depth")
    )
    return paths.groupBy("top", "depth").agg(
        F.countDistinct("hcd").alias("paths"), F.countDistinct("cui").alias("concepts")
    ).select("top", F.col("depth").cast("int"), "paths", "concepts")


def child_counts(positions: DataFrame) -> DataFrame:
    """Number of direct child paths of every path that has any: ``treenum, children``."""
    hcds = thesaurus_paths(positions).select("hcd").distinct()
    per_parent = (
        hcds.select(parent_path("hcd").alias("treenum"))
        .where(F.col("treenum").isNotNull())
        .groupBy("treenum")
        .agg(F.count(F.lit(1)).alias("children"))
    )
    return per_parent.join(hcds.select(F.col("hcd").alias("treenum")), "treenum", "left_semi")


def orphan_paths(positions: DataFrame) -> DataFrame:
    """Paths whose immediate parent path belongs to no concept."""
    paths = thesaurus_paths(positions)
    hcds = paths.select(F.col("hcd").alias("missing_prefix")).distinct()
    candidates = paths.select("cui", "hcd", parent_path("hcd").alias("missing_prefix")).where(
        F.col("missing_prefix").isNotNull()
    )
    return candidates.join(hcds, "missing_prefix", "left_anti").select("cui", "hcd", "missing_prefix")


def approx_subtree_size_quantiles(positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of subtree size per top-level tree.

    ``percentile_approx`` keeps a bounded sketch per group, so no group is
    sorted; with the default accuracy the rank error is at most 1/10,000 of
    the group's size. ``paths`` is exact.
    """
    sizes = descendant_counts(positions).select(
        top_segment("treenum").alias("top"), F.col("descendant_paths").alias("size")
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    grouped = sizes.groupBy("top").agg(F.count(F.lit(1)).alias("paths"), q.alias("q"))
    return grouped.select(
        "top",
        "paths",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def related_pair_common_ancestor(
    positions: DataFrame, relations: DataFrame, rel: str = "RO"
) -> DataFrame:
    """For each related pair, the deepest whole-segment path prefix both share.

    Instead of comparing every path of one concept with every path of the
    other, each side's paths are expanded into prefixes and the two sides are
    equi-joined on ``(concept, prefix)``; equal prefix strings have equal
    depth. Ties at the greatest depth go to the smallest prefix. Pairs that
    share no first segment get NULL and 0.
    """
    paths = thesaurus_paths(positions)
    owners = paths.select("cui").distinct()
    pairs = (
        relations.where(
            (F.col("rel") == rel)
            & F.col("cui1").isNotNull()
            & F.col("cui2").isNotNull()
            & (F.col("cui1") != F.col("cui2"))
        )
        .select("cui1", "cui2")
        .distinct()
        .join(owners.select(F.col("cui").alias("cui1")), "cui1", "left_semi")
        .join(owners.select(F.col("cui").alias("cui2")), "cui2", "left_semi")
    )
    # Stored, so that adaptive execution can split the pairs of a hot concept.
    pairs = store_keys(pairs, "related-pairs")
    prefixes = (
        paths.select("cui", "hcd", F.explode(prefix_depths("hcd")).alias("depth"))
        .select("cui", path_prefix("hcd", F.col("depth")).alias("prefix"), "depth")
        .distinct()
    )
    left = prefixes.select(F.col("cui").alias("cui1"), "prefix", "depth")
    right = prefixes.select(F.col("cui").alias("cui2"), "prefix")
    shared = (
        pairs.join(left, "cui1", "inner")
        .join(right, ["cui2", "prefix"], "inner")
        .groupBy("cui1", "cui2")
        .agg(F.min(F.struct((-F.col("depth")).alias("neg_depth"), F.col("prefix"))).alias("best"))
        .select("cui1", "cui2", F.col("best.prefix").alias("common_path"), (-F.col("best.neg_depth")).alias("depth"))
    )
    return pairs.join(shared, ["cui1", "cui2"], "left").select(
        "cui1",
        "cui2",
        "common_path",
        F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
    )
