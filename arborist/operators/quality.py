"""Data-quality checks and profiles over the vocabulary tables.

Each check returns the offending rows with a short problem label, so a job
can write them to a quarantine table and keep the rest. Anti- and semi-joins
keep every check a join on equal keys; hot keys (a concept that is the target
of a large share of relations) are split by adaptive skew handling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.operators.terms import MAPPED_FROM, THESAURUS
from arborist.operators.tree import thesaurus_paths
from arborist.functions.paths import parent_path
from arborist.sources.sinks import store_keys

# A well-formed thesaurus path: one capital letter, two digits, then groups of a
# dot and three or more digits, and nothing else.
WELL_FORMED_PATH = r"^[A-Z][0-9]{2}(\.[0-9]{3,})*\z"


def malformed_paths(positions: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Thesaurus positions whose path is NULL or not well formed."""
    rows = positions.where(F.col("sab") == sab).dropDuplicates(["position_id"])
    problem = F.when(F.col("hcd").isNull(), "null_path").when(
        ~F.col("hcd").rlike(WELL_FORMED_PATH), "bad_format"
    )
    return rows.select("position_id", "cui", "hcd", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def dangling_relations(relations: DataFrame, atoms: DataFrame) -> DataFrame:
    """Relation rows whose ends are NULL or name no concept of the names table."""
    known = store_keys(atoms.select("cui").distinct(), "known-concepts")
    rows = relations.dropDuplicates(["rel_id"]).select("rel_id", "cui1", "cui2", "sab", "rel")
    flagged = (
        rows.join(known.select(F.col("cui").alias("cui1"), F.lit(True).alias("known1")), "cui1", "left")
        .join(known.select(F.col("cui").alias("cui2"), F.lit(True).alias("known2")), "cui2", "left")
    )
    problem = (
        F.when(F.col("cui1").isNull(), "null_cui1")
        .when(F.col("cui2").isNull(), "null_cui2")
        .when(F.col("known1").isNull(), "unknown_cui1")
        .when(F.col("known2").isNull(), "unknown_cui2")
    )
    return flagged.select("rel_id", "cui1", "cui2", "sab", "rel", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def relation_inverse_check(relations: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Parent edges without the opposite child edge, and child edges without the parent edge."""
    edges = relations.where(
        (F.col("sab") == sab) & F.col("cui1").isNotNull() & F.col("cui2").isNotNull()
    )
    par = edges.where(F.col("rel") == "PAR").select("cui1", "cui2").distinct()
    chd = edges.where(F.col("rel") == "CHD").select("cui1", "cui2").distinct()

    def swapped(df: DataFrame) -> DataFrame:
        return df.select(F.col("cui2").alias("cui1"), F.col("cui1").alias("cui2"))

    no_child = par.join(swapped(chd), ["cui1", "cui2"], "left_anti").select(
        "cui1", "cui2", F.lit("PAR").alias("rel"), F.lit("CHD").alias("missing")
    )
    no_parent = chd.join(swapped(par), ["cui1", "cui2"], "left_anti").select(
        "cui1", "cui2", F.lit("CHD").alias("rel"), F.lit("PAR").alias("missing")
    )
    return no_child.unionByName(no_parent)


def edge_path_consistency(positions: DataFrame, relations: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Parent edges that no path step supports, and path steps that no edge records."""
    paths = thesaurus_paths(positions, sab)
    steps = (
        paths.select(F.col("cui").alias("child_cui"), parent_path("hcd").alias("hcd"))
        .where(F.col("hcd").isNotNull())
        .join(paths.select(F.col("cui").alias("parent_cui"), "hcd"), "hcd", "inner")
        .select("child_cui", "parent_cui")
        .distinct()
    )
    owners = store_keys(paths.select("cui").distinct(), "path-owners")
    edges = (
        relations.where(
            (F.col("sab") == sab)
            & (F.col("rel") == "PAR")
            & F.col("cui1").isNotNull()
            & F.col("cui2").isNotNull()
        )
        .select(F.col("cui1").alias("child_cui"), F.col("cui2").alias("parent_cui"))
        .distinct()
        .join(owners.select(F.col("cui").alias("child_cui")), "child_cui", "left_semi")
        .join(owners.select(F.col("cui").alias("parent_cui")), "parent_cui", "left_semi")
    )
    keys = ["child_cui", "parent_cui"]
    unsupported = edges.join(steps, keys, "left_anti").withColumn("finding", F.lit("edge_without_path"))
    unrecorded = steps.join(edges, keys, "left_anti").withColumn("finding", F.lit("path_without_edge"))
    return unsupported.unionByName(unrecorded).select("child_cui", "parent_cui", "finding")


def duplicate_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Total rows, distinct rows over all columns and repeats, per named table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            "row_count",
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def unplaced_terms(terms: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Waiting terms whose parent code matches no heading row (repeats kept)."""
    headings = store_keys(descriptors.select(F.col("dui").alias("parent_dui")).distinct(), "heading-codes")
    return terms.join(headings, "parent_dui", "left_anti").select(
        "child_dui", "parent_dui", "term", "termtype"
    )


def generated_path_collisions(grafted: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Generated paths of grafted terms that equal a real heading path."""
    g = grafted.select("treenum", F.col("dui").alias("grafted_dui")).distinct()
    d = descriptors.select("treenum", F.col("dui").alias("descriptor_dui")).distinct()
    return g.join(d, "treenum", "inner").select("treenum", "grafted_dui", "descriptor_dui")


def relation_profile(relations: DataFrame) -> DataFrame:
    """Rows, distinct concept pairs and the busiest target per vocabulary, kind and label.

    Counts are built bottom-up (per pair, then per target, then per group),
    each step combined on the map side, so the busiest target never gathers
    its rows in one task.
    """
    keys = ["sab", "rel", "rela"]
    per_pair = relations.groupBy(*keys, "cui2", "cui1").agg(F.count(F.lit(1)).alias("n"))
    per_target = per_pair.groupBy(*keys, "cui2").agg(
        F.sum("n").alias("n"),
        F.count(F.when(F.col("cui1").isNotNull() & F.col("cui2").isNotNull(), 1)).alias("pairs"),
    )
    top = F.min(
        F.when(F.col("cui2").isNotNull(), F.struct((-F.col("n")).alias("neg_rows"), F.col("cui2")))
    )
    grouped = per_target.groupBy(*keys).agg(
        F.sum("n").alias("row_count"),
        F.sum("pairs").alias("distinct_pairs"),
        top.alias("top"),
    )
    return grouped.select(
        *keys,
        F.col("row_count").cast("long"),
        F.col("distinct_pairs").cast("long"),
        F.col("top.cui2").alias("top_target"),
        (-F.col("top.neg_rows")).cast("long").alias("top_target_rows"),
    )


def mapping_rows(relations: DataFrame) -> DataFrame:
    """``mapped_from`` relation rows with both ends present."""
    return relations.where(
        (F.col("rela") == MAPPED_FROM) & F.col("cui1").isNotNull() & F.col("cui2").isNotNull()
    )


def supplemental_fanout(relations: DataFrame) -> DataFrame:
    """Supplemental concepts and distinct mapping rows per heading."""
    rows = mapping_rows(relations).select("cui1", "cui2", "sab", "rel").distinct()
    return rows.groupBy(F.col("cui2").alias("cui")).agg(
        F.countDistinct("cui1").alias("supplements"), F.count(F.lit(1)).alias("edges")
    )


def supplemental_multi_mapped(relations: DataFrame) -> DataFrame:
    """Supplemental concepts mapped to two or more headings, with the headings listed."""
    pairs = mapping_rows(relations).select("cui1", "cui2").distinct()
    grouped = pairs.groupBy(F.col("cui1").alias("cui")).agg(
        F.array_sort(F.collect_list("cui2")).alias("headings")
    )
    return grouped.select("cui", "headings", F.size("headings").cast("int").alias("mappings")).where(
        F.col("mappings") >= 2
    )


def top_mapped_headings(relations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` concepts that receive the most relation rows (repeats included).

    Counting is one map-side-combined aggregation and the top ``k`` is taken
    without a global sort, so the counts are exact at the cost of an estimate.
    Ties at the boundary go to the smallest concept id.
    """
    counts = (
        relations.where(F.col("cui2").isNotNull())
        .groupBy(F.col("cui2").alias("cui"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counts.orderBy(F.col("row_count").desc(), F.col("cui").asc()).limit(k)
