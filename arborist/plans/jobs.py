"""Runnable jobs over a stored vocabulary snapshot.

Every job takes a session and the folder that holds the snapshot's tables
(``atoms``, ``positions``, ``relations``, ``extensions`` as Parquet) and
returns a DataFrame. Jobs whose result is a published table write it under
the output directory (see :func:`arborist.session.output_dir`) in a folder of
its own per run, and return the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arborist.operators.graft import graft_terms, hierarchy_nodes, supplemental_paths
from arborist.operators.graph import (
    DEFAULT_MAX_DEPTH,
    LABELLED_WALK_ORDER,
    walk_descendants,
    walk_state_dir,
)
from arborist.operators.paths import PATH_LEVEL_ORDER
from arborist.operators.sizing import in_order
from arborist.operators.terms import (
    NARROW_SCOPE,
    WIDE_SCOPE,
    attachable_terms,
    descriptor_terms,
    preferred_terms,
    scope_positions,
    supplemental_terms,
)
from arborist.plans.hierarchy import (
    DISEASE_CATEGORY_SEED,
    build_closure,
    build_concept_lookup,
    build_labelled_walk,
    build_path_levels,
    closure_descriptors,
    closure_nodes,
    closure_waiting_terms,
    curated_terms,
    expanded_nodes,
)
from arborist.session import new_run_id, output_dir
from arborist.sources.sinks import write_and_read
from arborist.sources.tables import file_versions, load_vocabulary, read_table


def table_folder(spark: SparkSession, table: str, run_id: str | None = None) -> str:
    """Folder of one written table for one run."""
    return f"{output_dir(spark)}/{table}/{run_id or new_run_id()}"


def publish(df: DataFrame, table: str, run_id: str | None = None) -> DataFrame:
    """Write ``df`` as this run's copy of ``table`` and return the stored copy."""
    return write_and_read(df, table_folder(df.sparkSession, table, run_id))


# Stages of the closure job, each runnable on its own.


def scope_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct in-scope thesaurus positions (wide scope)."""
    return scope_positions(load_vocabulary(spark, folder).positions, WIDE_SCOPE)


def descriptor_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each main-heading name with every one of its in-scope paths."""
    return closure_descriptors(load_vocabulary(spark, folder))


def supplemental_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supplemental names paired with every code of the heading they map from."""
    t = load_vocabulary(spark, folder)
    return supplemental_terms(t.relations, t.atoms, scope_positions(t.positions, WIDE_SCOPE))


def attachable_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supplemental and curated terms waiting for a parent, tagged by origin."""
    return closure_waiting_terms(load_vocabulary(spark, folder))


def graft_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting terms hung under every path of their parent heading."""
    t = load_vocabulary(spark, folder)
    return graft_terms(closure_descriptors(t), closure_waiting_terms(t))


def hierarchy_nodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """All tree nodes: grafted terms plus the headings."""
    return closure_nodes(load_vocabulary(spark, folder))


def expand_node_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's path expanded into one row per prefix, itself included."""
    return expanded_nodes(load_vocabulary(spark, folder))


def ancestor_closure_job(spark: SparkSession, folder: str, curated_csv: str | None = None) -> DataFrame:
    """The closure table: every proper ancestor of every node, written and returned.

    The curated terms may come from a CSV file.
    """
    return publish(build_closure(load_vocabulary(spark, folder, curated_csv)), "ancestor_closure")


# The shared concept lookup and the path-level job.


def preferred_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per heading code with its best-ranked name and one path."""
    t = load_vocabulary(spark, folder)
    return preferred_terms(scope_positions(t.positions, NARROW_SCOPE), t.atoms)


def supplemental_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generated zero-padded paths of supplemental concepts."""
    t = load_vocabulary(spark, folder)
    return supplemental_paths(t.relations, t.atoms, scope_positions(t.positions, NARROW_SCOPE))


def concept_lookup_job(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The concept lookup, rebuilt from its inputs, written and returned."""
    return publish(build_concept_lookup(load_vocabulary(spark, folder)), "concept_lookup", run_id)


def path_levels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Path levels labelled from a lookup built once in this run; sorted."""
    tables = load_vocabulary(spark, folder)
    run_id = new_run_id()
    lookup = publish(build_concept_lookup(tables), "concept_lookup", run_id)
    levels = publish(build_path_levels(tables, lookup), "path_levels", run_id)
    return in_order(levels, *PATH_LEVEL_ORDER)


# The descendant walk.


def snapshot_walk_state(spark: SparkSession, relations: DataFrame, name: str, *params: object) -> str:
    """State folder of a walk over this exact version of ``relations`` with ``params``."""
    return walk_state_dir(spark, name, *params, file_versions(spark, relations))


def walk_descendants_job(
    spark: SparkSession,
    folder: str,
    seed: str = DISEASE_CATEGORY_SEED,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Edges reached by walking down from ``seed``, one row per edge and level."""
    relations = read_table(spark, folder, "relations")
    state = snapshot_walk_state(spark, relations, "descendants", seed, max_depth)
    return walk_descendants(relations, seed, max_depth, state)


def labelled_descendant_walk_job(
    spark: SparkSession,
    folder: str,
    seed: str = DISEASE_CATEGORY_SEED,
    max_depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """The labelled walk table: walk from ``seed``, label both ends, write; sorted."""
    tables = load_vocabulary(spark, folder)
    run_id = new_run_id()
    lookup = publish(build_concept_lookup(tables), "concept_lookup", run_id)
    state = snapshot_walk_state(spark, tables.relations, "descendants", seed, max_depth)
    labelled = build_labelled_walk(tables, lookup, seed, max_depth, state)
    return in_order(publish(labelled, "labelled_descendant_walk", run_id), *LABELLED_WALK_ORDER)


__all__ = [
    "ancestor_closure_job",
    "attachable_terms_job",
    "concept_lookup_job",
    "curated_terms",
    "descriptor_terms_job",
    "expand_node_paths_job",
    "graft_terms_job",
    "hierarchy_nodes_job",
    "labelled_descendant_walk_job",
    "path_levels_job",
    "preferred_terms_job",
    "publish",
    "scope_positions_job",
    "supplemental_paths_job",
    "supplemental_terms_job",
    "walk_descendants_job",
]
