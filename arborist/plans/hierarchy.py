"""The three hierarchy pipelines, composed from the operators.

* closure: graft supplemental and curated terms onto the heading tree, then
  list every proper ancestor path of every node with the heading found there;
* path levels: one row per level of every in-scope tree path, labelled from
  the concept lookup;
* labelled walk: walk relation edges down from a seed and label both ends from
  the concept lookup.

Each builder takes the input DataFrames and returns a lazy plan (the walk runs
its levels eagerly). Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.operators.graft import (
    concept_lookup,
    graft_terms,
    hierarchy_nodes,
    supplemental_paths,
)
from arborist.operators.graph import DEFAULT_MAX_DEPTH, label_edges, walk_descendants
from arborist.operators.paths import ancestor_closure, expand_paths, path_levels
from arborist.operators.terms import (
    CUSTOM_TAG,
    NARROW_SCOPE,
    WIDE_SCOPE,
    attachable_terms,
    descriptor_terms,
    preferred_terms,
    scope_positions,
    supplemental_terms,
    thesaurus_positions,
)
from arborist.session import checkpoint_path
from arborist.sources.sinks import write_and_read
from arborist.sources.tables import EXTENSION_COLUMNS, VocabularyTables

# Seed of the descendant walk over the bundled vocabulary: the category heading of diseases.
DISEASE_CATEGORY_SEED = "C0000102"


def curated_terms(extensions: DataFrame) -> DataFrame:
    """The curated term columns, picked by name and read as strings."""
    return extensions.select(*[F.col(c).cast("string").alias(c) for c in EXTENSION_COLUMNS])


def closure_descriptors(tables: VocabularyTables, prefixes=WIDE_SCOPE) -> DataFrame:
    """Headings with their in-scope paths (``dui, term, treenum``)."""
    return descriptor_terms(scope_positions(tables.positions, prefixes), tables.atoms)


def closure_waiting_terms(
    tables: VocabularyTables, prefixes=WIDE_SCOPE, custom_tag: str = CUSTOM_TAG
) -> DataFrame:
    """Supplemental and curated terms waiting for a parent heading."""
    scoped = scope_positions(tables.positions, prefixes)
    supp = supplemental_terms(tables.relations, tables.atoms, scoped)
    return attachable_terms(supp, curated_terms(tables.extensions), custom_tag)


def closure_nodes(
    tables: VocabularyTables, prefixes=WIDE_SCOPE, custom_tag: str = CUSTOM_TAG
) -> DataFrame:
    """Grafted terms plus headings (``dui, term, treenum, termtype``)."""
    descriptors = closure_descriptors(tables, prefixes)
    grafted = graft_terms(descriptors, closure_waiting_terms(tables, prefixes, custom_tag))
    return hierarchy_nodes(descriptors, grafted)


def build_closure(
    tables: VocabularyTables, prefixes=WIDE_SCOPE, custom_tag: str = CUSTOM_TAG
) -> DataFrame:
    """Every proper ancestor path of every node, labelled with the headings there.

    The headings feed both the grafting and the labels, so they are written
    once to the checkpoint directory and both read the stored copy.
    """
    spark = tables.atoms.sparkSession
    descriptors = write_and_read(
        closure_descriptors(tables, prefixes), checkpoint_path(spark, "descriptors")
    )
    grafted = graft_terms(descriptors, closure_waiting_terms(tables, prefixes, custom_tag))
    return ancestor_closure(hierarchy_nodes(descriptors, grafted), descriptors)


def expanded_nodes(tables: VocabularyTables, prefixes=WIDE_SCOPE) -> DataFrame:
    """Every node's path expanded into one row per prefix, itself included."""
    return expand_paths(closure_nodes(tables, prefixes), "treenum")


def build_concept_lookup(tables: VocabularyTables, prefixes=NARROW_SCOPE) -> DataFrame:
    """Preferred name and one path per heading code, plus generated supplemental paths."""
    scoped = scope_positions(tables.positions, prefixes)
    preferred = preferred_terms(scoped, tables.atoms)
    supplemental = supplemental_paths(tables.relations, tables.atoms, scoped)
    return concept_lookup(preferred, supplemental)


def build_path_levels(
    tables: VocabularyTables, lookup: DataFrame, prefixes=NARROW_SCOPE
) -> DataFrame:
    """Every level of every in-scope path, labelled from ``lookup`` (unsorted)."""
    paths = thesaurus_positions(tables.positions, prefixes).select("cui", "hcd")
    return path_levels(paths, lookup)


def build_labelled_walk(
    tables: VocabularyTables,
    lookup: DataFrame,
    seed: str = DISEASE_CATEGORY_SEED,
    max_depth: int = DEFAULT_MAX_DEPTH,
    state_dir: str | None = None,
) -> DataFrame:
    """Walk down from ``seed`` and label both ends of each reached edge (unsorted)."""
    walk = walk_descendants(tables.relations, seed, max_depth, state_dir)
    return label_edges(walk, lookup)
