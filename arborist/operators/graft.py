"""Grafting supplemental and curated terms onto the heading tree.

Generated paths are labels, not keys: they are never checked against real
paths and may collide with them, and adding a sibling can renumber the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.functions.paths import ordinal_path
from arborist.operators.numbering import number_within_groups
from arborist.operators.terms import (
    DESCRIPTOR_TAG,
    SUPPLEMENTAL_NAME,
    SUPPLEMENTAL_TAG,
    THESAURUS,
    mapped_edges,
)


def graft_terms(descriptors: DataFrame, terms: DataFrame) -> DataFrame:
    """Hang each waiting term under every path of its parent heading.

    ``descriptors`` holds ``dui, term, treenum``; ``terms`` holds
    ``child_dui, parent_dui, term, termtype``. A term meets every descriptor
    row whose ``dui`` equals its ``parent_dui`` exactly (NULL never matches).
    Within one descriptor row the matched terms are numbered 1, 2, ...:
    supplemental terms first, then by child code and name, NULLs last. The
    generated path is ``<treenum>.<n>`` without padding. Terms whose parent
    matches nothing are dropped.
    """
    d = descriptors.select(
        F.col("dui").alias("g_dui"), F.col("term").alias("g_term"), F.col("treenum").alias("g_treenum")
    )
    t = terms.select("child_dui", "parent_dui", F.col("term").alias("child_term"), "termtype")
    matched = t.join(d, t["parent_dui"] == d["g_dui"], "inner").withColumn(
        "origin_rank", F.when(F.col("termtype") == SUPPLEMENTAL_TAG, 0).otherwise(1)
    )
    numbered = number_within_groups(
        matched,
        ["g_dui", "g_term", "g_treenum"],
        [
            F.col("origin_rank").asc(),
            F.col("child_dui").asc_nulls_last(),
            F.col("child_term").asc_nulls_last(),
        ],
    )
    return numbered.select(
        F.col("child_dui").alias("dui"),
        F.col("child_term").alias("term"),
        ordinal_path("g_treenum", "n").alias("treenum"),
        "termtype",
    )


def hierarchy_nodes(descriptors: DataFrame, grafted: DataFrame) -> DataFrame:
    """All tree nodes: grafted terms plus the headings tagged ``DESC`` (no deduplication)."""
    desc = descriptors.select("dui", "term", "treenum", F.lit(DESCRIPTOR_TAG).alias("termtype"))
    return grafted.select("dui", "term", "treenum", "termtype").unionByName(desc)


def supplemental_paths(
    relations: DataFrame, atoms: DataFrame, scoped: DataFrame, sab: str = THESAURUS
) -> DataFrame:
    """Zero-padded generated paths for supplemental concepts under their heading's paths.

    Takes the distinct ``(cui1, cui2, code, str, hcd)`` of ``mapped_from``
    edges, the ``NM`` names of ``cui1`` and the in-scope positions of
    ``cui2``; numbers the rows within each ``hcd`` by ``cui1, cui2, str,
    code`` (NULLs last) and writes ``<hcd>.<nnn>`` with at least three digits
    (``001``, ``999``, ``1000``). Returns ``cui, dui, term, treenum``.
    """
    children = atoms.where(
        (F.col("sab") == sab) & (F.col("tty") == SUPPLEMENTAL_NAME)
    ).select(F.col("cui").alias("cui1"), "code", "str")
    parent_paths = scoped.select(F.col("cui").alias("cui2"), "hcd")
    rows = (
        mapped_edges(relations)
        .join(parent_paths, "cui2", "inner")
        .join(children, "cui1", "inner")
        .select("cui1", "cui2", "code", "str", "hcd")
        .distinct()
    )
    numbered = number_within_groups(
        rows,
        ["hcd"],
        [
            F.col("cui1").asc_nulls_last(),
            F.col("cui2").asc_nulls_last(),
            F.col("str").asc_nulls_last(),
            F.col("code").asc_nulls_last(),
        ],
    )
    return numbered.select(
        F.col("cui1").alias("cui"),
        F.col("code").alias("dui"),
        F.col("str").alias("term"),
        ordinal_path("hcd", "n", width=3).alias("treenum"),
    )


def concept_lookup(preferred: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Preferred names and generated supplemental paths stacked into one lookup.

    Not unique on ``cui``: a supplemental concept has one row per parent path.
    Columns ``cui, dui, term, treenum``.
    """
    cols = ["cui", "dui", "term", "treenum"]
    return preferred.select(*cols).unionByName(supplemental.select(*cols))
