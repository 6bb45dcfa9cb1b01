"""Picking the thesaurus terms that feed the hierarchy.

Scope is a set of path prefixes: a position belongs to the scope when its
path, as stored, starts with one of them. The closure job uses the wide scope,
the shared concept lookup and the path-level job the narrow one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.functions.names import name_kind_rank
from arborist.functions.paths import starts_with_any
from arborist.sources.sinks import store_keys

# Source vocabulary of the thesaurus itself; compared exactly, so 'msh' is another vocabulary.
THESAURUS = "MSH"
# Path prefixes of the closure job: one behaviour branch, then whole disease and mental-disorder trees.
WIDE_SCOPE = ("M01.955", "C", "F03")
# Path prefixes of the concept lookup and the path-level job.
NARROW_SCOPE = ("M01.955", "C")

MAIN_HEADING = "MH"
SUPPLEMENTAL_NAME = "NM"
MAPPED_FROM = "mapped_from"
SUPPLEMENTAL_TAG = "SUPP"
CUSTOM_TAG = "CUSTOM"
DESCRIPTOR_TAG = "DESC"


def thesaurus_positions(positions: DataFrame, prefixes: Iterable[str], sab: str = THESAURUS) -> DataFrame:
    """Positions of one vocabulary whose path starts with any prefix (repeats kept)."""
    return positions.where((F.col("sab") == sab) & starts_with_any("hcd", prefixes))


def scope_positions(
    positions: DataFrame, prefixes: Iterable[str] = WIDE_SCOPE, sab: str = THESAURUS
) -> DataFrame:
    """Distinct ``(cui, hcd)`` of in-scope thesaurus positions."""
    return thesaurus_positions(positions, prefixes, sab).select("cui", "hcd").distinct()


def descriptor_terms(scoped: DataFrame, atoms: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Each main-heading name with every one of its in-scope paths.

    ``scoped`` holds ``cui, hcd`` (repeats allowed). Returns distinct
    ``dui, term, treenum``; NULL codes and names are kept as values and names
    are not normalised.
    """
    headings = atoms.where((F.col("sab") == sab) & (F.col("tty") == MAIN_HEADING)).select(
        "cui", F.col("code").alias("dui"), F.col("str").alias("term")
    )
    return (
        scoped.select("cui", F.col("hcd").alias("treenum"))
        .join(headings, "cui", "inner")
        .select("dui", "term", "treenum")
        .distinct()
    )


def mapped_edges(relations: DataFrame) -> DataFrame:
    """Distinct ``(cui1, cui2)`` of supplemental mapping edges, any vocabulary or kind."""
    return (
        relations.where(F.col("rela") == MAPPED_FROM)
        .select("cui1", "cui2")
        .where(F.col("cui2").isNotNull())
        .distinct()
    )


def supplemental_terms(
    relations: DataFrame, atoms: DataFrame, scoped: DataFrame, sab: str = THESAURUS
) -> DataFrame:
    """Supplemental names paired with every code of the in-scope heading they map from.

    An edge counts when its ``rela`` is ``mapped_from`` (any vocabulary or
    ``rel``) and its ``cui2`` owns an in-scope position. The child side is the
    ``NM`` names of ``cui1``; the parent side is every thesaurus code of
    ``cui2``. Returns distinct ``child_dui, parent_dui, tty, term``.
    """
    in_scope = scoped.select(F.col("cui").alias("cui2")).distinct()
    parents = (
        atoms.where(F.col("sab") == sab)
        .select(F.col("cui").alias("cui2"), F.col("code").alias("parent_dui"))
        .distinct()
        .join(in_scope, "cui2", "left_semi")
    )
    children = atoms.where(
        (F.col("sab") == sab) & (F.col("tty") == SUPPLEMENTAL_NAME)
    ).select(
        F.col("cui").alias("cui1"),
        F.col("code").alias("child_dui"),
        "tty",
        F.col("str").alias("term"),
    )
    return (
        mapped_edges(relations)
        .join(store_keys(parents, "parent-codes"), "cui2", "inner")
        .join(children, "cui1", "inner")
        .select("child_dui", "parent_dui", "tty", "term")
        .distinct()
    )


def attachable_terms(
    supplemental: DataFrame, extensions: DataFrame, custom_tag: str = CUSTOM_TAG
) -> DataFrame:
    """Supplemental terms and curated terms stacked, tagged by origin.

    Curated rows keep their values as stored and their repeats, and get a NULL
    ``tty``. Returns ``child_dui, parent_dui, tty, term, termtype``.
    """
    supp = supplemental.select(
        "child_dui", "parent_dui", "tty", "term", F.lit(SUPPLEMENTAL_TAG).alias("termtype")
    )
    custom = extensions.select(
        F.col("childdui").cast("string").alias("child_dui"),
        F.col("parentdui").cast("string").alias("parent_dui"),
        F.lit(None).cast("string").alias("tty"),
        F.col("suppterm").cast("string").alias("term"),
        F.lit(custom_tag).alias("termtype"),
    )
    return supp.unionByName(custom)


def preferred_terms(scoped: DataFrame, atoms: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """One row per code: its best-ranked name among in-scope concepts, with one path.

    Rank is ``MH`` < ``PEP`` < ``ET`` < ``NM`` < anything else; ties go to the
    smallest path, then concept, then name (NULL names last). NULL codes form
    one group. The pick is a ``min`` over a struct, which Spark combines on the
    map side, so a code with many names never gathers them in one task.
    """
    names = atoms.where(F.col("sab") == sab).select("cui", "code", "tty", "str")
    joined = scoped.select("cui", "hcd").join(names, "cui", "inner")
    best = F.min(
        F.struct(
            name_kind_rank("tty").alias("rank"),
            F.col("hcd"),
            F.col("cui"),
            F.col("str").isNull().alias("no_name"),
            F.col("str"),
        )
    ).alias("best")
    return joined.groupBy("code").agg(best).select(
        F.col("best.cui").alias("cui"),
        F.col("code").alias("dui"),
        F.col("best.str").alias("term"),
        F.col("best.hcd").alias("treenum"),
    )
