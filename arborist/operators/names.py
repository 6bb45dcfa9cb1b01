"""Analyses of the names table: normalised names, words, codes and languages.

Grouping by normalised name makes equal names meet whatever their case,
white space or Unicode form. Lists in the output (concepts of a name, names
of a code) are built from pre-deduplicated pairs, so each group collects only
its distinct members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.functions.names import name_kind_rank, name_words, normalize_name
from arborist.operators.terms import MAIN_HEADING, THESAURUS


def named_atoms(atoms: DataFrame, sab: str | None = THESAURUS) -> DataFrame:
    """Atoms of one vocabulary (all when ``sab`` is None) with a non-NULL name."""
    cond = F.col("str").isNotNull()
    if sab is not None:
        cond = cond & (F.col("sab") == sab)
    return atoms.where(cond)


def with_normalized_name(atoms: DataFrame, column: str = "str", out: str = "name") -> DataFrame:
    """Add the normalised name and drop rows whose name is empty."""
    return atoms.withColumn(out, normalize_name(column)).where(F.col(out) != "")


def ambiguous_names(atoms: DataFrame) -> DataFrame:
    """Normalised thesaurus names carried by two or more concepts: ``name, concepts, cuis``."""
    pairs = with_normalized_name(named_atoms(atoms)).select("name", "cui").distinct()
    grouped = pairs.groupBy("name").agg(
        F.count(F.lit(1)).alias("concepts"), F.array_sort(F.collect_list("cui")).alias("cuis")
    )
    return grouped.where(F.col("concepts") >= 2)


def normalized_name_index(atoms: DataFrame) -> DataFrame:
    """Normalised name to the concepts, vocabularies and codes that carry it."""
    named = with_normalized_name(named_atoms(atoms, sab=None))
    return named.groupBy("name", "cui", "sab").agg(
        F.countDistinct("atom_id").alias("atoms"),
        F.array_sort(F.collect_set("code")).alias("codes"),
    )


def curated_name_matches(extensions: DataFrame, atoms: DataFrame) -> DataFrame:
    """Curated terms whose normalised name equals a thesaurus name: ``childdui, cui, code``."""
    curated = with_normalized_name(
        extensions.where(F.col("suppterm").isNotNull()), "suppterm"
    ).select("childdui", "name").distinct()
    names = with_normalized_name(named_atoms(atoms)).select("name", "cui", "code").distinct()
    return curated.join(names, "name", "inner").select("childdui", "cui", "code").distinct()


def name_word_frequencies(atoms: DataFrame) -> DataFrame:
    """Occurrences of each word in thesaurus names and the number of concepts using it."""
    distinct_atoms = named_atoms(atoms).dropDuplicates(["atom_id"])
    words = distinct_atoms.select("cui", F.explode(name_words("str")).alias("word"))
    return words.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("cui").alias("concepts")
    )


def name_token_collisions(atoms: DataFrame) -> DataFrame:
    """Concepts whose names use the same set of words: ``name_key, concepts, cuis``."""
    keyed = named_atoms(atoms).select(
        "cui",
        F.array_join(F.array_sort(F.array_distinct(name_words("str"))), " ").alias("name_key"),
    )
    pairs = keyed.where(F.col("name_key") != "").select("name_key", "cui").distinct()
    grouped = pairs.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("concepts"), F.array_sort(F.collect_list("cui")).alias("cuis")
    )
    return grouped.where(F.col("concepts") >= 2)


def heading_synonyms(atoms: DataFrame, code_prefix: str = "D") -> DataFrame:
    """Each heading code with its distinct normalised names and number of concepts."""
    named = with_normalized_name(
        named_atoms(atoms).where(F.col("code").isNotNull() & F.col("code").startswith(code_prefix))
    )
    return named.groupBy("code").agg(
        F.array_sort(F.collect_set("name")).alias("synonyms"),
        F.countDistinct("cui").alias("concepts"),
    )


def concept_preferred_name(atoms: DataFrame) -> DataFrame:
    """One display name per concept: best name kind, then smallest name, then atom id."""
    best = F.min(
        F.struct(
            name_kind_rank("tty").alias("rank"),
            F.col("str"),
            F.col("atom_id"),
            F.col("tty"),
            F.col("code"),
        )
    ).alias("best")
    return named_atoms(atoms).groupBy("cui").agg(best).select(
        "cui",
        F.col("best.str").alias("name"),
        F.col("best.tty").alias("tty"),
        F.col("best.code").alias("code"),
    )


def code_crosswalk(atoms: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Heading codes mapped to the codes other vocabularies give the same concept."""
    headings = (
        atoms.where((F.col("sab") == sab) & (F.col("tty") == MAIN_HEADING) & F.col("code").isNotNull())
        .select("cui", F.col("code").alias("dui"))
        .distinct()
    )
    others = (
        atoms.where((F.col("sab") != sab) & F.col("code").isNotNull())
        .select("cui", F.col("sab").alias("other_sab"), F.col("code").alias("other_code"))
        .distinct()
    )
    return headings.join(others, "cui", "inner").select("dui", "cui", "other_sab", "other_code").distinct()


def translated_headings(atoms: DataFrame, sab: str = THESAURUS, base_language: str = "ENG") -> DataFrame:
    """Each main heading with the names of its concept in other languages."""
    headings = (
        atoms.where(
            (F.col("sab") == sab)
            & (F.col("tty") == MAIN_HEADING)
            & F.col("code").isNotNull()
            & F.col("str").isNotNull()
        )
        .select("cui", F.col("code").alias("dui"), F.col("str").alias("heading"))
        .distinct()
    )
    translations = (
        atoms.where((F.col("lat") != base_language) & F.col("str").isNotNull())
        .select("cui", "lat", F.col("str").alias("name"))
        .distinct()
    )
    return headings.join(translations, "cui", "inner").select("dui", "heading", "lat", "name").distinct()


def shared_code_concepts(atoms: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Codes carried by several concepts: ``code, cuis, concepts, ttys``."""
    coded = atoms.where((F.col("sab") == sab) & F.col("code").isNotNull())
    grouped = coded.groupBy("code").agg(
        F.array_sort(F.collect_set("cui")).alias("cuis"),
        F.array_sort(F.collect_set("tty")).alias("ttys"),
    )
    return grouped.select(
        "code", "cuis", F.size("cuis").cast("int").alias("concepts"), "ttys"
    ).where(F.col("concepts") >= 2)


def vocabulary_profile(atoms: DataFrame) -> DataFrame:
    """Size and completeness per vocabulary and name kind."""
    return atoms.groupBy("sab", "tty").agg(
        F.countDistinct("atom_id").alias("atoms"),
        F.countDistinct("cui").alias("concepts"),
        F.countDistinct("code").alias("codes"),
        F.countDistinct(F.when(F.col("str").isNull(), F.col("atom_id"))).alias("null_names"),
    )


def approx_distinct_names_per_vocabulary(atoms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised names per vocabulary."""
    named = with_normalized_name(named_atoms(atoms, sab=None))
    return named.groupBy("sab").agg(F.approx_count_distinct("name", rsd).alias("names"))
