"""Runnable analysis and quality jobs over a stored vocabulary snapshot.

Each job takes a session and the snapshot folder and returns a DataFrame.
Checks that quarantine rows write the flagged rows as a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.operators import curation, names, quality, reachability, suggest, tree
from arborist.operators.graft import graft_terms
from arborist.operators.graph import (
    DEFAULT_MAX_DEPTH,
    multi_seed_walk,
    shortest_walk_levels,
    walk_ancestors,
    walk_descendants,
)
from arborist.operators.terms import THESAURUS
from arborist.plans.hierarchy import (
    DISEASE_CATEGORY_SEED,
    build_concept_lookup,
    closure_descriptors,
    closure_waiting_terms,
)
from arborist.plans.jobs import snapshot_walk_state, publish, table_folder
from arborist.session import new_run_id
from arborist.sources.sinks import store_keys
from arborist.sources.tables import TABLE_NAMES, file_versions, load_vocabulary, read_table, table_path
from arborist.sources.versions import result_place

# Concept with the most incoming relations in the bundled vocabulary; the upward walk starts there.
HOT_CONCEPT_SEED = "C0000301"
# Category headings are the name kind 'HT'; every one seeds the multi-seed walk.
CATEGORY_NAME_KIND = "HT"
# Root path of the subtree report.
SUBTREE_ROOT = "C04"
# Word searched in curated rationales.
RATIONALE_WORD = "note"


# Tree shape from paths.


def position_prefixes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every thesaurus path expanded into its prefixes, itself included."""
    return tree.position_prefixes(read_table(spark, folder, "positions"))


def path_parent_child_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Direct parent-child adjacency derived from the dotted paths."""
    return tree.path_parent_child_edges(read_table(spark, folder, "positions"))


def descendant_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paths and concepts anywhere below every path."""
    return tree.descendant_counts(read_table(spark, folder, "positions"))


def subtree_members_job(spark: SparkSession, folder: str, root: str = SUBTREE_ROOT) -> DataFrame:
    """Concepts and paths inside the subtree rooted at ``root``."""
    return tree.subtree_members(read_table(spark, folder, "positions"), root)


def concept_depths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of paths and shallowest and deepest position of each concept."""
    return tree.concept_depths(read_table(spark, folder, "positions"))


def leaf_headings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main headings with nothing below them."""
    t = load_vocabulary(spark, folder)
    return tree.leaf_headings(t.positions, t.atoms)


def multi_branch_headings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts placed under more than one top-level tree."""
    return tree.multi_branch_headings(read_table(spark, folder, "positions"))


def concept_ancestor_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Concept-level ancestors from paths with the shortest distance."""
    return tree.concept_ancestor_pairs(read_table(spark, folder, "positions"))


def tree_shape_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paths and concepts at each depth of each top-level tree."""
    return tree.tree_shape_profile(read_table(spark, folder, "positions"))


def child_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of direct child paths of every path."""
    return tree.child_counts(read_table(spark, folder, "positions"))


def orphan_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Paths whose immediate parent path belongs to no concept."""
    return tree.orphan_paths(read_table(spark, folder, "positions"))


def approx_subtree_size_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of subtree size per top-level tree."""
    return tree.approx_subtree_size_quantiles(read_table(spark, folder, "positions"))


def related_pair_common_ancestor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Deepest shared path prefix of each related concept pair."""
    t = load_vocabulary(spark, folder)
    return tree.related_pair_common_ancestor(t.positions, t.relations)


# Names.


def ambiguous_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised thesaurus names that belong to more than one concept."""
    return names.ambiguous_names(read_table(spark, folder, "atoms"))


def normalized_name_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised name to concepts, vocabularies and codes."""
    return names.normalized_name_index(read_table(spark, folder, "atoms"))


def curated_name_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated terms whose name already exists in the thesaurus."""
    t = load_vocabulary(spark, folder)
    return names.curated_name_matches(t.extensions, t.atoms)


def name_word_frequencies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences and concepts in thesaurus names."""
    return store_keys(names.name_word_frequencies(read_table(spark, folder, "atoms")), "word-frequencies")


def name_token_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts whose names use the same set of words."""
    return names.name_token_collisions(read_table(spark, folder, "atoms"))


def heading_synonyms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every heading code with its distinct normalised names."""
    return names.heading_synonyms(read_table(spark, folder, "atoms"))


def concept_preferred_name_job(spark: SparkSession, folder: str) -> DataFrame:
    """One display name per concept."""
    return names.concept_preferred_name(read_table(spark, folder, "atoms"))


def code_crosswalk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Heading codes mapped to other vocabularies' codes of the same concept."""
    return names.code_crosswalk(read_table(spark, folder, "atoms"))


def translated_headings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main headings with their names in other languages."""
    return names.translated_headings(read_table(spark, folder, "atoms"))


def shared_code_concepts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes carried by several concepts."""
    return names.shared_code_concepts(read_table(spark, folder, "atoms"))


def vocabulary_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size and completeness per vocabulary and name kind."""
    return store_keys(names.vocabulary_profile(read_table(spark, folder, "atoms")), "vocabulary-profile")


def approx_distinct_names_per_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct normalised names per vocabulary."""
    return names.approx_distinct_names_per_vocabulary(read_table(spark, folder, "atoms"))


# Quality checks.


def malformed_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positions with a missing or malformed path, written to a quarantine table."""
    return publish(quality.malformed_paths(read_table(spark, folder, "positions")), "quarantine_positions")


def dangling_relations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Relation rows with missing or unknown ends, written to a quarantine table."""
    t = load_vocabulary(spark, folder)
    return publish(quality.dangling_relations(t.relations, t.atoms), "quarantine_relations")


def relation_inverse_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parent edges without their child edge, and the reverse."""
    return quality.relation_inverse_check(read_table(spark, folder, "relations"))


def edge_path_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parent edges and path steps that do not agree."""
    t = load_vocabulary(spark, folder)
    return quality.edge_path_consistency(t.positions, t.relations)


def duplicate_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total and distinct rows of each input table."""
    return quality.duplicate_row_counts({n: read_table(spark, folder, n) for n in TABLE_NAMES})


def unplaced_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting terms that found no parent heading."""
    t = load_vocabulary(spark, folder)
    return quality.unplaced_terms(closure_waiting_terms(t), closure_descriptors(t))


def generated_path_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generated paths of grafted terms that equal a real heading path."""
    t = load_vocabulary(spark, folder)
    descriptors = closure_descriptors(t)
    return quality.generated_path_collisions(graft_terms(descriptors, closure_waiting_terms(t)), descriptors)


def relation_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct pairs and busiest target per vocabulary, kind and label."""
    return store_keys(quality.relation_profile(read_table(spark, folder, "relations")), "relation-profile")


def supplemental_fanout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supplemental concepts mapped onto each heading."""
    return quality.supplemental_fanout(read_table(spark, folder, "relations"))


def supplemental_multi_mapped_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supplemental concepts mapped to more than one heading."""
    return quality.supplemental_multi_mapped(read_table(spark, folder, "relations"))


def approx_top_mapped_headings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 concepts receiving the most relation rows."""
    return quality.top_mapped_headings(read_table(spark, folder, "relations"), 20)


# Curated terms.


def curated_terms_intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate curated rows; write accepted rows and quarantined rows as two tables."""
    t = load_vocabulary(spark, folder)
    checked = curation.validate_curated_terms(t.extensions, t.atoms)
    run_id = new_run_id()
    accepted = publish(checked.where(F.col("problem").isNull()), "curated_accepted", run_id)
    rejected = publish(checked.where(F.col("problem").isNotNull()), "curated_quarantine", run_id)
    return accepted.unionByName(rejected)


def latest_curated_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the curated rows into the latest-per-code table of ``folder``.

    Added files are merged into the same table; a replaced file starts a new one.
    """
    extensions = read_table(spark, folder, "extensions")
    place = result_place(spark, "latest_curated_terms", table_path(folder, "extensions"), extensions)
    return curation.merge_latest_curated_terms(extensions, table_folder(spark, "latest_curated_terms", place))


def late_curated_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows filed earlier than a term with a smaller code."""
    return curation.late_curated_rows(read_table(spark, folder, "extensions"))


def rationale_keyword_search_job(spark: SparkSession, folder: str, word: str = RATIONALE_WORD) -> DataFrame:
    """Curated codes whose rationale mentions ``word``."""
    return curation.rationale_keyword_search(read_table(spark, folder, "extensions"), word)


def curated_parent_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated terms per declared parent and whether it is a heading."""
    t = load_vocabulary(spark, folder)
    return curation.curated_parent_load(t.extensions, t.atoms)


# Graph walks and reachability.


def walk_ancestors_job(
    spark: SparkSession, folder: str, seed: str = HOT_CONCEPT_SEED, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Edges reached by walking up from ``seed``."""
    relations = read_table(spark, folder, "relations")
    state = snapshot_walk_state(spark, relations, "ancestors", seed, max_depth)
    return walk_ancestors(relations, seed, max_depth, state)


def shortest_walk_levels_job(
    spark: SparkSession, folder: str, seed: str = DISEASE_CATEGORY_SEED, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """First level and number of levels at which each walked concept is reached."""
    relations = read_table(spark, folder, "relations")
    state = snapshot_walk_state(spark, relations, "descendants", seed, max_depth)
    return shortest_walk_levels(walk_descendants(relations, seed, max_depth, state))


def unlabelled_walk_ends_job(
    spark: SparkSession, folder: str, seed: str = DISEASE_CATEGORY_SEED, max_depth: int = DEFAULT_MAX_DEPTH
) -> DataFrame:
    """Concepts reached by the walk that get no label from the concept lookup."""
    t = load_vocabulary(spark, folder)
    state = snapshot_walk_state(spark, t.relations, "descendants", seed, max_depth)
    walk = walk_descendants(t.relations, seed, max_depth, state)
    ends = walk.select(F.col("parent_cui").alias("cui"), "level").unionByName(
        walk.select(F.col("child_cui").alias("cui"), "level")
    )
    labelled = build_concept_lookup(t).select("cui").distinct()
    # One row per concept before the join, so that no concept is hot there.
    first = ends.groupBy("cui").agg(F.min("level").cast("int").alias("first_level"))
    return first.join(labelled, "cui", "left_anti")


def multi_seed_walk_job(spark: SparkSession, folder: str, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """The descendant walk from every category heading at once."""
    t = load_vocabulary(spark, folder)
    seeds = (
        t.atoms.where((F.col("sab") == THESAURUS) & (F.col("tty") == CATEGORY_NAME_KIND))
        .select(F.col("cui").alias("seed"))
        .distinct()
    )
    state = snapshot_walk_state(spark, t.relations, "multi-seed", max_depth, file_versions(spark, t.atoms))
    return multi_seed_walk(t.relations, seeds, max_depth, state)


def parent_edge_closure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every ancestor of every concept along parent edges, with the fewest steps."""
    return reachability.parent_edge_closure(read_table(spark, folder, "relations"))


def walk_cycle_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Concepts on a cycle of parent or broader edges."""
    return reachability.walk_cycle_check(read_table(spark, folder, "relations"))


def mapping_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the supplemental mapping graph."""
    return reachability.mapping_components(read_table(spark, folder, "relations"))


# Suggestions learned from existing placements.


def curated_parent_suggestion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a parent heading for every curated term from its name and rationale.

    The votes are learned from the headings' own names, from the names of
    supplemental concepts placed under headings by mapping edges and from the other
    curated terms; a term's own placement is left out.
    ``agrees`` tells whether the suggestion equals a parent code the curator
    declared for that term.
    """
    t = load_vocabulary(spark, folder)
    headings = (
        t.atoms.where((F.col("sab") == THESAURUS) & (F.col("tty") == "MH") & F.col("code").isNotNull())
        .select("cui", F.col("code").alias("label"))
        .distinct()
    )
    own_names = t.atoms.where((F.col("sab") == THESAURUS) & F.col("str").isNotNull()).select(
        "cui", F.col("str").alias("text")
    )
    by_name = own_names.join(headings, "cui", "inner").select("text", "label")
    supplements = t.atoms.where(
        (F.col("sab") == THESAURUS) & (F.col("tty") == "NM") & F.col("str").isNotNull()
    ).select(F.col("cui").alias("cui1"), F.col("str").alias("text"))
    edges = mapping_pairs(t.relations)
    by_mapping = (
        edges.join(supplements, "cui1", "inner")
        .join(headings.withColumnRenamed("cui", "cui2"), "cui2", "inner")
        .select("text", "label")
    )
    curated = t.extensions.where(F.col("childdui").isNotNull())
    declared = curated.select(F.col("childdui").alias("id"), F.col("parentdui").alias("label")).distinct()
    known = declared.join(headings.select("label").distinct(), "label", "left_semi")
    texts = curated.groupBy(F.col("childdui").alias("id")).agg(
        F.array_join(F.sort_array(F.collect_set(F.concat_ws(" ", "suppterm", "rationale"))), " ").alias("text")
    )
    own = known.groupBy("id").agg(F.collect_set("label").alias("own"))
    queries = store_keys(texts.join(own, "id", "left"), "curated-texts")
    by_curator = queries.select("text", F.explode("own").alias("label"))
    examples = by_name.unionByName(by_mapping).unionByName(by_curator)
    suggested = suggest.suggest_labels(queries, suggest.word_votes(examples))
    agrees = declared.withColumn("agrees", F.lit(True))
    return suggested.join(agrees, ["id", "label"], "left").select(
        F.col("id").alias("childdui"),
        F.col("label").alias("suggested_parent"),
        "score",
        F.coalesce("agrees", F.lit(False)).alias("agrees"),
    )


def mapping_pairs(relations: DataFrame) -> DataFrame:
    """Distinct ``(cui1, cui2)`` of supplemental mapping edges with both ends."""
    return quality.mapping_rows(relations).select("cui1", "cui2").distinct()


def supplemental_heading_suggestion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the heading each supplemental concept should be mapped from.

    Votes are learned from the names of supplemental concepts and the headings their
    mapping edges point to. A concept is scored without its own edges.
    ``already_mapped`` tells whether the suggested heading is one it is mapped from today.
    """
    t = load_vocabulary(spark, folder)
    named = t.atoms.where((F.col("sab") == THESAURUS) & (F.col("tty") == "NM") & F.col("str").isNotNull())
    # All names of a concept are one text, so that it counts once.
    texts = named.groupBy(F.col("cui").alias("cui1")).agg(F.array_join(F.sort_array(F.collect_set("str")), " ").alias("text"))
    edges = mapping_pairs(t.relations)
    own = edges.groupBy("cui1").agg(F.collect_set("cui2").alias("own"))
    queries = store_keys(texts.join(own, "cui1", "left").withColumnRenamed("cui1", "id"), "supplemental-names")
    examples = queries.select("text", F.explode("own").alias("label"))
    suggested = suggest.suggest_labels(queries, suggest.word_votes(examples))
    mapped = edges.select(F.col("cui1").alias("id"), F.col("cui2").alias("label"), F.lit(True).alias("hit"))
    return suggested.join(mapped, ["id", "label"], "left").select(
        F.col("id").alias("cui"),
        F.col("label").alias("suggested_heading"),
        "score",
        F.coalesce("hit", F.lit(False)).alias("already_mapped"),
    )
