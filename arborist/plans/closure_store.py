"""The ancestor closure, stored once per vocabulary and kept current as curated terms change.

Headings and supplemental terms don't depend on curated terms, so their rows are
written by the first run and never again. Every placed curated term is stored with its
number under its heading path. When terms come or go, only the terms that sort
after the first change under a path can get another number: those are numbered anew, from
the number of the term before them, and only their closure rows are replaced.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.functions.paths import ordinal_path
from arborist.operators.graft import graft_terms, hierarchy_nodes
from arborist.operators.numbering import number_within_groups
from arborist.operators.paths import ancestor_closure
from arborist.operators.terms import CUSTOM_TAG
from arborist.plans.hierarchy import closure_descriptors, closure_waiting_terms, curated_terms
from arborist.session import checkpoint_path
from arborist.sources.change_log import ChangeLog, net_changes
from arborist.sources.sinks import store_keys, write_and_read
from arborist.sources.tables import VocabularyTables

_HEADING = "heading struct<dui: string, term: string, treenum: string>"
_TABLES = {
    "headings": f"{_HEADING}, supplemental_terms long",
    "terms": "child_dui string, parent_dui string, term string",
    "placed": f"{_HEADING}, child_dui string, term string, n long",
    "closure": "target_dui string, term string, target_treenum string, termtype string, "
    "parent_treenum string, parent_dui string, parent_term string",
}


def _order() -> Column:
    """The order of curated terms under a path: by code, then name, NULLs last."""
    return F.struct(F.col("child_dui").isNull(), "child_dui", F.col("term").isNull(), "term")


def open_closure_store(spark: SparkSession, tables: VocabularyTables, root: str) -> ChangeLog:
    """The closure store at ``root``; if there is none, one without curated terms is built."""
    log = ChangeLog(spark, root, _TABLES)
    if log.versions():
        return log
    headings = write_and_read(closure_descriptors(tables), checkpoint_path(spark, "headings"))
    waiting = closure_waiting_terms(replace(tables, extensions=tables.extensions.where("false")))
    waiting = write_and_read(waiting, checkpoint_path(spark, "supplemental-terms"))
    counts = waiting.groupBy(F.col("parent_dui").alias("dui")).agg(F.count(F.lit(1)).alias("supplemental_terms"))
    closure = ancestor_closure(hierarchy_nodes(headings, graft_terms(headings, waiting)), headings)
    one, none = F.lit(1).alias("copies"), F.lit(0).alias("copies")
    numbered = F.coalesce("supplemental_terms", F.lit(0)).alias("supplemental_terms")
    log.commit(
        "no curated terms",
        headings=headings.join(counts, "dui", "left").select(F.struct(*headings.columns).alias("heading"), numbered, one),
        closure=closure.select("*", one),
        terms=spark.createDataFrame([], _TABLES["terms"]).select("*", none),
        placed=spark.createDataFrame([], _TABLES["placed"]).select("*", none),
    )
    return log


def _renumbered(log: ChangeLog, came: DataFrame) -> DataFrame:
    """Changes of the placed terms, given the signed ``came`` under each heading path."""
    first = came.groupBy("heading").agg(F.min(_order()).alias("first"), F.first("supplemental_terms").alias("before"))
    own = store_keys(log.current("placed").join(first.select("heading", "first"), "heading"), "siblings")
    tail = own.where(_order() >= F.col("first"))
    last_before = own.where(_order() < F.col("first")).groupBy("heading").agg(F.max("n").alias("last"))
    start = first.join(last_before, "heading", "left").select("heading", F.coalesce("last", "before").alias("start"))
    term = ["heading", "child_dui", "term"]
    present = net_changes(tail.select(*term, F.lit(1).alias("copies")).unionByName(came.select(*term, "copies")))
    each = present.select(*term, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    order = [F.col("child_dui").asc_nulls_last(), F.col("term").asc_nulls_last()]
    ranked = number_within_groups(each.drop("copy"), ["heading"], order, "rank").join(start, "heading")
    after = ranked.select(*term, (F.col("start") + F.col("rank")).alias("n"), F.lit(1).alias("copies"))
    return net_changes(after.unionByName(tail.select(*term, "n", F.lit(-1).alias("copies"))))


def update_curated_terms(log: ChangeLog, extensions: DataFrame, state: str) -> DataFrame:
    """Bring the stored closure to the curated terms in ``extensions``, as the version ``state``.

    Returns the closure rows that came or went, with the number of ``copies``.
    """
    wanted = curated_terms(extensions).select(
        F.col("childdui").alias("child_dui"), F.col("parentdui").alias("parent_dui"), F.col("suppterm").alias("term")
    )
    signed = lambda rows, sign: rows.withColumn("copies", F.lit(sign))
    terms = store_keys(net_changes(signed(wanted, 1).unionByName(signed(log.current("terms"), -1))), "term-changes")
    headings = log.current("headings")
    came = terms.join(headings, F.col("parent_dui") == F.col("heading.dui")).drop("parent_dui")
    placed = store_keys(_renumbered(log, store_keys(came, "placement-changes")), "renumbered-terms")
    nodes = placed.select(
        F.col("child_dui").alias("dui"),
        "term",
        ordinal_path("heading.treenum", "n").alias("treenum"),
        F.lit(CUSTOM_TAG).alias("termtype"),
        "copies",
    )
    closure = net_changes(ancestor_closure(nodes, headings.select("heading.*"), carry=("copies",)))
    log.commit(state, terms=terms, placed=placed, closure=closure)
    return log.changes("closure")
