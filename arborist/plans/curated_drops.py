"""Jobs that build and update the closure from dropped CSV files of curated terms."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.plans.closure_store import open_closure_store, update_curated_terms
from arborist.plans.hierarchy import build_closure
from arborist.plans.jobs import publish
from arborist.session import checkpoint_path, input_fingerprint, output_dir
from arborist.sources.curated_files import read_curated_files
from arborist.sources.sinks import write_and_read
from arborist.sources.tables import EXTENSION_COLUMNS, VocabularyTables, file_versions, load_vocabulary, read_table


def _dropped_terms(spark: SparkSession, folder: str) -> tuple[VocabularyTables, DataFrame]:
    """The vocabulary with the terms of all usable files; files that lack a column are set aside."""
    parsed = read_curated_files(read_table(spark, folder, "curated_files"))
    parsed = write_and_read(parsed, checkpoint_path(spark, "curated-files"))
    publish(parsed.where("not readable").select("file_id"), "unusable_curated_files")
    terms = parsed.where("readable").drop("file_id", "readable")
    return replace(load_vocabulary(spark, folder), extensions=terms), terms


def curated_file_closure_job(spark: SparkSession, folder: str) -> DataFrame:
    """The closure table with the curated terms of all dropped files."""
    return publish(build_closure(_dropped_terms(spark, folder)[0]), "ancestor_closure")


def _term_states(terms: DataFrame) -> tuple[str, str]:
    """Names for the earlier terms and for all terms; equal terms have equal names."""
    content = F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in EXTENSION_COLUMNS]).cast("decimal(38,0)")
    earlier = F.when(~F.col("is_new"), content)
    sums = terms.agg(F.count(earlier), F.sum(earlier), F.count(content), F.sum(content)).first()
    return f"{sums[0]} terms, {sums[1]}", f"{sums[2]} terms, {sums[3]}"


def curated_closure_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closure rows that appear or disappear with the files of the latest day.

    The closure is stored once per version of the vocabulary. A run brings it to the terms
    of the earlier files, unless an earlier run left it there, and then to those of all
    files; a repeated run over the same files changes nothing and returns the same rows.
    """
    tables, terms = _dropped_terms(spark, folder)
    files = [file_versions(spark, t) for t in (tables.atoms, tables.positions, tables.relations)]
    log = open_closure_store(spark, tables, f"{output_dir(spark)}/closure_store/{input_fingerprint(*files)}")
    before, after = _term_states(terms)
    states = log.states()
    if states[-2:] != [before, after]:
        if states[-1] != before:
            update_curated_terms(log, terms.where("not is_new"), before)
        update_curated_terms(log, terms, after)
    return log.changes("closure").withColumnRenamed("copies", "change")
