"""Checks and bookkeeping for the hand-curated term file.

Curators file terms with a declared parent code. These operators validate the
rows before grafting, keep the latest submission per term code, spot
out-of-order filings and search the free-text rationales.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arborist.functions.names import name_words
from arborist.operators.terms import MAIN_HEADING, THESAURUS
from arborist.session import checkpoint_dir
from arborist.sources.versions import read_if_present

CURATED_COLUMNS = ("childdui", "suppterm", "parentdui", "parentterm", "rationale", "submitted_at")
# Unicode-aware "only white space (or nothing)".
_BLANK = r"(?U)^\s*$"
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def heading_codes(atoms: DataFrame, sab: str = THESAURUS) -> DataFrame:
    """Distinct non-NULL codes of main-heading names: ``code``."""
    return (
        atoms.where((F.col("sab") == sab) & (F.col("tty") == MAIN_HEADING) & F.col("code").isNotNull())
        .select("code")
        .distinct()
    )


def _blank(c: str):
    return F.col(c).isNull() | F.col(c).rlike(_BLANK)


def with_problem(rows: DataFrame, atoms: DataFrame) -> DataFrame:
    """Add ``problem``: the first failing check of each curated row, or NULL.

    Checks in order: ``missing_code`` (code NULL or blank), ``missing_name``,
    ``missing_parent``, ``unknown_parent`` (the parent code, compared exactly
    as stored, is no main-heading code, so padded or lower-case codes fail).
    """
    return with_parent_problem(rows, heading_codes(atoms))


def with_parent_problem(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """:func:`with_problem` with the distinct heading ``codes`` at hand.

    Works on batch and streaming rows alike (a join with the static headings).
    """
    known = codes.select(F.col("code").alias("parentdui"), F.lit(True).alias("known"))
    problem = (
        F.when(_blank("childdui"), "missing_code")
        .when(_blank("suppterm"), "missing_name")
        .when(_blank("parentdui"), "missing_parent")
        .when(F.col("known").isNull(), "unknown_parent")
    )
    return rows.join(known, "parentdui", "left").select(*CURATED_COLUMNS, problem.alias("problem"))


def validate_curated_terms(extensions: DataFrame, atoms: DataFrame) -> DataFrame:
    """Each distinct curated row with its ``problem`` (see :func:`with_problem`)."""
    return with_problem(extensions.select(*CURATED_COLUMNS).distinct(), atoms)


def latest_per_code(rows: DataFrame) -> DataFrame:
    """One row per non-NULL ``childdui``: the latest submission.

    Ties on ``submitted_at`` go to the greatest ``suppterm``, then
    ``parentdui``, ``parentterm``, ``rationale``, NULLs lowest. The pick is a
    ``max`` over a struct, combined on the map side.
    """
    best = F.max(
        F.struct("submitted_at", "suppterm", "parentdui", "parentterm", "rationale")
    ).alias("best")
    return (
        rows.where(F.col("childdui").isNotNull())
        .groupBy("childdui")
        .agg(best)
        .select("childdui", *[F.col(f"best.{c}").alias(c) for c in CURATED_COLUMNS[1:]])
    )


LATEST_BUCKETS = 64


def _bucket(code_col: str = "childdui", buckets: int = LATEST_BUCKETS):
    return F.pmod(F.xxhash64(F.col(code_col)), F.lit(buckets)).cast("int")


def merge_latest_curated_terms(
    batch: DataFrame, target_path: str, buckets: int = LATEST_BUCKETS
) -> DataFrame:
    """Upsert a batch of curated rows into the table at ``target_path``, keyed by code.

    The table is partitioned by a hash bucket of the code. Only buckets that
    the batch touches are read, merged with the batch (keeping the latest row
    per code) and replaced; other buckets are left as they are. The merged
    buckets are first written to the checkpoint directory, so the replacement
    never reads the files it overwrites. Applying the same rows again, in any
    order or split into batches, leaves the same table. Returns the table.
    """
    spark = batch.sparkSession
    incoming = latest_per_code(batch).withColumn("bucket", _bucket(buckets=buckets))
    existing = read_if_present(spark, target_path, incoming.schema)
    if existing is not None:
        touched = incoming.select("bucket").distinct()
        current = existing.join(touched, "bucket", "left_semi").select(*CURATED_COLUMNS, "bucket")
        merged = latest_per_code(current.unionByName(incoming)).withColumn(
            "bucket", _bucket(buckets=buckets)
        )
    else:
        merged = incoming
    staged = f"{checkpoint_dir(spark).rstrip('/')}/merge/{uuid.uuid4().hex}"
    merged.write.parquet(staged)
    (
        spark.read.schema(merged.schema)
        .parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(target_path)
    )
    # Without any row, nothing is written.
    table = read_if_present(spark, target_path, merged.schema) or spark.createDataFrame([], merged.schema)
    return table.select(*CURATED_COLUMNS)


def late_curated_rows(extensions: DataFrame) -> DataFrame:
    """Submissions filed earlier than some term with a smaller code.

    For each distinct ``(childdui, submitted_at)``, the latest time among all
    smaller codes is a running maximum in code order. It is computed without a
    global window: codes are range-partitioned and numbered in order (the
    numbered copy is written to the checkpoint directory), each partition
    takes its own running maximum, and the maxima of earlier partitions (one
    row per partition) are carried in.
    """
    spark = extensions.sparkSession
    pairs = extensions.where(F.col("childdui").isNotNull()).select("childdui", "submitted_at").distinct()
    per_code = pairs.groupBy("childdui").agg(F.max("submitted_at").alias("code_max"))
    tagged = (
        per_code.repartitionByRange("childdui")
        .sortWithinPartitions("childdui")
        .withColumn("_tag", F.monotonically_increasing_id())
    )
    path = f"{checkpoint_dir(spark).rstrip('/')}/ordered/{uuid.uuid4().hex}"
    tagged.write.parquet(path)
    stored = (
        spark.read.schema(tagged.schema)
        .parquet(path)
        .withColumn("_part", F.shiftrightunsigned("_tag", 33))
    )
    part_max = stored.groupBy("_part").agg(F.max("code_max").alias("part_max"))
    carried = part_max.select(
        "_part",
        F.max("part_max")
        .over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carry"),
    )
    within = Window.partitionBy("_part").orderBy("_tag").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        stored.withColumn("running", F.max("code_max").over(within))
        .join(F.broadcast(carried), "_part", "left")
        .select("childdui", F.greatest("running", "carry").alias("prior_max"))
    )
    late = pairs.join(prior, "childdui", "inner").where(F.col("prior_max") > F.col("submitted_at"))
    lag = F.floor(
        (F.unix_micros("prior_max") - F.unix_micros("submitted_at")) / F.lit(1_000_000)
    ).cast("long")
    return late.select("childdui", "submitted_at", lag.alias("lag_seconds"))


def rationale_keyword_search(extensions: DataFrame, word: str = "note") -> DataFrame:
    """Curated codes whose rationale uses ``word`` as a whole word: ``childdui, hits``."""
    target = word.lower()
    rows = extensions.where(F.col("childdui").isNotNull() & F.col("rationale").isNotNull()).distinct()
    counted = rows.select(
        "childdui", F.size(F.filter(name_words("rationale"), lambda w: w == F.lit(target))).alias("hits")
    )
    return (
        counted.where(F.col("hits") > 0)
        .groupBy("childdui")
        .agg(F.sum("hits").cast("long").alias("hits"))
    )


def curated_parent_load(extensions: DataFrame, atoms: DataFrame) -> DataFrame:
    """Curated terms per declared parent (trimmed, upper case) and whether it is a heading."""
    rows = extensions.where(F.col("parentdui").isNotNull()).distinct()
    parents = rows.select(
        F.upper(F.regexp_replace("parentdui", _OUTER_SPACE, "")).alias("parent"), "childdui"
    ).where(F.col("parent") != "")
    load = parents.groupBy("parent").agg(F.countDistinct("childdui").alias("terms"))
    known = heading_codes(atoms).select(F.col("code").alias("parent"), F.lit(True).alias("hit"))
    return load.join(known, "parent", "left").select(
        "parent", "terms", F.coalesce("hit", F.lit(False)).alias("known")
    )
