"""Scheduled builds over one vocabulary snapshot, and exports.

* :func:`vocabulary_build` writes the lookup, closure, path-level and walk
  tables from one snapshot. The four tables are written into a staging folder
  of the run; only after all four succeed is a one-row manifest appended that
  names the folder, so readers (:func:`read_published`) see all four or none.
* :func:`export_closure_by_top` writes the closure as one folder per top-level
  tree, replacing earlier output of the same trees only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from arborist.functions.paths import top_segment
from arborist.operators.graph import DEFAULT_MAX_DEPTH, LABELLED_WALK_ORDER
from arborist.operators.paths import PATH_LEVEL_ORDER
from arborist.plans.hierarchy import (
    DISEASE_CATEGORY_SEED,
    build_closure,
    build_concept_lookup,
    build_labelled_walk,
    build_path_levels,
)
from arborist.plans.jobs import snapshot_walk_state
from arborist.session import input_fingerprint, new_run_id, output_dir, small_tasks
from arborist.sources.sinks import write_and_read
from arborist.sources.tables import VocabularyTables, load_vocabulary

BUILD_TABLES = ("concept_lookup", "ancestor_closure", "path_levels", "labelled_descendant_walk")
_MANIFEST_SCHEMA = StructType(
    [
        StructField("run_id", StringType(), False),
        StructField("folder", StringType(), False),
        StructField("published_at", StringType(), False),
    ]
)
_COUNT_SCHEMA = StructType([StructField("output", StringType(), False), StructField("row_count", LongType(), False)])


def snapshot_id(tables: VocabularyTables) -> str:
    """Identity of a snapshot: a hash of the files behind its four tables."""
    return input_fingerprint(
        tables.atoms.inputFiles(),
        tables.positions.inputFiles(),
        tables.relations.inputFiles(),
        tables.extensions.inputFiles(),
    )


def vocabulary_build(
    tables: VocabularyTables,
    root: str,
    seed: str = DISEASE_CATEGORY_SEED,
    max_depth: int = DEFAULT_MAX_DEPTH,
    walk_state: str | None = None,
) -> DataFrame:
    """Build and publish the four hierarchy tables; return ``output, row_count``.

    The concept lookup is built once, written, and the path-level and walk
    tables are labelled from the written copy.
    """
    spark = tables.atoms.sparkSession
    run_id = new_run_id()
    staging = f"{root.rstrip('/')}/staging/{run_id}"
    lookup = write_and_read(build_concept_lookup(tables), f"{staging}/concept_lookup")
    written = {
        "concept_lookup": lookup,
        "ancestor_closure": write_and_read(build_closure(tables), f"{staging}/ancestor_closure"),
        "path_levels": write_and_read(build_path_levels(tables, lookup), f"{staging}/path_levels"),
        "labelled_descendant_walk": write_and_read(
            build_labelled_walk(tables, lookup, seed, max_depth, walk_state),
            f"{staging}/labelled_descendant_walk",
        ),
    }
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count") for name, df in written.items()],
    ).collect()
    stamp = run_id.split("-")[0]
    spark.createDataFrame([(run_id, staging, stamp)], _MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/manifest"
    )
    return spark.createDataFrame([(r.output, r.row_count) for r in counts], _COUNT_SCHEMA)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``table`` of the latest published build under ``root``."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/manifest")
    latest = manifest.orderBy(F.col("run_id").desc()).limit(1).collect()
    if not latest:
        raise FileNotFoundError(f"no published build under {root}")
    stored = spark.read.parquet(f"{latest[0].folder}/{table}")
    if table == "path_levels":
        return stored.orderBy(*PATH_LEVEL_ORDER)
    if table == "labelled_descendant_walk":
        return stored.orderBy(*LABELLED_WALK_ORDER)
    return stored


def vocabulary_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled build of the four hierarchy tables from the snapshot in ``folder``."""
    tables = load_vocabulary(spark, folder)
    root = f"{output_dir(spark)}/vocabulary_build/{snapshot_id(tables)}"
    state = snapshot_walk_state(spark, tables.relations, "descendants", DISEASE_CATEGORY_SEED, DEFAULT_MAX_DEPTH)
    return vocabulary_build(tables, root, walk_state=state)


def export_closure_by_top(closure: DataFrame, target: str) -> DataFrame:
    """Write closure rows under ``target/top=<tree>/`` and return ``top, row_count``.

    Dynamic partition overwrite replaces only the trees present in this
    export; other trees' folders stay as they are. The closure is computed
    once, and the written rows are counted.
    """
    spark, written = closure.sparkSession, Observation()
    with_top = closure.withColumn("top", top_segment("target_treenum"))
    observed = with_top.observe(written, F.collect_set("top").alias("tops"))
    with small_tasks(spark):
        (
            observed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("top")
            .parquet(target)
        )
    tops = written.get["tops"]
    if not tops:
        return spark.createDataFrame([], "top string, row_count long")
    stored = spark.read.schema(with_top.schema).parquet(target).where(F.col("top").isin(tops))
    return stored.groupBy("top").agg(F.count(F.lit(1)).alias("row_count"))


def closure_export_by_top_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export this snapshot's closure split by top-level tree."""
    tables = load_vocabulary(spark, folder)
    target = f"{output_dir(spark)}/closure_by_top/{snapshot_id(tables)}"
    return export_closure_by_top(build_closure(tables), target)


__all__ = [
    "BUILD_TABLES",
    "closure_export_by_top_job",
    "export_closure_by_top",
    "read_published",
    "snapshot_id",
    "vocabulary_build",
    "vocabulary_build_job",
]
