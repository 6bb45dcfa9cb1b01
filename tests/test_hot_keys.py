"""Joins on a key that holds most rows are split by adaptive execution."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arborist.operators import paths, sizing
from arborist.operators.paths import ancestor_closure
from arborist.operators.quality import dangling_relations
from arborist.operators.terms import supplemental_terms
from arborist.session import small_tasks
from arborist.sources.sinks import write_table
from fixtures import atoms_df

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    # A partition is split between the tasks that wrote it, so these small inputs need several of them.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_settings(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_hot_concept_is_split(spark, skew_settings):
    # Made-up relations: four of five point at concept K1.
    relations = spark.range(0, 60_000, 1, 8).selectExpr(
        "id as rel_id", "concat('S', id) as cui1", "if(id % 5 > 0, 'K1', concat('K', id % 997)) as cui2",
        "'MSH' as sab", "'RB' as rel", "'mapped_from' as rela",
    )
    headings = atoms_df(spark, [(f"K{i}", "MSH", "MH", f"D{i}", "name") for i in range(997)])
    scoped = headings.selectExpr("cui", "'C01' as hcd")
    names = relations.selectExpr("rel_id as atom_id", "cui1 as cui", "'MSH' as sab", "'NM' as tty", "cui1 as code", "cui1 as str")
    atoms = headings.drop("lat", "suppress").unionByName(names)
    for job in (dangling_relations(relations, atoms), supplemental_terms(relations, atoms, scoped)):
        job.collect()
        assert "skew=true" in job._jdf.queryExecution().executedPlan().toString()


def test_closure_is_the_same_when_headings_are_too_large_to_broadcast(spark, monkeypatch):
    headings = [("D1", "Root", "C01"), ("D2", "Twig", "C01.1"), ("D3", "Twin", "C01.1"), (None, None, "C02.5.7")]
    nodes = [("S1", "Leaf", "C01.1.1", "SUPP"), ("S1", "Leaf", "C01.1.1", "SUPP"), ("S2", None, "C02.5.7.1", "SUPP")]
    nodes += [(*heading, "DESC") for heading in headings] + [("S3", "Lost", None, "SUPP")]
    descriptors = spark.createDataFrame(headings, "dui string, term string, treenum string")
    placed = spark.createDataFrame(nodes, "dui string, term string, treenum string, termtype string")
    expected = ancestor_closure(placed, descriptors)
    monkeypatch.setattr(paths, "is_small", lambda df: False)
    shuffled = ancestor_closure(placed, descriptors)
    assert expected.count() == 13
    assert shuffled.exceptAll(expected).isEmpty() and expected.exceptAll(shuffled).isEmpty()
    # The nodes are joined by the path above them, not once per ancestor.
    assert "path_above" in shuffled._jdf.queryExecution().optimizedPlan().toString()


def test_tables_are_written_in_tasks_of_bounded_size(spark):
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set(sizes[0], "3m")
    try:
        with small_tasks(spark):
            assert [spark.conf.get(key) for key in sizes] == ["3m", "16m"]
        assert [spark.conf.get(key, None) for key in sizes] == ["3m", None]
    finally:
        spark.conf.unset(sizes[0])


def test_more_distinct_rows_are_written_in_more_tasks(spark, tmp_path):
    sizes = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    for key, value in sizes.items():
        spark.conf.set(key, value)
    try:
        write_table(spark.range(300_000).select(F.xxhash64("id").alias("id")).distinct(), f"{tmp_path}/ids")
    finally:
        for key in sizes:
            spark.conf.unset(key)
    stored = spark.read.parquet(f"{tmp_path}/ids")
    assert stored.count() == 300_000
    assert len(stored.inputFiles()) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_large_tables_are_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SORT_BYTES", 5000)
    rows = sizing.in_order(spark.range(2000).select((-F.col("id")).alias("id")), "id")
    assert rows.rdd.getNumPartitions() == 2000 * 44 // 5000 + 1
    assert [r.id for r in rows.collect()] == list(range(-1999, 1))
