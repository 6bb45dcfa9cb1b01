"""Walks that take several levels per job: restarts, large graphs and depth bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arborist.operators import graph, sizing
from arborist.session import checkpoint_path
from test_properties import brute_walk, relations

# A chain of 12 concepts with a shortcut, so that concepts are reached at several levels.
CHAIN = [(f"N{i + 1}", f"N{i}") for i in range(12)] + [("N5", "N1"), ("N9", "N5"), ("N0", "TOP")]


def found(walk):
    return {tuple(r) for r in walk.collect()}


def test_levels_per_job_and_graph_size_do_not_change_the_walk(spark, monkeypatch):
    table, expected = relations(spark, CHAIN), brute_walk(CHAIN, "N0")
    assert max(level for *_, level in expected) == 13
    for levels in (5, 20):
        monkeypatch.setattr(graph, "LEVELS_PER_JOB", levels)
        assert found(graph.walk_descendants(table, "N0")) == expected
    # Edges beyond the bound are not broadcast.
    monkeypatch.setattr(graph, "BROADCAST_BYTES", 0)
    short = [e for e in CHAIN if int(e[0][1:]) < 5]
    assert found(graph.walk_descendants(relations(spark, short), "N0")) == brute_walk(short, "N0")


def test_a_restarted_walk_resumes_after_the_last_stored_level(spark, monkeypatch):
    state, table = checkpoint_path(spark, "walk-test"), relations(spark, CHAIN)
    monkeypatch.setattr(graph, "LEVELS_PER_JOB", 4)
    store, steps = graph._store, []

    def interrupted(spark, state_dir, step, df, measure):
        if step == 3 and 3 not in steps:
            steps.append(3)
            raise RuntimeError("executor lost")
        steps.append(step)
        return store(spark, state_dir, step, df, measure)

    monkeypatch.setattr(graph, "_store", interrupted)
    with pytest.raises(RuntimeError, match="executor lost"):
        graph.walk_descendants(table, "N0", state_dir=state)
    assert found(graph.walk_descendants(table, "N0", state_dir=state)) == brute_walk(CHAIN, "N0")
    assert steps == [0, 1, 2, 3, 3, 4]


def test_the_depth_bound_is_exact(spark):
    table = relations(spark, CHAIN)
    assert graph.walk_descendants(table, "N0", max_depth=13).count() == len(brute_walk(CHAIN, "N0"))
    with pytest.raises(graph.WalkDepthError, match="level 13"):
        graph.walk_descendants(table, "N0", max_depth=12)


def test_a_lookup_with_very_long_names_is_not_broadcast(spark):
    def plan(name_bytes):
        name = F.repeat(F.lit("n"), name_bytes)
        lookup = spark.range(40_000).select(F.col("id").cast("string").alias("cui"), name.alias("term"))
        return spark.range(5).join(sizing.broadcast_if_small(lookup), F.col("cui") == F.col("id").cast("string"))

    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert hinted(plan(20)) and not hinted(plan(4_000))


def test_nodes_of_a_level_are_broadcast_only_if_few(spark, monkeypatch):
    nodes = spark.createDataFrame([("N1",), ("N2",), ("N3",)], "start string")
    edges = spark.createDataFrame([("N1", "N4")], "start string, end string")
    for bound, sent in ((1 << 20, False), (32 * 100, False)):
        monkeypatch.setattr(graph, "BROADCAST_BYTES", bound)
        plan = graph._to_join_once(nodes).join(edges, "start")._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == sent
