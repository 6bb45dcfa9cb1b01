"""A stored walk brought to new releases, against a fresh walk."""

from __future__ import annotations

import random

import pytest

from arborist.operators.graph import WalkDepthError, walk_descendants
from arborist.plans.walk_store import open_walk_store, update_walk
from arborist.session import checkpoint_path
from test_properties import random_dag, relations


def found(walk):
    rows = [tuple(r)[:3] for r in walk.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_updates_equal_a_fresh_walk(spark):
    rng = random.Random(6)
    # The seed keeps, loses and regains a parent without a name.
    edges = [("N000", None), *random_dag(9, nodes=25, edges=60)]
    log = open_walk_store(spark, relations(spark, edges), "N000", checkpoint_path(spark, "walk-store-test"))
    before = found(log.current("walk"))
    assert before == found(walk_descendants(relations(spark, edges), "N000")) and len(before) > 40
    for release in range(2):
        kept = [e for e in edges if rng.random() > 0.15 and (release == 1 or e[1])]
        new = [*kept, *rng.sample(random_dag(20 + release, nodes=25, edges=60), 12), *kept[:3]]
        new += [("N000", None)] if release == 1 else [("N000", "N999")]
        changes = update_walk(log, relations(spark, new), "N000", str(release)).collect()
        after = found(walk_descendants(relations(spark, new), "N000"))
        assert found(log.current("walk")) == after
        assert {tuple(r)[:3] for r in changes if r.copies == 1} == after - before
        assert {tuple(r)[:3] for r in changes if r.copies == -1} == before - after
        assert before != after
        edges, before = new, after
    assert update_walk(log, relations(spark, edges), "N000", "same").collect() == []


def test_a_release_with_a_cycle_fails_and_leaves_the_store_as_it_was(spark):
    edges = [("A", "TOP"), ("B", "A"), ("C", "B")]
    log = open_walk_store(spark, relations(spark, edges), "A", checkpoint_path(spark, "walk-store-test"), max_depth=5)
    before = found(log.current("walk"))
    with pytest.raises(WalkDepthError, match="beyond the bound of 5"):
        update_walk(log, relations(spark, [*edges, ("A", "C")]), "A", "cycle", max_depth=5)
    assert found(log.current("walk")) == before and log.states() == ["first release"]
