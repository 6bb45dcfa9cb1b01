"""The stored closure after changes of curated terms, against a full rebuild."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

from arborist.plans import curated_drops
from arborist.plans.closure_store import open_closure_store, update_curated_terms
from arborist.plans.hierarchy import build_closure
from arborist.session import checkpoint_path
from arborist.sources.tables import EXTENSIONS_SCHEMA, load_vocabulary

HOT = "D000301"


def bag(df):
    return Counter(map(tuple, df.collect()))


def terms(spark, rows):
    # Made-up curated terms: code, name and parent code.
    return spark.createDataFrame([(c, n, p, None, "made up", None) for c, n, p in rows], EXTENSIONS_SCHEMA)


def test_updates_equal_a_rebuild(spark, data_root):
    tables = load_vocabulary(spark, os.path.join(data_root, "sf0.001"))
    log = open_closure_store(spark, tables, checkpoint_path(spark, "closure-store-test"))
    other = log.current("headings").where(f"heading.dui != '{HOT}'").first().heading.dui
    first = [("E3", "c", HOT), ("E1", "a", HOT), ("E1", "a", HOT), (None, "x", HOT), ("E5", None, other), ("E9", "z", "none")]
    states = [
        first,
        [*first, ("E2", "b", HOT), ("E5", "e", other)],
        [("E2", "b", HOT), ("E1", "a", HOT), (None, None, HOT), ("E2", "b", other)],
        [],
    ]
    before = bag(log.current("closure"))
    for number, rows in enumerate(states):
        changed = {tuple(r)[:-1]: r.copies for r in update_curated_terms(log, terms(spark, rows), str(number)).collect()}
        after = bag(log.current("closure"))
        assert after == bag(build_closure(replace(tables, extensions=terms(spark, rows))))
        assert changed == {row: after[row] - before[row] for row in before | after if after[row] != before[row]}
        if number == 1:
            # E1 and its copy come before the new E2 and keep their numbers.
            assert {r.child_dui for r in log.changes("placed").collect()} == {"E2", "E3", None, "E5"}
        before = after


def test_a_repeated_run_writes_nothing_and_later_versions_hold_curated_rows_only(spark, data_root, monkeypatch):
    logs = []

    def opened(*args):
        logs.append(open_closure_store(*args))
        return logs[-1]

    monkeypatch.setattr(curated_drops, "open_closure_store", opened)
    folder = os.path.join(data_root, "odd")
    first = bag(curated_drops.curated_closure_changes_job(spark, folder))
    versions = logs[0].versions()
    assert first and bag(curated_drops.curated_closure_changes_job(spark, folder)) == first
    assert logs[1].versions() == versions
    for version in versions[1:]:
        kinds = spark.read.parquet(f"{version.folder}/closure").select("termtype").distinct().collect()
        assert [r.termtype for r in kinds] == ["CUSTOM"]
