"""The closure written as one folder per top-level tree."""

from __future__ import annotations

from arborist.plans.snapshot import export_closure_by_top

COLUMNS = "target_dui string, target_treenum string, parent_treenum string"


def test_export_replaces_its_trees_and_counts_what_was_written(spark, tmp_path):
    target = str(tmp_path / "by_top")
    first = [("D1", "C01.1", "C01"), ("D2", "C01.2", "C01"), ("D3", "F03.1", "F03")]
    second = [("D4", "C01.1", "C01"), ("D5", "C02.1", "C02"), ("D5", "C02.1", "C02")]
    export_closure_by_top(spark.createDataFrame(first, COLUMNS), target)
    counts = export_closure_by_top(spark.createDataFrame(second, COLUMNS), target)
    assert {tuple(r) for r in counts.collect()} == {("C01", 1), ("C02", 2)}
    # The closure is not computed again to count its rows.
    assert counts.inputFiles() and all("by_top/top=" in file for file in counts.inputFiles())
    stored = spark.read.schema(COLUMNS + ", top string").parquet(target)
    assert sorted(r.target_dui for r in stored.collect()) == ["D3", "D4", "D5", "D5"]
    assert export_closure_by_top(spark.createDataFrame([], COLUMNS), target).isEmpty()
