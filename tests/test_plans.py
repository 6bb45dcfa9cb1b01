"""Plans stay in the JVM, push filters into the scan and never pair all rows."""

from __future__ import annotations

import os
import uuid

import pytest

from arborist.operators.terms import NARROW_SCOPE, preferred_terms, scope_positions
from arborist.plans import analysis, jobs
from arborist.plans.hierarchy import closure_descriptors
from arborist.sources.tables import cluster_vocabulary, load_vocabulary
from fixtures import sort_rows

PLANNED = [
    jobs.descriptor_terms_job,
    jobs.supplemental_terms_job,
    jobs.preferred_terms_job,
    jobs.expand_node_paths_job,
    analysis.descendant_counts_job,
    analysis.concept_ancestor_pairs_job,
    analysis.related_pair_common_ancestor_job,
    analysis.ambiguous_names_job,
    analysis.name_token_collisions_job,
    analysis.relation_profile_job,
    analysis.dangling_relations_job,
    analysis.edge_path_consistency_job,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_scope_filter_reaches_the_parquet_scan(spark, data_root):
    text = plan_text(jobs.scope_positions_job(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters" in text and "StringStartsWith(hcd,C)" in text
    assert "ReadSchema: struct<cui:string,sab:string,hcd:string>" in text


def test_joins_of_clustered_tables_need_no_shuffle(spark, data_root):
    tables = load_vocabulary(spark, os.path.join(data_root, "sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # Small test tables would be broadcast.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        clustered = cluster_vocabulary(tables, f"clustered_{uuid.uuid4().hex}", 4)
        for build in (closure_descriptors, lambda t: preferred_terms(scope_positions(t.positions, NARROW_SCOPE), t.atoms)):
            joined = plan_text(build(clustered)).partition("SortMergeJoin")[2]
            assert joined and "Exchange" not in joined
            assert "Exchange" in plan_text(build(tables)).partition("SortMergeJoin")[2]
            assert sort_rows(map(tuple, build(clustered).collect())) == sort_rows(map(tuple, build(tables).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
