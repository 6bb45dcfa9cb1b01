"""The hierarchy pipelines on the hand-worked vocabulary, row by row."""

from __future__ import annotations

import pytest

from arborist.operators.graph import WalkDepthError, label_edges, walk_descendants
from arborist.operators.paths import expand_paths
from arborist.plans.hierarchy import (
    build_closure,
    build_concept_lookup,
    build_path_levels,
    closure_nodes,
)
from fixtures import EXTENSIONS, RELATIONS, golden_tables, rows, sort_rows

CLOSURE = """\
D2,Left,C01.001,DESC,C01,D1,Root
D3,Right,C01.200,DESC,C01,D1,Root
D4,Shared,C01.001.300,DESC,C01,D1,Root
D4,Shared,C01.001.300,DESC,C01.001,D2,Left
D4,Shared,C01.200.300,DESC,C01,D1,Root
D4,Shared,C01.200.300,DESC,C01.200,D3,Right
D6,Group,M01.955,DESC,M01,,
D7,Mind,F03.100,DESC,F03,,
S9,Rare,C01.1,SUPP,C01,D1,Root
S9,Rare,C01.001.300.1,SUPP,C01,D1,Root
S9,Rare,C01.001.300.1,SUPP,C01.001,D2,Left
S9,Rare,C01.001.300.1,SUPP,C01.001.300,D4,Shared
S9,Rare,C01.200.300.1,SUPP,C01,D1,Root
S9,Rare,C01.200.300.1,SUPP,C01.200,D3,Right
S9,Rare,C01.200.300.1,SUPP,C01.200.300,D4,Shared
E1,Added,C01.001.300.2,CUSTOM,C01,D1,Root
E1,Added,C01.001.300.2,CUSTOM,C01.001,D2,Left
E1,Added,C01.001.300.2,CUSTOM,C01.001.300,D4,Shared
E1,Added,C01.200.300.2,CUSTOM,C01,D1,Root
E1,Added,C01.200.300.2,CUSTOM,C01.200,D3,Right
E1,Added,C01.200.300.2,CUSTOM,C01.200.300,D4,Shared"""

LOOKUP = """\
K1,D1,Root,C01
K2,D2,Left,C01.001
K3,D3,Right,C01.200
K4,D4,Shared,C01.001.300
K6,D6,Group,M01.955
K9,S9,Rare,C01.001
K9,S9,Rare,C01.001.300.001
K9,S9,Rare,C01.200.300.001"""

LEVELS = """\
K1,C01,C01,1,D1,Root
K2,C01,C01.001,1,D2,Left
K2,C01.001,C01.001,2,D2,Left
K3,C01,C01.200,1,D3,Right
K3,C01.200,C01.200,2,D3,Right
K4,C01,C01.001.300,1,D4,Shared
K4,C01.001,C01.001.300,2,D4,Shared
K4,C01.001.300,C01.001.300,3,D4,Shared
K4,C01,C01.200.300,1,D4,Shared
K4,C01.200,C01.200.300,2,D4,Shared
K4,C01.200.300,C01.200.300,3,D4,Shared
K6,M01,M01.955,1,D6,Group
K6,M01.955,M01.955,2,D6,Group"""

WALK = """\
K0,K1,1
K1,K2,2
K1,K3,2
K1,K4,2
K2,K4,3
K3,K4,3
K4,K5,3
K4,K5,4
K4,K9,3
K4,K9,4"""


def parse(text, ints=(), keep_order=False):
    out = []
    for line in text.splitlines():
        values = [v if v != "" else None for v in line.split(",")]
        out.append(tuple(int(v) if i in ints else v for i, v in enumerate(values)))
    return out if keep_order else sort_rows(out)


def test_closure_has_the_hand_worked_rows(spark):
    assert rows(build_closure(golden_tables(spark))) == parse(CLOSURE)


def test_expansion_gives_one_row_per_prefix(spark):
    nodes = closure_nodes(golden_tables(spark))
    expanded = expand_paths(nodes, "treenum")
    assert expanded.count() == 33
    for r in expanded.collect():
        assert r.treenum.startswith(r.parent_treenum)
        assert r.parent_treenum.count(".") + 1 == r.depth


def test_lookup_keeps_smallest_path_and_generated_paths(spark):
    assert rows(build_concept_lookup(golden_tables(spark))) == parse(LOOKUP)


def test_path_levels_are_sorted_and_labelled_with_own_concept(spark):
    t = golden_tables(spark)
    levels = build_path_levels(t, build_concept_lookup(t)).orderBy("cui", "treenum", "depth")
    got = [tuple(r) for r in levels.collect()]
    assert got == parse(LEVELS, ints=(3,), keep_order=True)


def test_walk_from_root_reaches_edges_at_every_level(spark):
    walk = walk_descendants(golden_tables(spark).relations, "K1")
    assert rows(walk) == parse(WALK, ints=(2,))
    for r in walk.where("level > 1").collect():
        assert walk.where(f"level = {r.level - 1} and child_cui = '{r.parent_cui}'").count() > 0


def test_labelled_walk_multiplies_supplemental_edges(spark):
    t = golden_tables(spark)
    labelled = label_edges(walk_descendants(t.relations, "K1"), build_concept_lookup(t))
    assert labelled.count() == 14
    k0 = labelled.where("parent_cui = 'K0'").first()
    assert k0.parent_dui is None and k0.child_dui == "D1"


@pytest.mark.parametrize("seed", ["K0", "K5"])
def test_seed_without_parent_edge_gives_empty_walk(spark, seed):
    walk = walk_descendants(golden_tables(spark).relations, seed)
    assert walk.count() == 0
    assert walk.columns == ["parent_cui", "child_cui", "level"]


def test_cycle_fails_instead_of_truncating(spark):
    cyclic = RELATIONS + [("K1", "K4", "MSH", "RB", None)]
    with pytest.raises(WalkDepthError):
        walk_descendants(golden_tables(spark, relations=cyclic).relations, "K1", max_depth=20).count()


def test_repeated_curated_row_takes_the_next_numbers(spark):
    extensions = EXTENSIONS + [EXTENSIONS[0]]
    closure = build_closure(golden_tables(spark, extensions=extensions))
    paths = {r.target_treenum for r in closure.where("termtype = 'CUSTOM'").collect()}
    assert paths == {"C01.001.300.2", "C01.001.300.3", "C01.200.300.2", "C01.200.300.3"}


def test_header_only_curated_file_leaves_headings_and_supplements(spark):
    assert build_closure(golden_tables(spark, extensions=[])).count() == 15


def test_a_thousand_and_one_siblings_keep_distinct_paths(spark):
    atoms = [("K1", "MSH", "MH", "D1", "Root")] + [
        (f"S{i:04d}", "MSH", "NM", f"S{i:04d}", f"Supplement {i}") for i in range(1001)
    ]
    positions = [("K1", "MSH", "C01")]
    relations = [(f"S{i:04d}", "K1", "MSH", "RB", "mapped_from") for i in range(1001)]
    lookup = build_concept_lookup(golden_tables(spark, atoms, positions, relations, []))
    generated = sorted(r.treenum for r in lookup.where("dui like 'S%'").collect())
    assert len(set(generated)) == 1001
    assert {"C01.001", "C01.999", "C01.1000", "C01.1001"} <= set(generated)


def test_code_with_only_entry_and_other_names_picks_entry_term(spark):
    atoms = [
        ("K1", "MSH", "XX", "D1", "Other kind"),
        ("K1", "MSH", "NM", "D1", "Supplement"),
        ("K1", "MSH", "ET", "D1", "Entry"),
    ]
    lookup = build_concept_lookup(golden_tables(spark, atoms, [("K1", "MSH", "C01")], [], []))
    assert [r.term for r in lookup.collect()] == ["Entry"]
