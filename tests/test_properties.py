"""Operators against brute-force versions on small generated inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from arborist.operators import curation, reachability
from arborist.operators.graph import walk_descendants
from arborist.operators.numbering import number_within_groups
from arborist.sources.tables import EXTENSIONS_SCHEMA, RELATIONS_SCHEMA
from fixtures import sort_rows


def relations(spark, edges, rel="PAR", rela=None, sab="MSH"):
    rows = [(i, a, b, sab, rel, rela) for i, (a, b) in enumerate(edges)]
    return spark.createDataFrame(rows, RELATIONS_SCHEMA)


def random_dag(seed, nodes=40, edges=90):
    rng = random.Random(seed)
    out = set()
    while len(out) < edges:
        a, b = sorted(rng.sample(range(nodes), 2))
        out.add((f"N{b:03d}", f"N{a:03d}"))  # child has the larger number, so no cycle
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_numbering_matches_row_number_with_a_hot_group(spark, seed):
    rng = random.Random(seed)
    data = [("hot" if rng.random() < 0.4 else f"g{rng.randint(0, 30)}", rng.randint(0, 50), rng.choice(["a", "b", None]))
            for _ in range(3000)]
    df = spark.createDataFrame(data, "g string, x int, y string").repartition(7)
    order = [F.col("x").asc_nulls_last(), F.col("y").asc_nulls_last()]
    ours = number_within_groups(df, ["g"], order).select("g", "x", "y", "n")
    window = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sort_rows(tuple(r) for r in ours.collect()) == sort_rows(tuple(r) for r in window.collect())


def test_numbered_rows_are_not_shuffled_again(spark):
    data = [(i % 2 and "a" or None, i % 3 and "a" or None, i % 500) for i in range(3000)]
    df = spark.createDataFrame(data, "a string, b string, x int").select(F.struct("a", "b").alias("g"), "x")
    ours = number_within_groups(df, ["g"], [F.col("x")]).select("g", "x", "n")
    window = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("x")))
    assert ours.exceptAll(window).isEmpty() and window.exceptAll(ours).isEmpty()
    plan = ours._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Window" not in plan


def test_rows_without_groups_are_numbered_across_partitions(spark):
    df = spark.range(0, 4000, 1, 6).select((F.col("id") * 7 % 4000).alias("x")).repartition(5)
    assert number_within_groups(df, [], [F.col("x")]).where("n != x + 1").isEmpty()


def brute_walk(edges, seed, max_depth=100):
    parents = [(b, a) for a, b in edges]
    children = defaultdict(set)
    for a, b in edges:
        children[b].add(a)
    out = set()
    level = {(b, a, 1) for a, b in edges if a == seed}
    depth = 1
    while level and depth <= max_depth:
        out |= level
        nxt = set()
        for _, child, lv in level:
            for c in children[child]:
                nxt.add((child, c, lv + 1))
        level = nxt
        depth += 1
    del parents
    return out


@pytest.mark.parametrize("seed", [3, 4])
def test_walk_matches_brute_force(spark, seed):
    edges = random_dag(seed)
    start = edges[0][0]
    got = {tuple(r) for r in walk_descendants(relations(spark, edges), start).collect()}
    assert got == brute_walk(edges, start)


def brute_closure(edges):
    out = {}
    nodes = {x for e in edges for x in e}
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    for n in nodes:
        seen = {n: 0}
        queue = deque([n])
        while queue:
            v = queue.popleft()
            for w in adj[v]:
                if w not in seen:
                    seen[w] = seen[v] + 1
                    queue.append(w)
        for w, d in seen.items():
            if w != n:
                out[(n, w)] = d
    return out


def test_parent_edge_closure_matches_brute_force(spark):
    edges = random_dag(5) + [random_dag(5)[0]]
    got = {(r.cui, r.ancestor_cui): r.steps for r in reachability.parent_edge_closure(relations(spark, edges)).collect()}
    assert got == brute_closure(edges)


def test_parent_edge_closure_fails_on_cycle(spark):
    with pytest.raises(reachability.CycleError):
        reachability.parent_edge_closure(relations(spark, [("A", "B"), ("B", "C"), ("C", "A")])).count()


def test_cycle_check_finds_exactly_the_cycle_members(spark):
    edges = random_dag(6) + [("N000", "N039"), ("X", "X"), ("P", "Q"), ("Q", "R")]
    got = {r.cui for r in reachability.walk_cycle_check(relations(spark, edges)).collect()}
    closure = brute_closure([e for e in edges if e[0] != e[1]])
    expected = {a for (a, b) in closure if (b, a) in closure} | {"X"}
    assert got == expected


def test_components_match_union_find(spark):
    rng = random.Random(7)
    pairs = [(f"S{rng.randint(0, 60)}", f"H{rng.randint(0, 15)}") for _ in range(80)] + [("S1", "S1")]
    df = relations(spark, pairs, rel="RB", rela="mapped_from")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b:
            parent[find(a)] = find(b)
    members = defaultdict(set)
    for x in list(parent):
        members[find(x)].add(x)
    expected = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r.cui: (r.component, r.size) for r in reachability.mapping_components(df).collect()}
    assert got == expected


def test_cycle_check_tells_linked_rings_from_the_path_between_them(spark):
    ring = [(f"N{i:03d}", f"N{(i + 7) % 30:03d}") for i in range(30)]
    other = [("A1", "A2"), ("A2", "A3"), ("A3", "A1"), ("Z9", "Z9")]
    between = [("N004", "M1"), ("M1", "M2"), ("M2", "A2"), ("A3", "P1"), ("P1", "Z9")]
    got = [r.cui for r in reachability.walk_cycle_check(relations(spark, ring + other + between)).collect()]
    assert sorted(got) == sorted({a for a, _ in ring + other})


def test_components_of_long_chain_and_cycle(spark):
    rng = random.Random(11)
    ids = [f"C{n:04d}" for n in rng.sample(range(1000), 60)]
    chain, ring = ids[:45], ids[45:]
    pairs = list(zip(chain, chain[1:])) + list(zip(ring, ring[1:] + ring[:1]))
    pairs += pairs[:5] + [(b, a) for a, b in pairs[5:10]]  # repeated and reversed rows
    rows = [(i, a, b, "MSH", "RB", "mapped_from" if i % 2 else "mapped_to") for i, (a, b) in enumerate(pairs)]
    rows += [(900, ids[0], None, "MSH", "RB", "mapped_from"), (901, ids[1], "C9999", "MSH", "RB", "other")]
    got = {r.cui: (r.component, r.size) for r in reachability.mapping_components(spark.createDataFrame(rows, RELATIONS_SCHEMA)).collect()}
    expected = {c: (min(chain), len(chain)) for c in chain} | {c: (min(ring), len(ring)) for c in ring}
    assert got == expected


def curated_rows(spark, rows):
    return spark.createDataFrame(rows, EXTENSIONS_SCHEMA)


def t(day, sec=0):
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, seconds=sec)


def test_late_rows_match_brute_force(spark):
    rng = random.Random(8)
    data = [(f"E{rng.randint(0, 40):06d}", "n", "D1", None, "r", t(rng.randint(0, 60), rng.randint(0, 999)))
            for _ in range(150)] + [(None, "n", "D1", None, "r", t(99))]
    got = {(r.childdui, r.submitted_at): r.lag_seconds for r in curation.late_curated_rows(curated_rows(spark, data)).collect()}
    pairs = {(c, s) for c, *_rest, s in data if c is not None}
    expected = {}
    for c, s in pairs:
        later = [s2 for c2, s2 in pairs if c2 < c and s2 > s]
        if later:
            expected[(c, s)] = int((max(later) - s).total_seconds() // 1)
    got_utc = {(c, s.astimezone(dt.timezone.utc) if s.tzinfo else s.replace(tzinfo=dt.timezone.utc)): v for (c, s), v in got.items()}
    assert got_utc == expected


def test_latest_merge_is_order_and_batch_independent(spark, scratch):
    rng = random.Random(9)
    data = [(f"E{rng.randint(0, 20):06d}", rng.choice(["a", "b", None]), "D1", None, "r", t(rng.randint(0, 5)))
            for _ in range(120)]
    whole = f"{scratch}/latest-whole"
    split = f"{scratch}/latest-split"
    one = curation.merge_latest_curated_terms(curated_rows(spark, data), whole)
    for part in (data[80:], data[:40], data[40:80], data[:40]):
        two = curation.merge_latest_curated_terms(curated_rows(spark, part), split)
    expected = curation.latest_per_code(curated_rows(spark, data))
    assert sort_rows(tuple(r) for r in one.collect()) == sort_rows(tuple(r) for r in expected.collect())
    assert sort_rows(tuple(r) for r in two.collect()) == sort_rows(tuple(r) for r in one.collect())
