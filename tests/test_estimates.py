"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import os

from arborist.plans import analysis
from oracle import duck_rows


def test_distinct_names_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.sab: r.names for r in analysis.approx_distinct_names_per_vocabulary_job(spark, folder).collect()}
    _, exact = duck_rows(
        "SELECT sab, count(DISTINCT trim(regexp_replace(lower(nfc_normalize(str)), '\\s+', ' ', 'g'))) "
        "FROM atoms WHERE str IS NOT NULL AND trim(regexp_replace(lower(nfc_normalize(str)), '\\s+', ' ', 'g')) <> '' GROUP BY sab",
        folder,
    )
    assert set(got) == {s for s, _ in exact}
    for sab, n in exact:
        assert abs(got[sab] - n) <= 0.05 * n


def test_subtree_quantiles_within_one_percent_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    _, sizes = duck_rows(
        """WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL),
        h AS (SELECT DISTINCT hcd FROM p)
        SELECT split_part(a.hcd, '.', 1) AS top, a.hcd,
               (SELECT count(*) FROM h b WHERE starts_with(b.hcd, a.hcd || '.')) AS size FROM h a""",
        folder,
    )
    groups: dict[str, list[int]] = {}
    for top, _, size in sizes:
        groups.setdefault(top, []).append(size)
    got = {r.top: r for r in analysis.approx_subtree_size_quantiles_job(spark, folder).collect()}
    assert set(got) == set(groups)
    for top, values in groups.items():
        values.sort()
        n = len(values)
        assert got[top].paths == n
        for q, est in ((0.5, got[top].p50), (0.9, got[top].p90), (0.99, got[top].p99)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (top, q, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_mapped_headings_are_the_busiest(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = analysis.approx_top_mapped_headings_job(spark, folder).collect()
    _, exact = duck_rows(
        "SELECT cui2, count(*) FROM relations WHERE cui2 IS NOT NULL GROUP BY cui2 ORDER BY 2 DESC, 1", folder
    )
    assert len(got) == 20
    counts = dict(exact)
    assert all(counts[r.cui] == r.row_count for r in got)
    assert {r.cui for r in got} >= {c for c, n in exact if n > exact[19][1]}
