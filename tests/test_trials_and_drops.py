"""Coding of trial terms, and closures built from dropped CSV files."""

from __future__ import annotations

import os
import random
from collections import Counter
from dataclasses import replace
from arborist.plans import curated_drops
from arborist.plans.hierarchy import build_closure
from arborist.sources.curated_files import csv_terms


def typos(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_csv_terms_keep_values_as_written():
    # Made-up terms.
    text = 'SUPPTERM,X,PARENTDUI,CHILDDUI\r\n"A, ""b""\nc",1,, E1 \r\nNA,2,D1,""\r\n'
    assert csv_terms(text) == [
        {"childdui": " E1 ", "suppterm": 'A, "b"\nc', "parentdui": None},
        {"childdui": None, "suppterm": "NA", "parentdui": "D1"},
    ]
    assert csv_terms("CHILDDUI,SUPPTERM,PARENT\nE1,a,D1\n") is None
    assert csv_terms("") is None and csv_terms(None) is None


def test_changes_lead_from_the_earlier_closure_to_the_present_one(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    tables, terms = curated_drops._dropped_terms(spark, folder)

    def closure(rows):
        return Counter(map(tuple, build_closure(replace(tables, extensions=rows)).collect()))

    before, after = closure(terms.where("not is_new")), closure(terms)
    changed = {tuple(r)[:-1]: r.change for r in curated_drops.curated_closure_changes_job(spark, folder).collect()}
    assert changed == {row: after[row] - before[row] for row in before | after if after[row] != before[row]}
    assert changed
