"""Benchmark passages against a comparison of all word windows."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from arborist.llm import phrase_index
from arborist.llm.common import stored


def words_of(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), hit, sorted(str(i) for i in found if i is not None)


def cases():
    rng = random.Random(8)
    text = lambda n, letters: " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))
    items = [(i, text(rng.randint(11, 40), "abcdÉ")) for i in range(12)]
    # Items that are one window, repeat each other, have no words or no id.
    items += [(20, "Éa b-c"), (21, "zz"), (22, items[3][1]), (23, ""), (24, None), (25, "?!"), (None, items[4][1]), (21, "yy Y")]
    docs = [(i, text(rng.randint(1, 60), "ab")) for i in range(80)]
    for i in range(80, 140):
        parts = items[rng.randrange(12)][1].split()
        start = rng.randrange(len(parts))
        docs.append((i, f"{text(3, 'ab')}. {' '.join(parts[start : start + 25]).upper()}; {text(5, 'abz')}"))
    docs += [(200, None), (201, ""), (202, "zz" * 3 + " zz ZZ"), (None, items[5][1]), docs[90], docs[90]]
    docs += [(203, " ".join(text for _, text in items if text)), (204, "a " * 5000)]
    return docs, items


def test_hits_equal_a_comparison_of_all_windows(spark):
    docs, items = cases()
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, items int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    index = stored(phrase_index.index_documents(table, shard_bytes=2_000), "phrase-index")
    expected = sorted(
        ((i is None, i or 0), n, sorted(hit), found)
        for i, text in docs
        for n, hit, found in [plain_hits(text, items)]
    )
    assert sum(bool(row[2]) for row in expected) > 30
    for block_words in (200_000, 60):
        found = phrase_index.find_passages(index, benchmark, F.col("item_id"), block_words=block_words).collect()
        for row in found:
            assert all(end < start for end, start in zip(row.ends, row.starts[1:]))
        got = sorted(
            ((r.doc_id is None, r.doc_id or 0), r.n_words, [i for s, e in zip(r.starts, r.ends) for i in range(s, e)], r["items"])
            for r in found
        )
        assert got == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    index = stored(phrase_index.index_documents(docs), "phrase-index")
    assert [r.starts for r in phrase_index.find_passages(index, items.where("false"), F.col("item_id")).collect()] == [[]]
    none = stored(phrase_index.index_documents(docs.where("false")), "phrase-index")
    assert phrase_index.find_passages(none, items, F.col("item_id")).collect() == []


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    docs = [rng.integers(1, 3, n).tolist() for n in (0, 9, 40, 40, 1, 200)]
    docs += [docs[3], docs[5]]
    text = np.array([s for d in docs for s in [*d, 0]], np.int32)
    ends = np.flatnonzero(text == 0)
    number = {end: k - len(ends) for k, end in enumerate(ends)}
    suffix = lambda i: [number.get(k, text[k]) for k in range(i, ends[np.searchsorted(ends, i)] + 1)]
    assert phrase_index.suffix_order(text, ends).tolist() == sorted(range(len(text)), key=suffix)
