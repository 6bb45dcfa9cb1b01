"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from arborist.llm.spelling import pivots, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plain_variants(texts):
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    counts = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(text)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        base = "".join(rng.choices("abñ", k=rng.randint(4, 8)))
        for _ in range(rng.randint(1, 6)):
            word, at = base, rng.randrange(len(base))
            edited = rng.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "ÿ" + word[at + 1 :]])
            texts.append(" ".join([edited.upper() if edited.isascii() else edited] * rng.randint(1, 9)))
            texts.append(f"{word}, {word}!")
    texts += [None, "", "1 2 3", "x" * 3000 + " " + "x" * 3001, "ÀBCDE Àbcde àbcde"]
    texts += [texts[-2]] * 3
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    got = {tuple(r) for r in spelling_variants(docs).collect()}
    assert got == plain_variants(texts)
    assert max(r[4] for r in got) > 3 and any(r[1] != r[2] for r in got if r[1])


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("a b c",)], "text string")
    assert spelling_variants(docs).collect() == []
    assert spelling_variants(docs.where("false")).collect() == []


def test_pivots_are_the_cheapest_grams_without_overlap():
    assert pivots([0, 1, 2], [9, 1, 1]) == [0, 2]
    assert pivots([0, 3, 7], [5, 1, 2]) == [3, 7]
