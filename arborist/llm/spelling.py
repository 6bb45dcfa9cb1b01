"""Grouping spelling variants: words one edit apart, found by pivotal grams.

A word's grams are its pairs of neighbouring letters, each with its place. One
edit touches at most two grams, so of the three rarest grams of a word (its
prefix) two don't overlap and one of these pivots survives any single edit. If
two words are one edit apart, a pivot of one of them is in the prefix of the other.
Pivots are the cheapest two grams without overlap, chosen by dynamic programming
over gram counts.

The edit lies on one side of the surviving pivot, so the pivot matches at the same
distance from the other end of the word, with equal text up to there. Of the side with the
edit, one half is equal too. Together this makes a key, and words only meet if they
share one, however common their grams are.

Results for unusual rows: a NULL or empty text has no words. Repeated rows count
each time. Equally frequent variants are ordered by code point. Words of any length
take part. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.llm.common import binary_values, slices, stored

MIN_LETTERS = 5
MIN_COUNT = 3
# A variant's form occurs at least this many times as often as the variant.
FORM_RATIO = 2
LETTERS = re.compile("[a-zÀ-ÿ]+")
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

_PREFIX_GRAMS = 3
_MODULUS, _BASE = (1 << 61) - 1, 1_000_003


def _count_words(min_letters: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            found = {word: n for word, n in counts.items() if len(word) >= min_letters}
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
            )

        for batch in slices(batches, 256):
            for text in binary_values(batch.column(0)):
                # Bytes change case for A-Z alone.
                counts.update(LETTERS.findall(text.lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    return count


def frequent_words(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Lower-cased words of Latin letters and how often they occur: ``word, n``."""
    counts = docs.select(text_col).mapInArrow(_count_words(min_letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for word in batch.column(0).to_pylist():
            counts.update(map("".join, zip(word, word[1:])))
    yield pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["gram", "n"]
    )


def pivots(places: list[int], costs: list[int]) -> list[int]:
    """The two places at least two apart with the smallest sum of costs; ``places`` ascend."""
    # best[k] holds, for each place so far, the cheapest choice of k grams up to it.
    best = [[(0, [])] * (len(places) + 1), [(float("inf"), [])], [(float("inf"), [])]]
    for i, (place, cost) in enumerate(zip(places, costs)):
        free = sum(1 for p in places[:i] if p <= place - 2)
        for k in (1, 2):
            total, chosen = best[k - 1][free]
            best[k].append(min(best[k][i], (total + cost, [*chosen, place])))
    return best[2][-1][1]


def gram_keys(word: str, counts: dict[str, int]) -> tuple[list[int], list[int]]:
    """The keys under which a word is found, and the keys that it looks for.

    A key stands for a gram, the text between it and one end of the word, half of the
    text on its other side (the half next to the gram, or the half at the end of the
    word) and the length of the word that is found.
    """
    size = len(word)
    grams = [word[i : i + 2] for i in range(size - 1)]
    order = sorted(range(size - 1), key=lambda i: (counts[grams[i]], grams[i], i))
    first = sorted(order[:_PREFIX_GRAMS])
    left, right = pivots(first, [counts[grams[i]] for i in first])
    # Equal grams rank from left to right. The two grams that an edit adds can push a pivot back
    # behind copies of the last gram, so the next two copies also belong to the prefix.
    last = grams[order[_PREFIX_GRAMS - 1]]
    places = first + [i for i in order[_PREFIX_GRAMS : _PREFIX_GRAMS + 2] if grams[i] == last]
    codes = [ord(c) for c in word]
    heads = list(accumulate(codes, _extend, initial=0))
    tails = list(accumulate(reversed(codes), _extend, initial=0))

    def keys(near: list[int], far: list[int], end: int, letters: int, side: int) -> list[int]:
        """Keys of the gram that ends ``end`` letters from the near side of the word."""
        half = (letters - end) // 2
        whole = (near[end] * _BASE + 4 * (letters << 30 | end) + side) * _BASE
        return [(whole + near[end + half]) % _MODULUS, (whole + far[letters - end - half] + 2 * _BASE) % _MODULUS]

    found = [k for i in places for k in keys(heads, tails, i + 2, size, 0) + keys(tails, heads, size - i, size, 1)]
    # An edit is either to the right of the left pivot or to the left of the right one.
    sought = [
        k
        for letters in (size - 1, size, size + 1)
        for k in keys(heads, tails, left + 2, letters, 0) + keys(tails, heads, size - right, letters, 1)
    ]
    return found, sought


def _extend(h: int, code: int) -> int:
    return (h * _BASE + code) % _MODULUS


def _emit_keys(counts: dict[str, int]):
    """Emit ``word, n, key, seeks`` for all keys of each word."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_000):
            rows, keys, seeks = [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                found, sought = gram_keys(word, counts)
                keys += found + sought
                rows += [row] * (len(found) + len(sought))
                seeks += [False] * len(found) + [True] * len(sought)
            columns = [c.take(pa.array(rows)) for c in batch.columns] + [pa.array(keys), pa.array(seeks)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "key", "seeks"])

    return emit


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart: ``word, near, near_n``.

    ``words`` has distinct words of at least four Latin letters with their counts, ``word, n``. There
    are at most 90 * 90 grams of such letters; their counts reach the driver and every task.
    """
    grams = words.select("word").mapInArrow(_count_grams, "gram string, n long").groupBy("gram").agg(F.sum("n"))
    emitted = words.select("word", "n").mapInArrow(
        _emit_keys(dict(grams.collect())), "word string, n long, key long, seeks boolean"
    )
    keys = stored(emitted, "gram-keys")
    x, y = F.struct("word", "n").alias("x"), F.struct("word", "n").alias("y")
    met = keys.where("seeks").select("key", x).join(keys.where("not seeks").select("key", y), "key")
    near = met.where(F.levenshtein("x.word", "y.word", 1) == 1)
    # A pair can meet under several keys, and from both sides.
    pairs = near.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
    both = pairs.select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))))
    return both.select(
        F.col("col.x.word").alias("word"), F.col("col.y.word").alias("near"), F.col("col.y.n").alias("near_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each word's chain of forms, reached by doubling steps.

    Counts at least double along a chain, so it has under 64 words and six rounds reach its end.
    """
    roots = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-roots")
    moved = not roots.isEmpty()
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = roots.select("word", "root").join(further, "root", "left")
        roots = stored(
            step.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "word-roots",
        )
        moved = not roots.where("moved").isEmpty()
    return roots.select("word", "root")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Each frequent word with the more frequent word that it is probably a variant of.

    Returns ``word``; ``form``, its most frequent near word, if that occurs at least
    twice as often; ``root``, the last word that forms lead to; ``n``; ``n_near``, the number of near
    words; and ``form_n``, the count of the form. ``min_letters`` is at least four.
    """
    words = stored(frequent_words(docs, text_col, min_letters, min_count), "frequent-words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best")
    )
    near_n = -F.col("best.rarity")
    is_form = near_n >= FORM_RATIO * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, near_n).alias("form_n"),
        ),
        "word-forms",
    )
    rooted = forms.join(_roots(forms), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
