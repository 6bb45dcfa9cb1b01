"""Each corpus operator against a brute-force version on a few documents."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arborist.llm import bpe, context_tree, line_frequency, line_runs, main_text, near_copies, neighbours, packing
from arborist.llm import quotations, repeated_passages

FOLDER = os.environ["TOKENIZER_DIR"]


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_passages_match_a_comparison_of_all_windows(corpus):
    texts = {r.doc_id: (r.text or "").split() for r in corpus.collect()}
    order = sorted(texts, key=lambda i: -1 if i is None else i)
    first = {}
    for i in order:
        for k in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][k : k + 50]), i)
    got = by_id(repeated_passages.passage_digests(corpus))
    assert repeated_passages.passage_digests(corpus).count() == corpus.count()
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - 49):
            if first[tuple(words[k : k + 50])] != i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone)), i
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert got[22].n_removed == 70


def test_cover_differences_give_every_remainder():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_ids_equal_the_tokenizer_and_decode_to_the_text(corpus):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encoded = bpe.encode(corpus, path, chunk_chars=500)
    assert encoded.count() == corpus.count()
    decoded = by_id(bpe.decode(encoded, path))
    for row in by_id(encoded).values():
        text = next(r.text for r in corpus.collect() if r.doc_id == row.doc_id) or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert bytes(decoded[row.doc_id].data) == text.encode()


def test_packing_is_gapless_and_keeps_every_token(corpus):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(corpus, os.path.join(FOLDER, "byte_bpe_50k.json")).collect()
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 1024 and len(used) <= -(-sum(used.values()) // 1024) + 1
    text = next(r.text for r in corpus.collect() if r.doc_id == 34)
    ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
    for p in (p for p in pieces if p.doc_id == 34):
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())


def test_near_copies_share_a_class_and_others_do_not(corpus):
    got = by_id(near_copies.near_copy_classes(corpus))
    classes = {i: row.class_id for i, row in got.items()}
    assert classes[20] == 1 and classes[21] == 2
    assert all(classes[i] == i for i in (1, 2, 3, 4, 5, 6, 7, 8, 22, 30, 32, 34, 35))
    kept = near_copies.keep_one_of_each(corpus)
    assert kept.columns == corpus.columns and kept.count() == len(got) - 2


def test_copies_that_are_unlike_each_other_stay_with_their_original(spark):
    rng = random.Random(6)
    rows = []
    for first in (0, 1000, 2000):
        original = [f"w{rng.randrange(10**6)}" for _ in range(400)]
        rows.append((first, " ".join(original)))
        for i in range(1, 301):
            # Six changed words leave 0.86 of similarity to the original and 0.74 to other copies.
            copy = original.copy()
            for block in range(6):
                copy[66 * block + rng.randrange(5, 60)] = f"c{rng.randrange(10**6)}"
            rows.append((first + i, " ".join(copy)))
    got = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    alone = [r.doc_id for r in got if r.class_id != r.doc_id // 1000 * 1000]
    assert len(got) == 903 and len(alone) <= 9


def test_a_large_group_of_half_alike_texts_is_not_sent_around_again_for_every_band(spark, monkeypatch):
    rng = random.Random(6)
    words, rows = [f"w{rng.randrange(10**6)}" for _ in range(300)], []
    for i in range(150):
        # Ten changed words leave about 0.7 of similarity to the original, which is not among the rows.
        text = list(words)
        for place in rng.sample(range(300), 10):
            text[place] = f"changed{i}x{place}"
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, text.replace(f"changed{i}x", f"again{i}x", 1)) for i, text in rows[:20]]
    docs, visits, store = spark.createDataFrame(rows, "doc_id long, text string"), [], near_copies.stored

    def counted(df, name):
        result = store(df, name)
        visits.append(result.count() if name == "hub-visits" else 0)
        return result

    monkeypatch.setattr(near_copies, "stored", counted)
    classes = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert all(classes[1000 + i] == classes[i] for i in range(20))
    assert sum(visits) <= near_copies.BANDS * len(rows)
    # Larger buckets are split over several tasks, with the same result for clear copies.
    monkeypatch.setattr(near_copies, "BUCKET_TEXTS", 30)
    split = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert all(split[1000 + i] == split[i] for i in range(20))


def test_later_line_runs_go(corpus):
    got = by_id(line_runs.line_run_report(corpus))
    assert got[20].n_lines_left == 0 and got[1].n_lines_left == 6
    assert (got[23].n_lines, got[23].n_lines_left) == (6, 2)
    assert got[31].text is None and got[30].text == ""
    assert line_runs.remove_repeated_runs(corpus).columns == corpus.columns


def test_boilerplate_is_cut_and_its_documents_rejected(spark):
    rng = random.Random(8)
    menu = " ".join(f"menu{i}" for i in range(60))
    word = lambda: "".join(rng.choices("klmnop", k=6))
    body = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, f"{menu}\n{body(80)}", "a") for i in range(40)] + [(99, f"{menu}\n{word()} end", "a"), (100, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = by_id(line_frequency.quality_report(docs))
    assert got[0].kept and got[0].removed_words == 60 and not got[99].kept and not got[99].base_failed
    assert got[100].base_failed and got[100].n_words == 0
    cleaned = line_frequency.apply_quality_rules(docs)
    assert cleaned.count() == 40 and cleaned.where(F.col("text").contains("menu1")).count() == 0


def test_ordinary_short_lines_stay_on_large_hosts(spark):
    rng = random.Random(10)
    body = lambda: " ".join("".join(rng.choices("klmnop", k=6)) for _ in range(60))
    rows = [(i, body() + ("\nI agree with this." if i % 50 == 0 else "") + ("\nAbout this site" if i % 2 else ""), "a") for i in range(2000)]
    got = by_id(line_frequency.quality_report(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(got[i].removed_words == (3 if i % 2 else 0) and got[i].kept for i in range(2000))


def test_hosts_of_mostly_boilerplate_are_rejected_and_copies_are_not(spark):
    rng = random.Random(9)
    body = lambda n: " ".join("".join(rng.choices("klmnop", k=6)) for _ in range(n))
    shared, article = [body(20) for _ in range(17)], [body(25) for _ in range(12)]
    rows = [(i, "\n".join([*shared, body(30), body(30)]), "depleted") for i in range(100)]
    for i in range(100, 200):
        copy = [line.split() for line in article]
        for line in rng.sample(copy, 3):
            line[rng.randrange(25)] = body(1)
        rows.append((i, "\n".join(map(" ".join, copy)), "copies"))
    got = by_id(line_frequency.quality_report(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(got[i].removed_words == 340 and not got[i].kept for i in range(100))
    assert all(got[i].removed_words == 0 and got[i].kept for i in range(100, 200))


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(30, 6))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(50, None), (51, [0.0] * 6), (52, [float("nan")] * 6), (53, [None] * 6), rows[0]]
    got = neighbours.nearest(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, probed_share=1.0
    ).collect()
    for q in (0, 10, 20):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(30), distance)) if i != q][:10]
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == want


def test_main_text_leaves_out_page_parts(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav>"
        "<article><h1>Big news &amp; more</h1><p>First  part\nhere, with words.<p>Second <b>part</b> is also long enough."
        "</article><div class=comments><p>I liked this a lot.</p></div><footer>&copy; Us</footer></body></html>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(rows).collect()}
    assert got[1].text == "Big news & more\nFirst part here, with words.\nSecond part is also long enough."
    assert got[2].text == "" and got[3].n_chars == 0


@pytest.mark.parametrize("hidden", [
    "<svg/>", '<svg class="icon" />', "<svg width=5>", "<noscript>", "<svg><svg/><text>no</text></svg>", "<svg><svg></svg>no</svg>",
    "<noscript>no</noscript>",
])
def test_hidden_elements_leave_the_text_after_them(hidden):
    page = f"<article><p>One {hidden}two.</p><p>Three.</p></article><svg><text>no</text></svg><p>Four."
    assert [text for _, text, _ in main_text.leaf_blocks(page)] == ["One two.", "Three.", "Four."]


@pytest.mark.parametrize("page, texts", [
    ('<p class="a"">Hello "world" said.</p>', ['Hello "world" said.']),
    ("<p><a title=it's href=x>Link</a> It's fine.</p>", ["Link It's fine."]),
    ("<p title='a > b' data-x = \"c > d\">One</p><p id=>Two</p>", ["One", "Two"]),
])
def test_quote_marks_inside_tags(page, texts):
    assert [text for _, text, _ in main_text.leaf_blocks(page)] == texts


def test_messages_that_differ_in_missing_fields_only_all_stay(spark):
    # Chat turns made up for the test.
    rows = [("t", 1, "hello", None), ("t", 1, None, "hello"), ("t", 1, None, None), (None, 1, "t", "hello")]
    docs = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    assert quotations.reply_conversations(docs).count() == 4


def test_replies_follow_what_they_quote(spark):
    # Chat turns made up for the test.
    rows = [
        ("t", 0, "a", "Shall we meet?"), ("t", 1, "b", "Where is it?"),
        ("t", 2, "c", "On Monday b wrote:\n> where  is it?\nAt the lake."), ("t", 3, "d", "> > Where is it?\n> At the lake.\nFine."),
        ("t", 4, "e", None), ("t", 0, "a", "Shall we meet?"), (None, None, None, "alone"),
    ]
    got = quotations.reply_conversations(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string"))
    found = {r.turn: r for r in got.collect()}
    assert found[2].parent_turn == 1 and found[3].parent_turn == 2 and found[1].parent_turn is None
    assert [found[i].position for i in (1, 2, 3)] == [1, 2, 3] and found[3].conversation == 1
    assert found[2].text == "At the lake." and got.count() == 6


def test_a_quote_of_a_whole_message_leads_to_that_message(spark):
    # Chat turns made up for the test.
    long = "We could all take the early train to the lake on Saturday."
    rows = [
        (0, "Any plans?"), (2, long), (3, "No."), (8, f"{long}\nAgreed?"), (9, f"> {long}\n> Agreed?\nYes."),
        (10, "No."), (11, "> No.\nWhy not?"), (12, f"> {long}\n> Agreed?\nI am in.\n> No.\nPity."), (13, f"> {long}\nFine."),
        (14, f"> {long}\nWhen?\n> Agreed?\nSure."),
    ]
    docs = spark.createDataFrame([("t", turn, "a", text) for turn, text in rows], "conv_id string, turn long, role string, text string")
    found = {r.turn: r.parent_turn for r in quotations.reply_conversations(docs).collect()}
    assert found == {0: None, 2: None, 3: None, 8: None, 9: 8, 10: None, 11: 10, 12: 8, 13: 2, 14: 8}


def test_scores_prefer_text_like_the_training_text(spark, corpus):
    line = "the cat sat on the mat and the dog ran. "
    rows = [(i, line * (3 + i % 4)) for i in range(40)] + [(100, line * 2), (101, "zq xj wv kk " * 7), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(context_tree.score_documents(docs, F.col("doc_id") < 100))
    assert got[100].bits_per_byte < 1 < got[101].bits_per_byte and got[102].n_tokens == 1
    assert context_tree.score_documents(corpus, F.lit(True)).count() == corpus.count()


def tree_score(text: bytes, training: list[bytes]) -> float:
    """Log10 probability of ``text``, from a dictionary of all contexts and decisions."""
    depth, counts, below = context_tree.DEPTH, defaultdict(lambda: [0, 0]), defaultdict(set)

    def decisions(data: bytes):
        padded = b"\xff" * depth + data + b"\xff"
        for i in range(depth, len(padded)):
            for bit in range(8):
                yield padded[i - depth : i], (bit, padded[i] >> (8 - bit)), padded[i] >> (7 - bit) & 1

    for data in training:
        for context, node, one in decisions(data):
            for d in range(depth + 1):
                counts[context[depth - d :], node][one] += 1
                if d < depth:
                    below[context[depth - d :], node].add(context[depth - d - 1 :])

    def own(key) -> float:
        zeros, ones = counts[key]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @cache
    def weighted(context: bytes, node) -> float:
        if len(context) == depth:
            return own((context, node))
        children = sum(weighted(longer, node) for longer in below[context, node])
        return float(np.logaddexp(own((context, node)), children)) - math.log(2)

    total = 0.0
    for context, node, one in decisions(text):
        chance = 0.0
        for d in range(depth, -1, -1):
            key = context[depth - d :], node
            share = 1.0 if d == depth else math.exp(own(key) - math.log(2) - weighted(*key))
            chance = share * (counts[key][one] + 0.5) / (sum(counts[key]) + 1) + (1 - share) * chance
        total += math.log10(chance)
    return total


def test_scores_equal_a_plain_context_tree(spark):
    texts = ["the cat sat on the mat", "the hat", None, "", "a cat, a hat; caf\u00e9", "then the rat sat", "the cat sat on the mat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.score for row in context_tree.score_documents(docs, F.col("doc_id") < 5, 40).collect()}
    data = [(text or "").encode() for text in texts]
    assert got == pytest.approx({i: tree_score(text, data[:5]) for i, text in enumerate(data)}, rel=1e-5)


def test_lists_of_byte_sequences_are_compact():
    texts = [f"item {i} of {i * i % 977} was sold in room {i % 89}".encode() for i in range(5_000)]
    keys = np.unique(context_tree.Slice(texts).grams)
    packed = context_tree._pack_keys(keys)
    assert len(packed) < 4 * len(keys)
    assert np.array_equal(context_tree._keys(pa.chunked_array([[packed]]))[0], keys)


def test_empty_tables_give_empty_results(corpus):
    none = corpus.limit(0)
    assert line_frequency.apply_quality_rules(none).count() == 0
    assert line_runs.remove_repeated_runs(none).count() == 0
    assert repeated_passages.passage_digests(none).count() == 0
    assert near_copies.near_copy_classes(none).count() == 0
    assert packing.pack_documents(none, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert context_tree.score_documents(none, F.lit(True)).count() == 0
