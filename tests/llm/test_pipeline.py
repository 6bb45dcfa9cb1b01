"""All stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_text_once_and_any_columns(spark, tmp_path):
    rng = random.Random(12)
    body = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))
    texts = {i: "\n".join(body(40) for _ in range(5)) for i in range(1, 7)}
    changed = texts[2].split(" ")
    changed[90] = "changed"
    passage = " ".join(texts[3].replace("\n", " ").split()[30:110])
    texts |= {20: texts[1], 21: " ".join(changed), 22: f"{body(60)} {passage} {body(60)}", 30: "", 31: None, 32: "too short"}
    names = ["_lines_left", "_removed", "_words", "row", "lines_left", "removed", "_h"]
    rows = [(i, text, "host", len(text or ""), *range(7)) for i, text in texts.items()]
    docs = spark.createDataFrame(
        [*rows, rows[0]], "doc_id long, text string, source string, n_chars long, " + ", ".join(f"`{n}` int" for n in names)
    )
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        assert stage(spark, docs.limit(0), "").count() == 0
        result.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    kept = {row.doc_id: row for row in docs.collect()}
    assert sorted(kept) == [1, 2, 3, 4, 5, 6, 22] and docs.count() == 7
    assert all(kept[i].text == texts[i] for i in range(1, 7))
    assert len(kept[22].text.split()) == 120 and kept[22].n_chars == len(kept[22].text)
    assert all([row[n] for n in names] == list(range(7)) for row in kept.values())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select(F.countDistinct("doc_id")).first()[0] == 7
