"""Remove passages of 50 words and more that an earlier document also has.

Hashing every window of every text would shuffle one row per word. Instead, only
windows at cover positions are hashed: positions whose remainder modulo
``PERIOD`` is in a difference cover, a set whose differences give every
remainder. Two texts that share a long passage, at whatever offsets, then have a
cover position in common inside it. These anchors are shorter than a passage by
one period, so each one that two documents share is only a hint. It is extended:
all full windows around it are hashed, and those that begin in a document with a
smaller id are removed. So the result is the same as comparing all windows.

A passage that is everywhere is one row once its documents are reduced to their
smallest id, and meets its places in joins that adaptive execution can split.

Results for unusual rows: NULL texts have no words; a NULL id is smaller than
every other; documents with the same id do not remove from one another; texts
shorter than a window stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arborist.llm.common import KEY, binary_values, keyed, stored
from arborist.llm.hashing import window_hashes, word_hashes, word_spans

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
ANCHOR = WINDOW - PERIOD + 1


def _rows(batch: pa.RecordBatch, places: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    row = pa.array(np.repeat(np.arange(len(places)), [len(p) for p in places]))
    at = np.concatenate([np.zeros(0, np.int64), *places]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *hashes]).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(row), batch.column(1).take(row), pa.array(at), pa.array(values)],
        names=[*KEY, "at", "hash"],
    )


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows at cover positions."""
    for batch in batches:
        places, hashes = [], []
        for data in binary_values(batch.column(2)):
            words = word_hashes(data)
            found = window_hashes(words, ANCHOR) if len(words) >= WINDOW else words[:0]
            at = np.flatnonzero(np.isin(np.arange(len(found)) % PERIOD, COVER))
            places.append(at)
            hashes.append(found[at])
        yield _rows(batch, places, hashes)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the full windows around each shared anchor."""
    for batch in batches:
        places, hashes = [], []
        for data, anchors in zip(binary_values(batch.column(2)), batch.column(3).to_pylist()):
            found = window_hashes(word_hashes(data), WINDOW)
            reach = np.zeros(len(found) + PERIOD + ANCHOR, np.int32)
            anchors = np.array(anchors)
            anchors = anchors[anchors < len(found) + PERIOD - 1]
            np.add.at(reach, np.maximum(anchors - (PERIOD - 1), 0), 1)
            np.add.at(reach, anchors + 1, -1)
            at = np.flatnonzero(np.cumsum(reach)[: len(found)] > 0)
            places.append(at)
            hashes.append(found[at])
        yield _rows(batch, places, hashes)


def _with_earlier(rows: DataFrame, name: str) -> DataFrame:
    """The rows whose hash occurs under at least two ids, with the smallest as ``first``."""
    shared = rows.groupBy("hash").agg(F.min("_id").alias("first"), F.max("_id").alias("last"))
    return rows.join(stored(shared.where("first < last").select("hash", "first"), name), "hash")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """The row key and ``starts``: word numbers where a window begins that an earlier document has."""
    window = "_id long, _h long, at int, hash long"
    texts = keyed(docs, F.col("text"))
    # Hashing the anchors twice is cheaper than keeping them. As hints they need no content hash.
    anchors = texts.mapInArrow(_anchors, window).select("_id", "at", "hash")
    hints = _with_earlier(anchors, "shared-anchors").groupBy("_id").agg(F.collect_set("at").alias("anchors"))
    around = texts.join(hints, "_id").select(*KEY, "text", "anchors")
    windows = stored(around.mapInArrow(_windows, window), "passage-windows")
    later = _with_earlier(windows, "shared-windows").where("_id > first")
    return later.groupBy(*KEY).agg(F.collect_set("at").alias("starts"))


def cut_words(data: bytes, starts: list[int]) -> tuple[bytes, int, int]:
    """``data`` without the words inside windows at ``starts``; the number of words and of removed ones."""
    begins, ends = word_spans(data)
    if not starts:
        return data, len(begins), 0
    change = np.zeros(len(begins) + 1, np.int32)
    np.add.at(change, np.array(starts), 1)
    np.add.at(change, np.array(starts) + WINDOW, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    following = np.append(begins, len(data))
    parts, kept_to = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        parts.append(data[kept_to : begins[first]])
        kept_to = following[after]
    return b"".join([*parts, data[kept_to:]]), len(begins), int(gone.sum())


def cut_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``, inside ``row``, plus ``words`` and ``removed`` counts.

    White space between the remaining words stays as it was.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_words(*pair) for pair in zip(binary_values(batch.column(1)), batch.column(2).to_pylist())]
            text, words, removed = zip(*found) if found else ((), (), ())
            kept = pa.array(text, pa.binary()).cast(batch.schema.field(1).type)
            kept = pa.compute.if_else(batch.column(1).is_null(), pa.scalar(None, kept.type), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), kept, pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "text", "words", "removed"],
            )

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    joined = keyed(docs, rest, F.col("text")).join(repeated_windows(docs), KEY, "left").select("row", "text", "starts")
    counts = [StructField("words", LongType()), StructField("removed", LongType())]
    cleaned = joined.mapInArrow(cut, StructType([joined.schema["row"], joined.schema["text"], *counts]))
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return cleaned.select(F.struct(*columns).alias("row"), "words", "removed")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without passages of earlier documents; documents left without a word go."""
    return cut_passages(docs).where("removed = 0 or removed < words").select("row.*")


def passage_digests(docs: DataFrame) -> DataFrame:
    """Words and removed words of each document, and the digest of the words that stay."""
    words = F.trim(F.regexp_replace(F.coalesce("row.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut_passages(docs.select(F.col("doc_id").cast("long"), "text")).select(
        "row.doc_id", F.col("words").alias("n_words"), F.col("removed").alias("n_removed"),
        F.sha2(words.cast("binary"), 256).alias("kept_sha256"),
    )
