"""Pack tokenised documents into fixed-length training sequences.

Best fit decides by length alone, so it can work on a histogram: there are at
most ``capacity`` lengths, and all sequences with the same free space are one
group. The plan is a short list of ranges, such as "pieces 1 to 5,000 of length
300 go to sequences 71 to 5,070 at offset 700". Its size depends on the capacity
and not on the number of documents. Each piece then finds its slot by its rank
among the pieces of its length. Ranks are counted in small hash buckets whose
sizes are added up first, so a very common length is never numbered in one task.

Results for unusual rows: a NULL or empty text is a piece with only the end
token; rows that repeat an id are packed each; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arborist.llm.bpe import vocabulary_encoding
from arborist.llm.common import KEY, key_id, keyed, stored

CAPACITY = 1024
END_TOKEN = 2
# Pieces numbered together in one window.
BUCKET_ROWS = 50_000

_PIECES = "_id long, _h long, piece int, start long, length long, ids_crc32 long"
_SLOTS = "length long, first_rank long, last_rank long, first_sequence long, offset long"


def cut_points(n: int, capacity: int) -> range:
    """Starts of the pieces of ``n`` tokens: all are full but possibly the first."""
    return range(-(-n % capacity) if n > capacity else 0, n, capacity)


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end: int = END_TOKEN) -> DataFrame:
    """Encode each text, add ``end`` and cut what is longer than ``capacity``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary_encoding(vocabulary_path)
        for batch in batches:
            row, found = [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), end], "<u4")
                for number, start in enumerate(cut_points(len(ids), capacity)):
                    part = ids[max(start, 0) : start + capacity]
                    row.append(i)
                    found.append((number, max(start, 0), len(part), zlib.crc32(part.tobytes())))
            values = np.array(found, np.int64).reshape(-1, 4)
            keys = [column.take(pa.array(row, pa.int64())) for column in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array(values[:, 0], pa.int32()), *(pa.array(values[:, k]) for k in (1, 2, 3))],
                names=["_id", "_h", "piece", "start", "length", "ids_crc32"],
            )

    return keyed(docs, F.col("text")).mapInArrow(pieces, _PIECES)


def plan_slots(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best fit over counts, longest pieces first.

    Returns ranges ``(length, first rank, last rank, first sequence, offset)``:
    the piece with rank ``first + i`` goes to sequence ``first_sequence + i``.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    slots = []
    sequences = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 1
        while left:
            space = min((s for s in free if s >= length), default=None)
            if space is None:
                opened = -(-left // (capacity // length))
                free[capacity] = [(sequences, opened)]
                sequences += opened
                space = capacity
            first, count = free[space].pop()
            taken = min(left, count)
            if taken < count:
                free[space].append((first + taken, count - taken))
            if not free[space]:
                del free[space]
            slots.append((length, rank, rank + taken - 1, first, capacity - space))
            if space > length:
                free.setdefault(space - length, []).append((first, taken))
            left -= taken
            rank += taken
    return slots


def ranked_pieces(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank`` = 1, 2, ... among the pieces of each ``length``."""
    buckets = max(1, -(-pieces.count() // BUCKET_ROWS))
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = bucketed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*order))
    return (
        bucketed.withColumn("_place", place)
        .join(offsets, ["length", "_bucket"])
        .withColumn("rank", F.col("_before") + F.col("_place"))
        .drop("_bucket", "_place", "_before")
    )


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces``, which have a ``length``.

    ``order`` names the columns that tell pieces apart. The plan has a few
    entries per length and is broadcast.
    """
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = F.broadcast(pieces.sparkSession.createDataFrame(plan_slots(histogram, capacity), _SLOTS)).alias("plan")
    ranked = ranked_pieces(pieces, order).alias("ranked")
    fits = F.col("ranked.rank").between(F.col("plan.first_rank"), F.col("plan.last_rank"))
    return ranked.join(plan, (F.col("ranked.length") == F.col("plan.length")) & fits).select(
        *[f"ranked.{c}" for c in pieces.columns],
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document with its sequence and its place there."""
    pieces = stored(token_pieces(docs, vocabulary_path, capacity), "token-pieces")
    return pack(pieces, [*KEY, "piece"], capacity).select(
        key_id().alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
