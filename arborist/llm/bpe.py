"""Byte-level BPE encoding of whole texts, split into overlapping chunks, and decoding.

BPE merges never cross the pieces that the split pattern cuts a text into, so a
text can be encoded in parts if the parts end where pieces end. Long texts are
cut into chunks that overlap. Every chunk is cut into pieces from its own first
character, which may lie inside a piece, and the chunks of one text are encoded
in different tasks. Piece ends depend only on what follows the previous end, so
from the first end that two neighbours have in common they agree for good; there
the later chunk takes over. A piece never runs from a visible character into
white space, hence an overlap that reaches such a place always has a common end.

Results for unusual rows: NULL and empty texts give an empty list; a text without
white space is one chunk however long it is; repeated rows are encoded each.
"""

from __future__ import annotations

import base64
import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.llm.common import KEY, keyed, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 16_384
# Texts encoded at a time in a task, which bounds the ids it holds.
_TEXTS = 128

_PIECE = regex.compile(SPLIT_PATTERN)
_WORD_END = regex.compile(r"\S\s")


@functools.lru_cache(maxsize=4)
def rank_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte value."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=4)
def vocabulary_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE ``tokenizer.json``, whose ids follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = _byte_letters()
    ranks = {
        bytes(letters[c] for c in token): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[tuple[int, int, int]]:
    """``start, turn, end`` of each chunk; the next one starts at ``turn`` and overlaps up to ``end``."""
    start = 0
    while True:
        turn = start + size
        while start and turn <= reach:
            turn += size
        found = _WORD_END.search(text, turn) if turn < len(text) else None
        if found is None:
            yield start, len(text), len(text)
            return
        reach = found.end()
        yield start, turn, reach
        start = turn


def encode_chunk(text: str, overlap: int, turn: int, encode) -> tuple[np.ndarray, dict[int, int], dict[int, int]]:
    """Ids of one chunk, and the ids before each piece end in its first and last overlap.

    ``overlap`` is the length shared with the chunk before, ``turn`` the place
    where the next one starts (the length of the text when there is none). The
    pieces between the overlaps are encoded together, up to one that ends in a
    visible character: white space at the end of a text is cut differently.
    """
    last = turn == len(text)
    ends = [0, *(m.end() for m in _PIECE.finditer(text))]
    if not last:
        ends = [e for e in ends if e < len(text)]
    together = max((e for e in ends if overlap < e < turn and not text[e - 1].isspace()), default=0)
    ids = [np.zeros(0, np.int32)]
    head, tail = {}, {}
    start = count = 0
    for end in ends:
        if overlap < end < together:
            continue
        ids.append(encode(text[start:end]))
        count += len(ids[-1])
        start = end
        if end <= overlap:
            head[end] = count
        if end >= turn:
            tail[end - turn] = count
    return np.concatenate(ids), head, tail


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text, in which names of special tokens are ordinary text."""
    return encoding.encode_to_numpy(text, disallowed_special=())


def _encode_short(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(path)
        for batch in slices(batches, _TEXTS):
            rows = [encode_text(encoding, text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), id_lists(rows)], names=["doc_id", "ids"])

    return encode


def id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column with one list of ids per row."""
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([np.zeros(0, np.int32), *rows]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


_CHUNK = "doc_id long, _id long, _h long, copy long, chunk int, overlap int, turn int, text string"
_ENCODED = (
    "doc_id long, _id long, _h long, copy long, chunk int, ids array<int>, head map<int,int>, tail map<int,int>"
)


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.int64()) for n in ("doc_id", *KEY, "copy")]
            + [(n, pa.int32()) for n in ("chunk", "overlap", "turn")]
            + [("text", pa.string())]
        )
        for batch in slices(batches, 1):
            row, found = batch.to_pylist()[0], []
            text, overlap = row.pop("text"), 0
            for i, (start, turn, end) in enumerate(chunks(text, size)):
                found.append(row | {"chunk": i, "overlap": overlap, "turn": turn - start, "text": text[start:end]})
                overlap = end - turn
            yield pa.RecordBatch.from_pylist(found, schema)

    return cut


def _encode_chunks(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(path)
        places = pa.map_(pa.int32(), pa.int32())
        for batch in slices(batches, _TEXTS):
            columns = batch.to_pydict()
            ids, head, tail = zip(*(
                encode_chunk(text, overlap, turn, functools.partial(encode_text, encoding))
                for text, overlap, turn in zip(columns["text"], columns["overlap"], columns["turn"])
            ))
            arrays = [id_lists(list(ids))] + [pa.array([list(m.items()) for m in part], places) for part in (head, tail)]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + arrays, names=["doc_id", *KEY, "copy", "chunk", "ids", "head", "tail"]
            )

    return encode


def stitch(parts: pa.Table) -> pa.Table:
    """Join the encoded chunks of one text at the first piece end that neighbours share."""
    parts = parts.sort_by("chunk").combine_chunks()
    encoded = [row.values.to_numpy() for row in parts["ids"]]
    heads, tails = (list(map(dict, parts[name].to_pylist())) for name in ("head", "tail"))
    pieces, start = [], 0
    for ids, tail, head in zip(encoded, tails, heads[1:]):
        place = min(tail.keys() & head.keys())
        pieces.append(ids[start:tail[place]])
        start = head[place]
    pieces.append(encoded[-1][start:])
    return pa.table({"doc_id": parts["doc_id"].slice(0, 1), "ids": id_lists([np.concatenate(pieces)])})


def encode(docs: DataFrame, ranks_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` of every text, as if it were encoded in one go."""
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.where(~is_long).select(F.col("doc_id").cast("long"), "text")
    short_ids = short.mapInArrow(_encode_short(ranks_path), "doc_id long, ids array<int>")
    long = keyed(docs.where(is_long), F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    cut = long.select("doc_id", *KEY, F.monotonically_increasing_id().alias("copy"), "text").mapInArrow(
        _cut(chunk_chars), _CHUNK
    )
    encoded = cut.repartition(*KEY, "copy", "chunk").mapInArrow(_encode_chunks(ranks_path), _ENCODED)
    long_ids = encoded.groupBy(*KEY, "copy").applyInArrow(stitch, "doc_id long, ids array<int>")
    return short_ids.unionByName(long_ids)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace the column ``ids`` by ``data``: the bytes of its tokens in order."""

    @F.arrow_udf("binary")
    def token_bytes(ids: pa.Array) -> pa.Array:
        encoding = rank_encoding(ranks_path)
        lists = (row.values.to_numpy().tolist() if row.is_valid else [] for row in ids)
        return pa.array(map(encoding.decode_bytes, lists), pa.binary())

    return encoded.withColumn("data", token_bytes("ids")).drop("ids")


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; its token count and the digests of its ids and decoded bytes."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    encoded = encode(docs, ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), "ids"
    )
    return decode(encoded, ranks_path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256")
    )
