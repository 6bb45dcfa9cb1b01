"""Finding benchmark passages in training documents with an FM-index per shard.

Documents are dealt to shards of bounded size, and each shard gets an index over its
words: the Burrows-Wheeler transform in a wavelet matrix, and the place in the text
of every eighth suffix. The index is stored, so further benchmarks can be searched
without reading the documents again.

A passage is found by backward search: the suffixes that start with its last k words
form one range, and two ranks in the wavelet matrix give the range for k + 1 words.
All passages of a block are searched at once. Each occurrence is then followed
backwards to the nearest sampled suffix, which tells where it is.

Words are runs of letters and digits in lower case (only A-Z change), and all
characters outside ASCII count as letters. They are compared by 64-bit hashes.

Results for unusual rows: a NULL or empty text has no words. Repeated documents are
searched and returned each. Benchmark items with one id are one item; those without an id
mark words but are not listed. Items without words occur nowhere. Empty tables give no hits.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.llm.common import binary_values, slices, stored
from arborist.llm.hashing import word_hashes, word_spans

WINDOW = 10
SHARD_BYTES = 8 << 20
# Benchmark words that are searched at once; they reach the driver and every task.
BLOCK_WORDS = 200_000
SAMPLE_STEP = 8
_CHUNK_WORDS = 1_000

# Bytes as compared: lower-case letters, digits and bytes outside ASCII; all others become spaces.
_FOLD = bytes(b if chr(b).isdigit() and b < 128 or 97 <= b <= 122 or b > 127 else 32 for b in bytes(range(256)).lower())


def document_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in turn, and how many words each text has."""
    data = b" ".join(texts).translate(_FOLD)
    spans = word_spans(data)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return word_hashes(data, spans), np.diff(np.searchsorted(spans[0], ends), prepend=0)


def suffix_order(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order, by prefix doubling.

    ``ends`` are the places of the symbol 0, which ends each document. Ends rank by
    document, so suffixes of equal documents differ at their ends. The first sort
    compares as many symbols as fit 63 bits; later ones only reorder what is still tied.
    """
    width = max(1, int(symbols.max()).bit_length())
    known = max(3, min(8, 63 // width))
    key = np.zeros(len(symbols), np.int64)
    alive = np.ones(len(symbols), bool)
    padded = np.concatenate([symbols, np.zeros(known, symbols.dtype)])
    for i in range(known):
        ahead = padded[i : i + len(symbols)]
        alive &= ahead != 0
        key = key << width | np.where(alive, ahead, 0)
    key[ends] = np.arange(len(ends)) - len(ends)
    end_of = np.repeat(ends, np.diff(ends, prepend=-1))

    order = np.argsort(key)
    rank = np.empty(len(symbols), np.int64)
    rows, values = np.arange(len(symbols)), key[order]
    while len(rows):
        new = np.concatenate([[True], values[1:] != values[:-1]])
        rank[order[rows]] = np.maximum.accumulate(np.where(new, rows, 0))
        tied = ~(new & np.concatenate([new[1:], [True]]))
        rows = rows[tied]
        suffixes = order[rows]
        values = rank[suffixes] << 32 | rank[np.minimum(suffixes + known, end_of[suffixes])]
        by_value = np.argsort(values)
        order[rows], values = suffixes[by_value], values[by_value]
        known *= 2
    return order


class _Bits:
    """Rows of bits with fast counts of the ones before a place."""

    def __init__(self, words: np.ndarray):
        self.words = words
        ones = np.bitwise_count(words).astype(np.int32)
        self.before = np.cumsum(ones, axis=1, dtype=np.int32) - ones

    @staticmethod
    def packed(bits: np.ndarray) -> np.ndarray:
        """64 bits to a word, with at least one word more than needed."""
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        found = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(found)] = found
        return words

    def get(self, row: int, at: np.ndarray) -> np.ndarray:
        return (self.words[row, at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, row: int, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[row, at >> 6] + np.bitwise_count(self.words[row, at >> 6] & below)


def build_index(hashes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of an :class:`FmIndex` over documents with ``counts`` words each."""
    encoded = pa.array(hashes).dictionary_encode()
    found = encoded.dictionary.to_numpy()
    sort = np.argsort(found)
    number = np.empty(len(sort), np.int32)
    number[sort] = np.arange(1, len(sort) + 1)
    ends = np.cumsum(counts + 1) - 1
    symbols = np.zeros(len(hashes) + len(counts), np.int32)
    is_word = np.ones(len(symbols), bool)
    is_word[ends] = False
    symbols[is_word] = number[encoded.indices.to_numpy()]

    uses = np.bincount(symbols, minlength=len(sort) + 1)
    order = suffix_order(symbols, ends)
    left = symbols[order - 1]
    sampled = (order % SAMPLE_STEP == 0) | (left == 0)
    levels, zeros, row = [], [], left
    for shift in reversed(range(max(1, len(sort).bit_length()))):
        bit = (row >> shift & 1).astype(bool)
        levels.append(_Bits.packed(bit))
        row = np.concatenate([row[~bit], row[bit]])
        zeros.append(len(row) - np.count_nonzero(bit))
    return {
        "vocabulary": found[sort],
        "first": np.cumsum(uses) - uses,
        "levels": np.stack(levels),
        "zeros": np.array(zeros),
        "sampled": _Bits.packed(sampled),
        "samples": order[sampled].astype(np.int32),
        "ends": ends,
    }


class FmIndex:
    """Counts and finds word sequences in the documents of a shard."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.vocabulary, self.zeros, self.samples = arrays["vocabulary"], arrays["zeros"], arrays["samples"]
        self.ends = arrays["ends"]
        self.levels, self.sampled = _Bits(arrays["levels"]), _Bits(arrays["sampled"][None])
        symbols = np.arange(len(self.vocabulary) + 1)
        # Adding these to a place below the last level gives a place among the sorted suffixes.
        self.shift = arrays["first"] - self._descend(np.zeros_like(symbols), symbols)

    def _descend(self, at: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        for level, zeros in enumerate(self.zeros):
            ones = self.levels.rank(level, at)
            bit = symbols >> (len(self.zeros) - 1 - level) & 1
            at = np.where(bit, zeros + ones, at - ones)
        return at

    def _previous(self, at: np.ndarray) -> np.ndarray:
        """The suffix that starts one word earlier, for suffixes that don't start a document."""
        symbols = np.zeros_like(at)
        for level, zeros in enumerate(self.zeros):
            bit, ones = self.levels.get(level, at), self.levels.rank(level, at)
            symbols = symbols << 1 | bit
            at = np.where(bit, zeros + ones, at - ones)
        return at + self.shift[symbols]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase; phrases are rows of hashes, aligned to the right."""
        low, high = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64)
        if not len(self.vocabulary):
            return low, high
        symbols = np.minimum(np.searchsorted(self.vocabulary, phrases), len(self.vocabulary) - 1)
        known = self.vocabulary[symbols] == phrases
        symbols += 1
        width = phrases.shape[1]
        known |= np.arange(width) < width - lengths[:, None]
        open_ = np.flatnonzero(known.all(1))
        high[open_] = self.ends[-1] + 1
        for step in range(width):
            open_ = open_[(lengths[open_] > step) & (low[open_] < high[open_])]
            symbol = symbols[open_, width - 1 - step]
            low[open_] = self._descend(low[open_], symbol) + self.shift[symbol]
            high[open_] = self._descend(high[open_], symbol) + self.shift[symbol]
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where in the shard each suffix starts."""
        places = np.zeros(len(suffixes), np.int64)
        walking, steps = np.arange(len(suffixes)), 0
        while len(walking):
            done = self.sampled.get(0, suffixes)
            places[walking[done]] = self.samples[self.sampled.rank(0, suffixes[done])] + steps
            walking, suffixes, steps = walking[~done], self._previous(suffixes[~done]), steps + 1
        return places


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that cover the same places without overlapping or touching."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])[: len(starts)]
    return starts[new], reach[np.concatenate([new[1:], [True]])[: len(starts)]]


def _build_shards(shard_bytes: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, counts, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            data = io.BytesIO()
            np.savez(data, **build_index(np.concatenate(hashes), np.concatenate(counts)))
            columns = [[uuid.uuid4().hex], [pa.concat_arrays(ids).to_pylist()], [data.getvalue()]]
            types = (pa.string(), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "ids", "index"])

        for batch in slices(batches, 256):
            texts = binary_values(batch.column(1))
            words, per_text = document_words(texts)
            ids.append(batch.column(0))
            hashes.append(words)
            counts.append(per_text)
            size += sum(map(len, texts))
            if size >= shard_bytes:
                yield shard()
                ids, hashes, counts, size = [], [], [], 0
        if ids:
            yield shard()

    return build


def index_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """One row per shard: its name, the ids of its documents and its index."""
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        _build_shards(shard_bytes), "shard string, ids array<long>, index binary"
    )


def _item_chunks(window: int):
    """Emit the words of each item in chunks that overlap, so that every window is in one chunk."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            words, counts = document_words(binary_values(batch.column(1)))
            items, chunks = [], []
            for item, end, count in zip(batch.column(0).to_pylist(), np.cumsum(counts), counts):
                own = words[end - count : end].view(np.int64)
                for start in range(0, max(1, count - window + 1) if count else 0, _CHUNK_WORDS):
                    items.append(item)
                    chunks.append(own[start : start + _CHUNK_WORDS + window - 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(chunks, pa.list_(pa.int64()))], names=["item", "words"]
            )

    return split


class _Phrases:
    """The distinct windows of a block of items, and which items have each."""

    def __init__(self, rows: list, window: int):
        self.items = sorted({row.item for row in rows if row.item is not None})
        number = {item: i for i, item in enumerate(self.items)} | {None: -1}
        padded, lengths, owners = [np.zeros((0, window), np.uint64)], [], []
        for row in rows:
            words = np.array(row.words, np.int64).view(np.uint64)
            size = min(window, len(words))
            windows = np.lib.stride_tricks.sliding_window_view(words, size)
            padded.append(np.pad(windows, ((0, 0), (window - size, 0))))
            lengths += [size] * len(windows)
            owners += [number[row.item]] * len(windows)
        keyed = np.column_stack([np.array(lengths, np.uint64), np.concatenate(padded)])
        distinct, phrase = np.unique(keyed, axis=0, return_inverse=True)
        self.lengths, self.windows = distinct[:, 0].astype(np.int64), np.ascontiguousarray(distinct[:, 1:])
        owned = np.unique(np.column_stack([phrase.ravel(), np.array(owners, np.int64)]), axis=0)
        owned = owned[owned[:, 1] >= 0]
        self.owners = owned[:, 1]
        self.owner_ends = np.searchsorted(owned[:, 0], np.arange(len(distinct)), side="right")
        self.owner_starts = np.searchsorted(owned[:, 0], np.arange(len(distinct)))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of all ranges, and the range that each comes from."""
    sizes = ends - starts
    source = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[source], source


def _search_shards(shared):
    """Emit per document: its words, the merged spans of found phrases and their items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in slices(batches, 1):
            shard, ids, data = (column[0] for column in batch.columns)
            index = FmIndex(np.load(io.BytesIO(data.as_py())))
            suffixes, phrase = _ranges(*index.search(phrases.windows, phrases.lengths))
            places = index.locate(suffixes)
            starts, ends = merge_spans(places, places + phrases.lengths[phrase])
            doc = np.searchsorted(index.ends, places)
            seen = np.unique(np.column_stack([doc, phrase]), axis=0)
            owner, source = _ranges(phrases.owner_starts[seen[:, 1]], phrases.owner_ends[seen[:, 1]])
            listed = np.unique(np.column_stack([seen[source, 0], phrases.owners[owner]]), axis=0)

            count = len(index.ends)
            begins = np.concatenate([[0], index.ends[:-1] + 1])
            span_doc = np.searchsorted(index.ends, starts)
            span_ends = np.searchsorted(span_doc, np.arange(count + 1))
            item_ends = np.searchsorted(listed[:, 0], np.arange(count + 1))
            spans = [pa.array((x - begins[span_doc]).astype(np.int32)) for x in (starts, ends)]
            names = pa.array(phrases.items, pa.string()).take(pa.array(listed[:, 1]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard.as_py()] * count),
                    pa.array(np.arange(count, dtype=np.int32)),
                    ids.values,
                    pa.array(index.ends - begins),
                    *(pa.ListArray.from_arrays(pa.array(span_ends, pa.int32()), s) for s in spans),
                    pa.ListArray.from_arrays(pa.array(item_ends, pa.int32()), names),
                ],
                names=["shard", "place", "doc_id", "n_words", "starts", "ends", "items"],
            )

    return search


def _union_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            merged = merge_spans(np.array(row["starts"], np.int32), np.array(row["ends"], np.int32))
            row["starts"], row["ends"] = (x.tolist() for x in merged)
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def find_passages(
    index: DataFrame,
    items: DataFrame,
    item_id: Column,
    text_col: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Where the documents of a stored ``index`` hold ``window`` consecutive words of an item, or all of a shorter one.

    Returns one row per document: ``doc_id, n_words``; ``starts`` and ``ends``, the spans
    of words to remove, counted from 0 and without overlap; and ``items``, the sorted ids, as
    text, of the items found. Items are searched in blocks of about ``block_words`` words.
    """
    spark = index.sparkSession
    chunks = stored(
        items.select(item_id.cast("string"), text_col).mapInArrow(_item_chunks(window), "item string, words array<long>"),
        "benchmark-words",
    )
    total = chunks.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    schema = (
        "shard string, place int, doc_id long, n_words long, starts array<int>, ends array<int>, items array<string>"
    )
    found = []
    for block in range(blocks):
        rows = chunks.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(_Phrases(rows, window))
        found.append(index.mapInArrow(_search_shards(phrases), schema))
    if blocks == 1:
        return found[0].drop("shard", "place")
    rows = reduce(DataFrame.unionByName, found)
    lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items")]
    same = [F.first(c).alias(c) for c in ("doc_id", "n_words")]
    merged = rows.groupBy("shard", "place").agg(*same, *lists)
    columns = merged.select("doc_id", "n_words", "starts", "ends", F.array_sort(F.array_distinct("items")).alias("items"))
    return columns.mapInArrow(_union_spans, columns.schema)
