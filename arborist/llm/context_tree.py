"""Score texts with a context-tree weighting model over bytes.

Each byte is eight binary decisions. For every decision there is one estimate per
context depth, from no context to ``DEPTH`` preceding bytes: the
Krichevsky-Trofimov estimate of the counts seen there. Context-tree weighting
mixes the depths by how well each would have coded the training texts. Summed over
a text and its end mark, the logarithms give the probability of the text.

All counts come from the whole training corpus and grow with it, so no task holds
them at once. Documents are dealt into blocks of a fixed number of bytes. A block
lists each word and each byte sequence once, which keeps even the most common ones
down to one entry per block. The larger the blocks, the less is stored and shuffled; their
texts are read a few at a time, so that only the lists take memory. Shards of these lists
add up the corpus counts. Contexts
that end in the same two bytes form a subtree; subtrees are dealt over tasks, and the
few nodes above them are summed up from their results. Each shard then answers the
blocks with the values for their own entries. A last pass reads the texts again,
after the answers for their block.

A plain add-one word model is scored alongside for comparison.

Results for unusual rows: NULL and empty texts have only the end mark; a document
with a NULL id is used for training; rows that repeat an id are counted and scored
each; without training texts every binary decision has probability one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.llm.common import binary_values, slices, stored
from arborist.llm.hashing import word_hashes, word_spans

DEPTH = 6
# The depth of the subtrees' topmost nodes.
SUBTREE_DEPTH = 2
BLOCK_BYTES = 32_000_000
# Texts of a block that are handled together: at most so many rows, and about so many bytes.
SLICE_ROWS = 2_000
SLICE_BYTES = 500_000
# The fewest shards; beyond it there are two per block, so a shard holds about half as many entries as a block.
LEAST_SHARDS = 64
MARK = 255

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_LISTS = "kind string, shard int, block int, keys binary, counts binary"
_ANSWERS = "kind string, block int, keys binary, values binary"
_NODES = "recent int, node int, zeros double, ones double, weighted double"
_LN2 = np.log(2.0)


# --- reading texts ---------------------------------------------------------------------------


class Slice:
    """Several lower-cased texts in one buffer, each followed by ``DEPTH`` marks.

    ``words`` are the word hashes and ``word_doc`` their texts. ``grams`` holds one
    key per scored byte: the preceding bytes, latest first, then the byte itself.
    The first mark after a text is scored as its end.
    """

    def __init__(self, texts: list[bytes]):
        gap = b"\n" * DEPTH
        data = gap + b"".join(text.translate(_LOWER) + gap for text in texts)
        stops = DEPTH + np.cumsum([len(text) + DEPTH for text in texts]) - DEPTH
        spans = word_spans(data)
        self.words = word_hashes(data, spans) >> np.uint64(1)
        self.word_doc = np.searchsorted(stops, spans[0])
        codes = np.frombuffer(data, np.uint8).astype(np.uint64)
        marks = np.concatenate([np.arange(DEPTH), (stops[:, None] + np.arange(DEPTH)).ravel()])
        codes[marks] = MARK
        keys = codes[DEPTH:].copy()
        for back in range(1, DEPTH + 1):
            keys |= codes[DEPTH - back : len(codes) - back] << np.uint64(8 * (DEPTH + 1 - back))
        scored = np.ones(len(keys), bool)
        scored[(stops[:, None] - DEPTH + np.arange(1, DEPTH)).ravel()] = False
        self.grams = keys[scored]
        self.gram_doc = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])


def _slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``SLICE_BYTES`` bytes."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    every, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, int)
    return every[first], np.add.reduceat(count[order], first) if len(first) else np.zeros(0, np.int64)


def _count(keys: np.ndarray, learns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs in training texts; keys have 63 bits."""
    marked = np.sort(keys << np.uint64(1) | learns.astype(np.uint64))
    every = marked >> np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
    seen = np.concatenate([[0], np.cumsum(marked & np.uint64(1), dtype=np.int64)])
    return every[first], np.diff(seen[np.append(first, len(every))])


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(shards)


class Tally:
    """Distinct keys with the sums of their counts, added list by list.

    New lists wait until they hold half as many keys as the merged one.
    """

    def __init__(self):
        self.keys, self.counts = [], []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        if 2 * sum(map(len, self.keys[1:])) > len(self.keys[0]):
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = _add_up(self.keys, self.counts)
        self.keys, self.counts = [keys], [counts]
        return keys, counts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each block with its rows, a few at a time; ``batches`` are sorted by block."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in slices(batches, SLICE_ROWS):
            blocks = batch["block"].to_numpy()
            starts = np.flatnonzero(np.diff(blocks, prepend=-1))
            for first, after in zip(starts, np.append(starts[1:], len(blocks))):
                yield int(blocks[first]), batch.slice(first, after - first)

    for block, rows in groupby(runs(), itemgetter(0)):
        yield block, map(itemgetter(1), rows)


def _list_blocks(shards: int):
    """List the distinct words and byte sequences of each block, with their training counts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _blocks(batches):
            lists = {"word": Tally(), "gram": Tally()}
            for batch in rows:
                texts, train = binary_values(batch["text"]), batch["train"].to_numpy(zero_copy_only=False)
                for first, after in _slices(texts):
                    part, learns = Slice(texts[first:after]), train[first:after]
                    lists["word"].add(*_count(part.words, learns[part.word_doc]))
                    lists["gram"].add(*_count(part.grams, learns[part.gram_doc]))
            for kind, tally in lists.items():
                keys, counts = tally.merge()
                shard = _shard_of(keys, shards)
                order = np.argsort(shard, kind="stable")
                ends = np.cumsum(np.bincount(shard.astype(np.int64), minlength=shards))
                parts = [(s, mine) for s, mine in enumerate(np.split(order, ends[:-1])) if len(mine)]
                found = [(kind, s, block, _pack_keys(keys[mine]), _pack(counts[mine])) for s, mine in parts]
                yield pa.RecordBatch.from_arrays(_columns(found, "sIIbb"), ["kind", "shard", "block", "keys", "counts"])

    return work


_ARROW = {"s": pa.string(), "I": pa.int32(), "b": pa.binary()}


def _columns(rows: list[tuple], types: str) -> list[pa.Array]:
    values = list(zip(*rows)) if rows else [()] * len(types)
    return [pa.array(column, _ARROW[kind]) for column, kind in zip(values, types)]


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte, first all lowest bytes, and compressed: most high bytes are alike."""
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(value: bytes, kind: type = np.int64) -> np.ndarray:
    data = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(value: bytes) -> np.ndarray:
    return np.cumsum(_unpack(value, np.uint64), dtype=np.uint64)


def _keys(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [_unpack_keys(value) for value in column.to_pylist()]


def _counts(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [_unpack(value) for value in column.to_pylist()]


# --- the words ------------------------------------------------------------------------------


def _answer_words(table: pa.Table) -> pa.Table:
    """Tell each block the corpus counts of its words; block -1 gets the number of words and their sum."""
    keys, counts = _keys(table["keys"]), _counts(table["counts"])
    every, total = _add_up(keys, counts)
    rows = [("total", -1, b"", _pack(np.array([(total > 0).sum(), total.sum()])))]
    for block, mine in zip(table["block"].to_pylist(), keys):
        rows.append(("word", block, _pack_keys(mine), _pack(total[np.searchsorted(every, mine)])))
    return pa.table(dict(zip(("kind", "block", "keys", "values"), _columns(rows, "sIbb"))))


# --- the tree -------------------------------------------------------------------------------


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive ``x`` (Stirling's series after eight steps up)."""
    steps = x.copy()
    for k in range(1, 8):
        steps *= x + k
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(steps)


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def _runs(keys: np.ndarray) -> np.ndarray:
    """The number of the run of equal neighbours that each key belongs to."""
    return np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))


class Tree:
    """Whole subtrees of contexts, from distinct keys and their counts.

    Every depth has a sorted table of (context, next byte), from the deepest up,
    with the row that each row belongs to in the next table. Rows that agree in the
    context and the leading bits are neighbours and form one node, so only nodes that
    occurred take memory, and the eight decisions are computed one after the other.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.tables = []
        for _ in range(SUBTREE_DEPTH, DEPTH + 1):
            shorter = (keys >> np.uint64(16)) << np.uint64(8) | (keys & np.uint64(255))
            above, to_above = np.unique(shorter, return_inverse=True)
            self.tables.append((keys, counts, to_above))
            keys, counts = above, np.bincount(to_above, counts)

    def nodes(self, bit: int) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
        """One decision: for each depth the node of each row and the nodes' zeros, ones and share.

        Also returns the weighted log probabilities of the topmost nodes.
        """
        levels, weighted, parents = [], None, None
        for keys, counts, to_above in self.tables:
            node = _runs(keys >> np.uint64(8 - bit))
            is_one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
            zeros, ones = np.bincount(node, np.where(is_one, 0, counts)), np.bincount(node, np.where(is_one, counts, 0))
            own = estimate(zeros, ones)
            if weighted is None:
                weighted, share = own, np.ones_like(own)
            else:
                weighted = np.logaddexp(own, np.bincount(node[parents], weighted, len(own))) - _LN2
                share = np.exp(own - _LN2 - weighted)
            levels.append((node, zeros, ones, share))
            parents = to_above[np.flatnonzero(np.diff(node, prepend=-1))]
        return levels, weighted

    def top(self) -> Iterator[tuple[np.ndarray, ...]]:
        """For each decision: latest byte and node, counts and weighted log probability of the topmost nodes."""
        keys = self.tables[-1][0]
        symbols = (keys & np.uint64(255)).astype(np.int64)
        recent = (keys >> np.uint64(8 * SUBTREE_DEPTH)).astype(np.int64)
        for bit in range(8):
            levels, weighted = self.nodes(bit)
            node, zeros, ones, _ = levels[-1]
            first = np.flatnonzero(np.diff(node, prepend=-1))
            yield recent[first], (1 << bit) | (symbols[first] >> (8 - bit)), zeros, ones, weighted

    def log_probabilities(self, latest: np.ndarray, root: np.ndarray) -> np.ndarray:
        """Log10 probability of each key's last byte, given the zeros, ones and shares above the subtrees.

        ``latest`` has them for each latest byte and node, ``root`` for each node without context.
        """
        symbols = (self.tables[0][0] & np.uint64(255)).astype(np.int64)
        recent = (self.tables[0][0] >> np.uint64(8 * DEPTH)).astype(np.int64)
        result = np.zeros(len(symbols))
        for bit in range(8):
            is_one = (symbols >> (7 - bit)) & 1 == 1
            chance = np.full(len(symbols), 0.5)
            row = np.arange(len(symbols))
            for (node, *values), (_, _, to_above) in zip(self.nodes(bit)[0], self.tables):
                chance = _mixed(node[row], *values, is_one, chance)
                row = to_above[row]
            node = (1 << bit) | (symbols >> (8 - bit))
            chance = _mixed(recent << 8 | node, *latest, is_one, chance)
            result += np.log10(_mixed(node, *root, is_one, chance))
        return result


def _mixed(node, zeros, ones, share, is_one, deeper) -> np.ndarray:
    """Chance of the observed bits: this depth's estimate and the deeper one by their shares."""
    here = (np.where(is_one, ones[node], zeros[node]) + 0.5) / (zeros[node] + ones[node] + 1)
    return share[node] * here + (1 - share[node]) * deeper


def _sorted_tree(table: pa.Table) -> tuple[np.ndarray, Tree]:
    keys, counts = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], Tree(keys[order], counts[order])


def _top_nodes(table: pa.Table) -> pa.Table:
    recent, node, zeros, ones, weighted = (np.concatenate(part) for part in zip(*_sorted_tree(table)[1].top()))
    return pa.table({"recent": recent.astype(np.int32), "node": node.astype(np.int32), "zeros": zeros, "ones": ones, "weighted": weighted})


def _above_subtrees(nodes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Zeros, ones and share of each node at depth 1 and of each node without context.

    The sums have at most 256 rows for each of 256 latest bytes, whatever the size of the corpus.
    """
    sums = nodes.groupBy("recent", "node").agg(F.sum("zeros"), F.sum("ones"), F.sum("weighted")).collect()
    zeros, ones, below = np.zeros((3, 1 << 16))
    for recent, node, *values in sums:
        place = recent << 8 | node
        zeros[place], ones[place], below[place] = values
    levels = []
    for _ in range(SUBTREE_DEPTH):
        own = estimate(zeros, ones)
        weighted = np.logaddexp(own, below) - _LN2
        levels.append(np.stack([zeros, ones, np.exp(own - _LN2 - weighted)]))
        zeros, ones, below = (values.reshape(-1, 256).sum(axis=0) for values in (zeros, ones, weighted))
    return levels[0], levels[1]


def _sum_grams(table: pa.Table) -> pa.Table:
    keys, counts = _add_up(_keys(table["keys"]), _counts(table["counts"]))
    return pa.table({"shard": pa.array(np.full(len(keys), table["shard"][0].as_py(), np.int32)),
                     "key": keys.view(np.int64), "n": counts})


def _answer_grams(lists: pa.Table, values: pa.Table) -> pa.Table:
    keys, chances = values["key"].to_numpy().view(np.uint64), values["chance"].to_numpy()
    order = np.argsort(keys)
    keys, chances = keys[order], chances[order]
    rows = [
        ("gram", block, _pack_keys(mine), _pack(chances[np.searchsorted(keys, mine)].astype(np.float32)))
        for block, mine in zip(lists["block"].to_pylist(), _keys(lists["keys"]))
    ]
    return pa.table(dict(zip(("kind", "block", "keys", "values"), _columns(rows, "sIbb"))))


# --- scoring --------------------------------------------------------------------------------


def _sorted_answers(answers: list[tuple[np.ndarray, np.ndarray]], kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all answers in order, with their values."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _ in answers)])
    values = np.concatenate([np.zeros(0, kind), *(values for _, values in answers)])
    order = np.argsort(keys)
    return keys[order], values[order]


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``keys``, looked up in order to stay within the cache."""
    order = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[order] = np.searchsorted(keys, wanted[order])
    return places


def _score_blocks(distinct: float, total: float, train_documents: int):
    """Score the texts of each block; the answers for the block come before them and have a ``kind``."""
    tokens = total + train_documents
    kinds = distinct + (train_documents > 0)
    base = np.log10(tokens + kinds + 1)

    def scores(batch: pa.RecordBatch, words: tuple, grams: tuple) -> pa.RecordBatch:
        texts = binary_values(batch["text"])
        n_tokens, n_known, base_score, score = np.zeros((4, len(texts)))
        for first, after in _slices(texts):
            part = Slice(texts[first:after])
            counts = words[1][_find(words[0], part.words)]
            here, size = slice(first, after), after - first
            n_tokens[here] = np.bincount(part.word_doc, minlength=size) + 1
            n_known[here] = np.bincount(part.word_doc, counts > 0, size) + (train_documents > 0)
            gains = np.bincount(part.word_doc, np.log10(counts + 1), size) + np.log10(train_documents + 1)
            base_score[here] = gains - n_tokens[here] * base
            score[here] = np.bincount(part.gram_doc, grams[1][_find(grams[0], part.grams)], size)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "held_out": pa.compute.invert(batch["train"]),
            "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
            "train_tokens": np.full(len(texts), int(tokens)), "base_score": base_score, "score": score,
            "n_bytes": np.array([len(text) for text in texts], np.int64),
        })

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _blocks(batches):
            answers, known = {"word": [], "gram": []}, None
            for batch in rows:
                n_answers = batch.num_rows - batch["kind"].null_count
                for row in batch.slice(0, n_answers).select(["kind", "keys", "values"]).to_pylist():
                    values = _unpack(row["values"], np.int64 if row["kind"] == "word" else np.float32)
                    answers[row["kind"]].append((_unpack_keys(row["keys"]), values))
                if n_answers < batch.num_rows:
                    if known is None:
                        known = [_sorted_answers(answers.pop("word"), np.int64), _sorted_answers(answers.pop("gram"), np.float32)]
                    yield scores(batch.slice(n_answers), *known)

    return work


_SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
    "score double, n_bytes long"
)


def score_documents(docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn from the documents where ``is_training`` holds and score all.

    ``score`` is the log10 probability of the whole text under the context-tree
    model, ``base_score`` the same under the word model, and ``bits_per_byte`` the
    code length of the text divided by its bytes and end mark.
    """
    size = docs.agg(F.sum(F.octet_length("text")), F.count(F.when(is_training, 1))).first()
    blocks = int((size[0] or 0) // block_bytes) + 1
    shards = max(LEAST_SHARDS, 2 * blocks)
    dealt = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(is_training, F.lit(False)).alias("train"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
    )
    texts = dealt.repartition("block").sortWithinPartitions("block")
    lists = stored(texts.mapInArrow(_list_blocks(shards), _LISTS), "block-lists")
    words, grams = lists.where("kind = 'word'"), lists.where("kind = 'gram'")
    word_answers = stored(words.groupBy("shard").applyInArrow(_answer_words, _ANSWERS), "word-counts")
    distinct, total = 0.0, 0.0
    for row in word_answers.where("kind = 'total'").select("values").toLocalIterator():
        part = _unpack(bytes(row[0]))
        distinct, total = distinct + float(part[0]), total + float(part[1])

    counts = stored(grams.groupBy("shard").applyInArrow(_sum_grams, "shard int, key long, n long"), "byte-counts")
    subtree = F.shiftrightunsigned("key", 8 * (DEPTH + 1 - SUBTREE_DEPTH))
    subtrees = counts.groupBy(F.pmod(F.xxhash64(subtree), F.lit(shards)).alias("part"))
    latest, root = _above_subtrees(subtrees.applyInArrow(_top_nodes, _NODES))

    def chances(table: pa.Table) -> pa.Table:
        keys, tree = _sorted_tree(table)
        shard = _shard_of(keys, shards).astype(np.int32)
        return pa.table({"shard": shard, "key": keys.view(np.int64), "chance": tree.log_probabilities(latest, root)})

    model = stored(subtrees.applyInArrow(chances, "shard int, key long, chance double"), "byte-chances")
    gram_answers = grams.select("shard", "block", "keys").groupBy("shard").cogroup(model.groupBy("shard")).applyInArrow(_answer_grams, _ANSWERS)
    answers = word_answers.where("kind = 'word'").unionByName(gram_answers)
    answered = answers.unionByName(dealt, allowMissingColumns=True).repartition("block")
    scores = answered.sortWithinPartitions("block", F.col("kind").asc_nulls_last()).mapInArrow(
        _score_blocks(distinct, total, size[1]), _SCORES
    )
    bits = -F.col("score") / F.lit(float(np.log10(2))) / (F.col("n_bytes") + 1)
    return scores.withColumn("bits_per_byte", bits).drop("n_bytes")
