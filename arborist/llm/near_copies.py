"""Find near-duplicate texts with weighted MinHash over TF-IDF shingles.

A text is a weighted set of five-word shingles: how often each occurs, times how
rare it is in the corpus. Improved consistent weighted sampling (Ioffe, ICDM 2010)
draws one shingle per sample so that two texts draw the same with the probability
of their weighted Jaccard similarity. Three samples form a band, and texts that
agree in a band are candidates. Candidates are checked on their whole texts.

No group of candidates is turned into all its pairs. Texts are compared with one
hub per bucket, the member that agrees with the most other texts; a text from which
copies were made is such a member. After each round, links join into classes over all
buckets, and a bucket whose members are of one class is done. In the others, the hub
leaves, and the rest are split by their next band, again with a hub in each part. The
bands follow one another in a few fixed orders, so a text has a bounded number of places
at every depth, and the work grows in proportion to the size of a group. A bucket of up
to ``BUCKET_TEXTS`` members is split to the end by one task, which returns only pairs of
different classes; a larger one is spread over tasks and split once per round. A pair
is lost if neither text is the hub in any bucket that both reach and no other text links them.

Rarity comes from document counts over the whole corpus in a fixed number of hash
cells, so a shingle weighs less once it is in more documents than a cell holds on
average. It changes a weight by a quarter at most: copies that are a large share of
a corpus make their own shingles common and must still be found. For the same
reason a pair counts as similar when its weighted or its plain Jaccard similarity
reaches the threshold.

Results for unusual rows: texts with equal words are copies at once; a text with
fewer than five words is a single shingle; NULL texts and texts without words are
each alone, unless their rows repeat the same id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.llm.common import KEY, binary_values, keyed, stored
from arborist.llm.hashing import BASE, mix, window_hashes, word_hashes
from arborist.operators.reachability import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 10
BAND_SAMPLES = 3
# Candidates whose samples agree less than this are not similar; a pair at the
# threshold falls below it about once in 10,000 times.
LEAST_AGREEMENT = 0.5
# The orders in which a bucket's members are split by further bands; see `_band_after`.
STRIDES = (1, 2, 3, 4)
# The most members of a bucket that one task splits; their samples take 4 MB.
BUCKET_TEXTS = 1 << 14
RARITY_WEIGHT = 0.25
CELLS = 1 << 18
_SLICES = 64
# A first sum combines the counts of so many lots of partitions.
_LOTS = 64


def shingles(data: bytes, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text and how often each occurs; ``words`` are its word hashes if known."""
    words = word_hashes(data) if words is None else words
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))), return_counts=True)


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts, lot = np.zeros(CELLS, np.int64), 0, 0
    for batch in batches:
        for data in binary_values(batch.column(0)):
            found = _cell(shingles(data)[0])
            texts += len(found) > 0
            np.add.at(counts, found, 1)
        lot = int(counts.sum()) % _LOTS
    parts = counts.reshape(_SLICES, -1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(_SLICES)), pa.array(np.full(_SLICES, lot)), pa.array([texts] * _SLICES),
         pa.array([p.tobytes() for p in parts], pa.binary())],
        names=["slice", "lot", "texts", "counts"],
    )


def _sum_cells(table: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(value, np.int64) for value in table["counts"].to_pylist())
    return pa.table({
        "slice": table["slice"].slice(0, 1), "lot": pa.array([0]),
        "texts": pa.array([pa.compute.sum(table["texts"]).as_py()]), "counts": pa.array([counts.tobytes()], pa.binary()),
    })


def rarity_factors(docs: DataFrame) -> np.ndarray:
    """The factor between 1 and 1 + ``RARITY_WEIGHT`` of each hash cell. Its size is fixed."""
    schema = "slice long, lot long, texts long, counts binary"
    counted = docs.select("text").mapInArrow(_count_cells, schema)
    summed = counted.groupBy("slice", "lot").applyInArrow(_sum_cells, schema)
    rows = summed.groupBy("slice").applyInArrow(_sum_cells, schema).orderBy("slice").collect()
    if not rows or not rows[0].texts:
        return np.ones(CELLS)
    documents = np.concatenate([np.frombuffer(row.counts, np.int64) for row in rows])
    scale = np.log(rows[0].texts + 1)
    return 1 + RARITY_WEIGHT * np.clip(1 - np.log(documents + 1) / scale, 0, 1)


def _gamma_quantiles() -> np.ndarray:
    """65,536 evenly spread quantiles of the Gamma(2, 1) distribution, by Newton steps."""
    p = (np.arange(1 << 16) + 0.5) / (1 << 16)
    x = np.sqrt(2 * p) - 0.5 * np.log1p(-p)
    for _ in range(60):
        x = np.maximum(x - (1 - (1 + x) * np.exp(-x) - p) / (x * np.exp(-x)), x / 8)
    return x


_GAMMA = _gamma_quantiles().astype(np.float32)
_LOG_GAMMA = np.log(_gamma_quantiles()).astype(np.float32)
_UNIT = np.float32(1 / (1 << 16))
_LOW = np.uint64(0xFFFF)


def sample(hashes: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """One value per sample; equal for two texts with the probability of their similarity."""
    logs = np.log(weights).astype(np.float32)
    drawn, steps = np.empty(samples, np.uint64), np.empty(samples, np.int64)
    for k in range(samples):
        h = (hashes ^ np.uint64((k + 1) * BASE % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        rate = _GAMMA[h & _LOW]
        shift = ((h >> np.uint64(16)) & _LOW).astype(np.float32) * _UNIT
        step = np.floor(logs / rate + shift)
        first = int((_LOG_GAMMA[(h >> np.uint64(32)) & _LOW] - rate * (step - shift + 1)).argmin())
        drawn[k], steps[k] = h[first], step[first]
    return mix(drawn + steps.view(np.uint64) * np.uint64(BASE))


def similarity(a: bytes, b: bytes, factors: np.ndarray) -> float:
    """The larger of the weighted and the plain Jaccard similarity of two texts."""
    (ha, na), (hb, nb) = shingles(a), shingles(b)
    _, in_a, in_b = np.intersect1d(ha, hb, assume_unique=True, return_indices=True)
    wa, wb = na * factors[_cell(ha)], nb * factors[_cell(hb)]
    both = np.minimum(wa[in_a], wb[in_b]).sum()
    return max(both / (wa.sum() + wb.sum() - both), len(in_a) / (len(ha) + len(hb) - len(in_a)))


def _sketch(factors: np.ndarray):
    samples = BANDS * BAND_SAMPLES

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, drawn = [], []
            for data in binary_values(batch.column(2)):
                words = word_hashes(data)
                hashes, counts = shingles(data, words)
                if len(hashes):
                    nodes.append(int(window_hashes(words, len(words))[0].view(np.int64)))
                    drawn.append(sample(hashes, counts * factors[_cell(hashes)], samples).view(np.int64))
                else:
                    nodes.append(None)
                    drawn.append(np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, drawn)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *drawn])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(nodes, pa.int64()), lists], names=[*KEY, "node", "samples"]
            )

    return work


def _verify(factors: np.ndarray, threshold: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(binary_values(batch.column(2)), binary_values(batch.column(3)))
            similar = pa.array([similarity(a, b, factors) >= threshold for a, b in pairs], pa.bool_())
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["node", "hub"]).filter(similar)

    return work


def _band_after(band, stride, steps: int):
    """The band so many steps after ``band``; even strides visit every second band first, then the others."""
    return (band + stride * steps + (1 - stride % 2) * (2 * steps // BANDS)) % BANDS


def _hubs_within(depth: int):
    """Pairs of a text and a hub in one bucket, which is split by further bands until none is left.

    ``depth`` bands are used up. Pairs within a class or with too few equal samples are left out.
    """

    def work(table: pa.Table) -> pa.Table:
        node, part, agreeing = (table[name].to_numpy() for name in ("node", "part", "agreeing"))
        samples = table["samples"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), BANDS, BAND_SAMPLES)
        bands = mix((samples * np.arange(1, 2 * BAND_SAMPLES, 2, np.uint64)).sum(axis=2))
        band, stride = table["band"][0].as_py(), table["stride"][0].as_py()
        pairs = [np.zeros((0, 2), np.int64)]
        for step in [stride] if stride else STRIDES:
            row, key = np.arange(len(node)), np.full(len(node), step, np.uint64)
            for ahead in range(depth, BANDS):
                key = mix(key * np.uint64(BASE) + bands[row, _band_after(band, step, ahead)])
                order = np.lexsort((mix(key ^ node[row].view(np.uint64)), agreeing[row], key))
                row, key = row[order], key[order]
                first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                sizes = np.diff(np.append(first, len(row)))
                hub = np.repeat(row[first + sizes - 1], sizes)
                mixed = np.minimum.reduceat(part[row], first) < np.maximum.reduceat(part[row], first)
                stay = np.repeat(mixed, sizes) & (row != hub)
                row, key, hub = row[stay], key[stay], hub[stay]
                if not len(row):
                    break
                pairs.append(np.sort(np.stack([row, hub], axis=1)[part[row] != part[hub]], axis=1))
        a, b = np.unique(np.concatenate(pairs), axis=0).T
        close = (samples[a] == samples[b]).sum(axis=(1, 2)) >= LEAST_AGREEMENT * BANDS * BAND_SAMPLES
        ends = np.sort(np.stack([node[a[close]], node[b[close]]]), axis=0)
        return pa.table({"node": ends[0], "hub": ends[1]})

    return work


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` after the classes at both ends of every link became one."""
    known = parts.select("node", "part")
    ends = links.join(known, "node").select("hub", F.col("part").alias("other")).join(
        known.withColumnRenamed("node", "hub"), "hub"
    )
    merged = connected_components(ends.select("part", "other")).withColumnRenamed("node", "part")
    return stored(
        parts.join(merged, "part", "left").select("node", F.coalesce("component", "part").alias("part"), "bands"), "classes"
    )


def linked_texts(docs: DataFrame, sketches: DataFrame, factors: np.ndarray, threshold: float) -> DataFrame:
    """``node, part`` of the different texts that have candidates: similar texts share a part."""
    texts = stored(sketches.where("node is not null").groupBy("node").agg(
        F.min(F.struct(*KEY)).alias("key"), F.first("samples").alias("samples")
    ).select("node", "key.*", "samples"), "sketches")
    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.slice("samples", b * BAND_SAMPLES + 1, F.lit(BAND_SAMPLES))),
    )
    bands = texts.select("node", F.posexplode(band).alias("band", "bucket"))
    shared = stored(bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-buckets")
    members = stored(bands.join(shared, "bucket"), "bucket-members")
    agreeing = stored(members.groupBy("node").agg(F.sum("size").alias("agreeing")), "agreement")
    known = stored(agreeing.join(texts, "node"), "candidate-sketches")
    content = stored(
        keyed(docs, F.col("text")).dropDuplicates(KEY).join(known.select("node", *KEY), KEY).select("node", "text"),
        "candidate-texts",
    )
    mine, theirs = known.select("node", "samples"), known.select(F.col("node").alias("hub"), F.col("samples").alias("others"))
    hub_texts = content.select(F.col("node").alias("hub"), F.col("text").alias("hub_text"))
    agreement = F.aggregate(
        F.zip_with("samples", "others", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x
    )
    parts = known.select("node", F.col("node").alias("part"), band.alias("bands"))
    places = members.join(known.select("node", "agreeing"), "node").select(
        "node", "agreeing", "band", F.lit(0).alias("stride"), "bucket", F.col("node").alias("part")
    )

    def link(close: DataFrame) -> DataFrame:
        """The classes after the texts of the ``close`` pairs were compared."""
        compared = close.join(content, "node").join(hub_texts, "hub").select("node", "hub", "text", "hub_text")
        found = stored(compared.mapInArrow(_verify(factors, threshold), "node long, hub long"), "similar-pairs")
        return parts if found.isEmpty() else _joined(parts, found)

    # Copies with all the samples of their original take turns with it as hubs.
    turn = F.xxhash64("bucket", "node").alias("turn")
    for depth in range(1, BANDS + 1):
        places = stored(places, "bucket-members")
        # Members of a bucket with the same part are known to be linked.
        hubs = stored(
            places.groupBy("bucket").agg(
                F.max(F.struct("agreeing", turn, "node", "part")).alias("hub"), F.min("part").alias("low"),
                F.max("part").alias("high"), F.count(F.lit(1)).alias("size"),
            ).where("low < high").select("bucket", "size", F.col("hub.node").alias("hub"), F.col("hub.part").alias("hub_part")),
            "hubs",
        )
        if hubs.isEmpty():
            break
        visits = stored(places.join(hubs, "bucket").where("node != hub"), "hub-visits")
        parts = link(stored(
            visits.where("part != hub_part").select("node", "hub").distinct().join(mine, "node").join(theirs, "hub")
            .where(agreement >= LEAST_AGREEMENT * BANDS * BAND_SAMPLES).select("node", "hub"),
            "close-pairs",
        ))
        rest = visits.select("node", "agreeing", "band", "stride", "bucket", "size")
        # Without its hub, a bucket of two has no pair left.
        within = rest.where(F.col("size").between(3, BUCKET_TEXTS)).join(parts.select("node", "part"), "node").join(mine, "node")
        close = within.groupBy("bucket").applyInArrow(_hubs_within(depth), "node long, hub long")
        parts = link(stored(close.distinct(), "close-pairs"))
        stride = F.explode(F.array(*map(F.lit, STRIDES))) if depth == 1 else F.col("stride")
        following = F.get("bands", _band_after(F.col("band"), F.col("stride"), depth))
        places = rest.where(F.col("size") > BUCKET_TEXTS).withColumn("stride", stride).join(parts, "node").select(
            "node", "agreeing", "band", "stride", F.xxhash64("bucket", "stride", following).alias("bucket"), "part"
        )
    return parts


def text_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The row key and ``class_id`` of every document: the smallest id among its near copies.

    ``class_h`` completes the row key of that document.
    """
    factors = rarity_factors(docs)
    sketches = stored(keyed(docs, F.col("text")).mapInArrow(
        _sketch(factors), "_id long, _h long, node long, samples array<long>"
    ), "text-samples").dropDuplicates(KEY)
    parts = linked_texts(docs, sketches, factors, threshold)
    member = sketches.select(*KEY, "node").join(parts, "node", "left")
    # Rows without words are grouped by their own key.
    group = F.coalesce("part", "node", F.xxhash64(*KEY))
    member = stored(member.select(*KEY, group.alias("group")), "class-members")
    heads = stored(member.groupBy("group").agg(F.min(F.struct(*KEY)).alias("head"), F.count(F.lit(1)).alias("size")), "class-heads")
    return member.join(heads, "group").select(
        *KEY, F.col("head._id").alias("class_id"), F.col("head._h").alias("class_h"), F.col("size").alias("class_size")
    )


def near_copy_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``class_size`` and whether it is ``kept``."""
    classes = text_classes(docs, threshold)
    rows = keyed(docs, F.col("doc_id").cast("long").alias("doc_id"))
    first = (F.col("class_id") == F.col("_id")) & (F.col("class_h") == F.col("_h"))
    return rows.join(classes, KEY).select("doc_id", "class_id", "class_size", first.alias("kept"))


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The document with the smallest id of each class; same columns as ``docs``.

    Of rows that repeat both id and text, one stays.
    """
    heads = text_classes(docs, threshold).where("class_id = _id and class_h = _h").select(*KEY)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return keyed(docs, row).dropDuplicates(KEY).join(heads, KEY, "left_semi").select("row.*")
