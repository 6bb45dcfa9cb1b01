"""Quality rules that use how often lines recur within a host.

Menus, notices and other boilerplate recur in many documents of a host. Lines
are normalised (lower case, digits to 0, white space to one space) and hashed,
and each host's documents are counted per line. Lines above the limits go, and
a document that consisted mostly of such lines is rejected. The main limit is a share
of the host's documents, so that an ordinary short line stays however large the host is.

A line can also recur because whole documents were copied. Those belong to
deduplication, which keeps one of them, so the count here looks at the texts
behind a line: a document is known by the smallest hash of the five-word windows
outside its common lines, which copies of one text mostly share, and a line is
boilerplate only if its documents mostly differ in it. Common lines are left out
because documents that are mostly boilerplate would look like copies by them. A
document without lines of its own is known by all its lines. So is one whose other
lines each share their smallest window with many documents of the host: they are
common lines with a changed word, as copies have them.

Results for unusual rows: a NULL or empty text has no words and fails the base
rules; a NULL host is a host of its own; rows that repeat id and text count as
one document and get the same verdict; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.llm.common import KEY, binary_values, key_id, keyed, remove_lines, stored
from arborist.llm.hashing import window_hashes, word_hashes, word_spans

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line found in more documents of one host than this...
MAX_DOCUMENTS = 30
# ...and in more than this share of the host's documents is boilerplate...
MAX_HOST_SHARE = 0.05
# ...if at least this share of the documents with the line are different texts.
MIN_TEXT_SHARE = 2 / 3
# A document that keeps a smaller share of its words is rejected.
MIN_LEFT_SHARE = 0.2

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_DIGITS = bytes.maketrans(b"0123456789", b"0000000000")

_PROFILE = (
    "_id long, _h long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, lines array<struct<hash:long,words:int,window:long>>"
)


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = window_hashes(hashes, 3)
    if len(windows) < 2:
        return 0
    _, group, counts = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes), bool)
    at = np.flatnonzero(counts[group] > 1)
    for shift in range(3):
        covered[at + shift] = True
    return int(covered.sum())


def _line_windows(lines: list[bytes], words: list[int], hashes: list[int]) -> list[int]:
    """The smallest hash of the five-word windows of each line; a shorter line is its own window."""
    windows = window_hashes(word_hashes(b"\n".join(lines)), 5)
    counts = np.array(words)
    starts = np.cumsum(counts) - counts
    long = counts >= 5
    found = np.array(hashes, np.int64)
    if long.any():
        bounds = np.stack([starts[long], starts[long] + counts[long] - 4], 1).ravel()
        found[long] = np.minimum.reduceat(np.append(windows, windows[:1]), bounds)[::2].view(np.int64)
    return found.tolist()


def _profile_one(data: bytes) -> tuple:
    spans = word_spans(data)
    hashes = word_hashes(data, spans)
    codes = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[spans[0]] += 1
    inside[spans[1]] -= 1
    chars = int(((codes & 0xC0) != 0x80)[np.cumsum(inside[:-1]) > 0].sum())
    seen: set[bytes] = set()
    repeats = 0
    normals, counts = [], []
    for line in data.split(b"\n"):
        words = line.split()
        if words and line in seen:
            repeats += 1
        seen.add(line)
        normals.append(b" ".join(words).decode("utf-8", "replace").lower().encode().translate(_DIGITS))
        counts.append(len(words))
    digests = [xxhash.xxh3_64_intdigest(normal) - 2**63 for normal in normals]
    windows = _line_windows(normals, counts, digests)
    lines = [{"hash": h, "words": n, "window": w} for h, n, w in zip(digests, counts, windows)]
    return len(hashes), chars, int(_SYMBOLS[codes].sum()), repeats, _repeated_words(hashes), lines


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line_type = pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32()), ("window", pa.int64())]))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"]
    for batch in batches:
        found = [_profile_one(data) for data in binary_values(batch.column(3))]
        columns = list(zip(*found)) or [()] * len(names)
        arrays = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], line_type)]
        yield pa.RecordBatch.from_arrays(batch.columns[:3] + arrays, names=["_id", "_h", "host", *names])


def _common(values: DataFrame, max_documents: int) -> DataFrame:
    """The rows of ``values`` that occur more often than ``max_documents``, marked as ``many``."""
    counts = values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("documents"))
    return stored(
        counts.where(F.col("documents") > max_documents).select(*values.columns, F.lit(True).alias("many")), "common-values"
    )


def common_lines(profiles: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The documents with lines that are in more than ``max_documents`` documents of the host.

    Returns the row key, ``host``, the ``text_hash`` of what is outside these lines, and
    the lines as ``common``, an array of ``at, hash, words``.
    """
    lines = profiles.select(*KEY, "host", F.posexplode("lines").alias("at", "line")).select(
        *KEY, "host", "at", "line.*"
    ).where("words > 0")
    windows = _common(profiles.select("host", F.explode(F.array_distinct("lines.window")).alias("window")), max_documents)
    # Equal lines have equal windows, so only lines with a common window can be common.
    found = stored(
        lines.join(windows, ["host", "window"], "left").groupBy(*KEY, "host").agg(
            F.min(F.when(F.col("many").isNull(), F.col("window"))).alias("own"),
            F.min("window").alias("any"),
            F.collect_list(F.when(F.col("many"), F.struct("at", "hash", "words", "window"))).alias("likely"),
        ).where(F.size("likely") > 0),
        "likely-lines",
    )
    hashes = _common(found.select("host", F.explode(F.array_distinct("likely.hash")).alias("hash")), max_documents)
    marked = found.select(*KEY, "host", "own", "any", F.explode("likely").alias("line")).select(
        *KEY, "host", "own", "any", "line.*"
    ).join(hashes, ["host", "hash"], "left").groupBy(*KEY, "host", "own", "any").agg(
        F.min(F.when(F.col("many").isNull(), F.col("window"))).alias("changed"),
        F.collect_list(F.when(F.col("many"), F.struct("at", "hash", "words"))).alias("common"),
    )
    text_hash = F.when(F.col("own").isNull(), F.col("any")).otherwise(F.least("own", "changed"))
    return marked.where(F.size("common") > 0).select(*KEY, "host", text_hash.alias("text_hash"), "common")


def frequent_lines(
    common: DataFrame, hosts: DataFrame, max_documents: int = MAX_DOCUMENTS, min_text_share: float = MIN_TEXT_SHARE
) -> DataFrame:
    """``host, hash`` of the lines above the limits, from the result of ``common_lines``.

    ``hosts`` has the number of documents of each ``host`` as ``host_documents``.

    The first grouping also has the text hash in its key, so a line found
    everywhere is spread over many tasks before its documents are summed.
    """
    lines = common.select("host", "text_hash", F.explode(F.array_distinct("common.hash")).alias("hash"))
    texts = lines.groupBy("host", "hash", "text_hash").agg(F.count(F.lit(1)).alias("documents"))
    totals = texts.groupBy("host", "hash").agg(
        F.sum("documents").alias("documents"), F.count(F.lit(1)).alias("texts")
    )
    return totals.where(
        (F.col("documents") > max_documents) & (F.col("texts") >= min_text_share * F.col("documents"))
    ).join(hosts, "host").where(F.col("documents") > MAX_HOST_SHARE * F.col("host_documents")).select("host", "hash")


def line_verdicts(
    docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS, min_text_share: float = MIN_TEXT_SHARE
) -> DataFrame:
    """One row per document: word statistics, the removable ``lines`` and the verdict ``kept``."""
    source = keyed(docs, F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col("text"))
    profiles = stored(source.mapInArrow(_profile, _PROFILE), "line-profiles")
    common = stored(common_lines(profiles.dropDuplicates(KEY), max_documents), "common-lines")
    documents = profiles.select(*KEY, "host").distinct()
    hosts = stored(documents.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents")), "host-sizes")
    frequent = stored(frequent_lines(common, hosts, max_documents, min_text_share), "frequent-lines")
    removed = (
        common.select(*KEY, "host", F.explode("common").alias("line")).select(*KEY, "host", "line.*")
        .join(frequent, ["host", "hash"])
        .groupBy(*KEY)
        .agg(F.collect_list("at").alias("removable"), F.sum("words").alias("removed_words"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    lost = F.coalesce("removed_words", F.lit(0))
    return (
        profiles.drop("lines", "host")
        .join(removed, KEY, "left")
        .withColumn("base_failed", base_failed)
        .withColumn("removed_words", lost)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("n_words") - lost >= MIN_LEFT_SHARE * F.col("n_words"))
        )
        .withColumnRenamed("removable", "lines")
    )


def apply_quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, without their boilerplate lines; same columns as ``docs``."""
    verdicts = stored(line_verdicts(docs, host).select(*KEY, "kept", "lines").dropDuplicates(KEY), "line-verdicts")
    passed = verdicts.where("kept").select(*KEY, F.coalesce("lines", F.array().cast("array<int>")).alias("lines"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    good = keyed(docs, row).join(passed.select(*KEY), KEY, "left_semi").select("row.*")
    return remove_lines(good, passed.where(F.size("lines") > 0)).select("row.*")


def quality_report(docs: DataFrame) -> DataFrame:
    """The verdict of each document with the figures behind it."""
    return line_verdicts(docs).select(
        key_id().alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "removed_words",
    )
