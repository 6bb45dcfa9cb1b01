"""The corpus operators applied to stored tables, as functions of (session, folder).

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names, on the
driver and on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm import bpe, centroids, context_tree, line_frequency, line_runs, main_text, near_copies, neighbours
from arborist.llm import packing, phrase_index, repeated_passages
from arborist.llm.common import stored
from arborist.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies.near_copy_classes(read_table(spark, folder, "documents"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and the quality verdict of each document."""
    return line_frequency.quality_report(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages of earlier documents are cut out."""
    return repeated_passages.passage_digests(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the bytes decoded from them."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and the place there of each piece of each document."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the line runs that occurred earlier."""
    return line_runs.line_run_report(read_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; one in seven, chosen by a checksum of the id, is held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return context_tree.score_documents(read_table(spark, folder, "documents"), F.coalesce(fold != 2, F.lit(True)))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which items."""
    index = stored(phrase_index.index_documents(read_table(spark, folder, "documents")), "phrase-index")
    found = phrase_index.find_passages(index, read_table(spark, folder, "benchmark"), F.col("item_id"))
    hit = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda n, x: n + x)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("starts") > 0).alias("contaminated"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding and how tight the clusters are."""
    return centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
