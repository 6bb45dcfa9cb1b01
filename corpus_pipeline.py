"""Clean, deduplicate and pack a corpus: five stages over the table ``documents``.

Each stage takes (session, documents, folder) and works on what the stage before
kept. All but the last return the columns of ``documents``; ``n_chars`` follows the text.

Results for unusual rows: documents without text have too few words and go in the first
stage; rows that repeat id and text leave as one in the third; extra columns pass
through, whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm import line_frequency, line_runs, near_copies, packing, repeated_passages
from arborist.llm.common import stored
from arborist.llm.queries import tokenizer_file
from arborist.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the length of the text, where the table has that column."""
    return docs.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {})


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules and boilerplate lines from the rest."""
    return _recounted(line_frequency.apply_quality_rules(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut line runs that occurred earlier; documents without any other line go."""
    return _recounted(line_runs.remove_repeated_runs(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_copies.keep_one_of_each(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of earlier documents; documents without any other word go."""
    return _recounted(repeated_passages.remove_repeated_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the tokenised documents to training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near-copy dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored before the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
