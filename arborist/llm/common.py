"""Helpers shared by the corpus operators: row keys, stored copies and line removal.

Operators name the columns they read and keep the caller's other columns inside
one ``row`` struct, so extra columns may have any name. A row is known by two
columns: its integer id (NULL ids share one value) and a hash of its content.
Rows that repeat both are one document and always get the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from arborist.session import checkpoint_path

KEY = ["_id", "_h"]
# The key value of rows whose id is NULL; it sorts before every real id.
NULL_ID = -(2**63)


def keyed(docs: DataFrame, *columns: Column, content: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The row key of each document, followed by ``columns``."""
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID)).alias("_id"),
        F.xxhash64(F.col(content)).alias("_h"),
        *columns,
    )


def key_id() -> Column:
    """The caller's id of a keyed row: NULL where it was NULL."""
    return F.when(F.col("_id") != NULL_ID, F.col("_id"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint directory and read it back.

    This cuts the lineage with files that outlive any executor, and lets
    adaptive execution split hot keys in later joins, which it cannot do on the
    output of an aggregation over the same key.
    """
    path = checkpoint_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task works on few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def binary_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def remove_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``removed`` lists; lines are split at ``\\n``.

    ``removed`` has the row key and ``lines``, an array of line numbers from 0.
    Returns the columns of ``docs`` inside ``row``, whatever their names, and
    ``lines_left`` (NULL when the document is not listed). Documents that lose
    nothing keep their text byte for byte.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, left = [], []
            for text, lines in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if lines:
                    drop = set(lines)
                    kept = [line for i, line in enumerate((text or "").split("\n")) if i not in drop]
                    text = "\n".join(kept)
                    left.append(len(kept))
                else:
                    left.append(None)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, batch.schema.field(1).type), pa.array(left, pa.int32())],
                names=["row", "text", "left"],
            )

    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    joined = keyed(docs, F.struct(*rest).alias("row"), F.col("text")).join(removed, KEY, "left")
    schema = StructType([joined.schema["row"], joined.schema["text"], StructField("left", IntegerType())])
    cleaned = joined.select("row", "text", "lines").mapInArrow(cut, schema)
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return cleaned.select(F.struct(*columns).alias("row"), F.col("left").alias("lines_left"))
