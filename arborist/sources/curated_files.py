"""Curated terms that arrive as whole CSV files in the table ``curated_files``."""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.sources.tables import EXTENSION_COLUMNS

# Header names without which a file gives no terms.
NEEDED_COLUMNS = ("CHILDDUI", "SUPPTERM", "PARENTDUI")


def csv_terms(content: str | None) -> list[dict] | None:
    """The curated terms of one CSV text, or None if its header lacks a needed column.

    Columns are found by their exact header name. Values stay as written; empty fields become None.
    """
    csv.field_size_limit(sys.maxsize)
    lines = csv.reader(io.StringIO(content or "", newline=""))
    header = next(lines, [])
    if not set(NEEDED_COLUMNS) <= set(header):
        return None
    wanted = {name: header.index(name.upper()) for name in EXTENSION_COLUMNS if name.upper() in header}
    return [{n: line[i] or None for n, i in wanted.items() if i < len(line)} for line in lines if line]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("file_id", pa.int64()), ("is_new", pa.bool_()), ("readable", pa.bool_())]
        + [(name, pa.string()) for name in EXTENSION_COLUMNS]
    )
    for batch in batches:
        for row in batch.to_pylist():
            terms = csv_terms(row.pop("content"))
            # A file that cannot be used leaves one row without a term.
            found = [{"readable": False}] if terms is None else [term | {"readable": True} for term in terms]
            yield pa.RecordBatch.from_pylist([row | term for term in found], schema)


def read_curated_files(files: DataFrame) -> DataFrame:
    """The terms of all files, with ``file_id``, ``is_new`` and ``readable``.

    Rows with one ``file_id`` are one file. A file is new if it was dropped on the
    latest UTC day of any file. Files that lack a needed column have one row that is not ``readable``.
    """
    day = F.floor(F.unix_seconds("dropped_at") / 86_400)
    latest = files.agg(F.max(day)).first()[0]
    is_new = F.coalesce(day == F.lit(latest), F.lit(False)).alias("is_new")
    once = files.dropDuplicates(["file_id"]).select(F.col("file_id").cast("long"), is_new, "content")
    columns = ", ".join(f"{name} string" for name in EXTENSION_COLUMNS)
    return once.mapInArrow(_parse, f"file_id long, is_new boolean, readable boolean, {columns}")
