"""Reading large CSV files in parallel, also when quoted fields hold line breaks.

A line break ends a record only outside quotes, and whether a line starts inside quotes
depends on all quotes before it. Each part of a file is therefore read for both cases:
how many quotes it holds and how many records start in it if it starts outside quotes,
or inside. One small row per part is enough to tell which case holds everywhere, and to
number the records. Lines with the same number then form a record, whichever parts they are in.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborist.session import checkpoint_path
from arborist.sources.sinks import write_and_read


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        records = batch.column(2).to_pylist()
        fields = [next(csv.reader(io.StringIO(record, newline="")), []) for record in records]
        columns = [batch.column(0), batch.column(1), pa.array(fields, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, names=["file", "record", "fields"])


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files at ``path``: ``file``, ``record`` (from 1 in each file) and ``fields``.

    Lines end in LF or CRLF; line breaks inside quotes stay as they are. A quote inside a quoted field is
    doubled. Empty lines outside quotes are no records.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part")]
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes")
    lines = text.select(*place, F.monotonically_increasing_id().alias("line"), "value", quotes)
    lines = write_and_read(lines, checkpoint_path(spark, "csv-lines"))

    in_part = Window.partitionBy("file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    odd = F.coalesce(F.sum("quotes").over(in_part), F.lit(0)) % 2
    lines = lines.withColumn("odd", odd)
    per_part = lines.groupBy("file", "part").agg(
        F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("outside"), F.count_if(F.col("odd") == 1).alias("inside")
    )
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts_odd = per_part.withColumn("starts_odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    begun = F.sum(F.when(F.col("starts_odd") == 0, F.col("outside")).otherwise(F.col("inside"))).over(before)
    parts = starts_odd.select("file", "part", "starts_odd", F.coalesce(begun, F.lit(0)).alias("begun"))

    up_to_here = Window.partitionBy("file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    starts = (F.col("odd") == F.col("starts_odd")).cast("long")
    numbered = lines.join(F.broadcast(parts), ["file", "part"]).withColumn(
        "record", F.col("begun") + F.sum(starts).over(up_to_here)
    )
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", "value")))
    records = numbered.groupBy("file", "record").agg(F.array_join(F.transform(pieces, lambda x: x["value"]), "\n").alias("text"))
    filled = records.where(~F.col("text").isin("", "\r"))
    return filled.mapInArrow(_fields, "file string, record long, fields array<string>")


def read_csv_columns(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """The named ``columns`` of the CSV files at ``path`` as strings, found by each file's header in any letter case.

    Empty fields and columns that a file lacks are NULL.
    """
    records = write_and_read(read_csv_records(spark, path), checkpoint_path(spark, "csv-records"))
    first = records.groupBy("file").agg(F.min("record").alias("first"))
    headers = records.join(F.broadcast(first), "file").where("record = first")
    names = F.transform("fields", lambda name: F.lower(F.trim(name)))
    headers = headers.select("file", F.col("record").alias("first"), names.alias("names"))
    rows = records.join(F.broadcast(headers), "file").where("record > first")
    at = lambda name: F.array_position("names", name).cast("int")
    value = lambda name: F.when(at(name) > 0, F.get("fields", at(name) - 1))
    return rows.select(*[F.nullif(value(name), F.lit("")).alias(name) for name in columns])
