"""Curated terms as a stream.

Curated rows arrive as Parquet files in a folder. Two Structured Streaming
jobs read them:

* :func:`run_curated_intake_stream` validates each row against the headings
  (a stream-static join) and appends accepted rows to one file sink and
  quarantined rows, with their problem, to another;
* :func:`run_daily_intake_stream` lands each row with its UTC day in a file
  sink partitioned by day.

File sinks commit each micro-batch through their metadata log and the source
offsets live in the checkpoint folder, so a stopped and restarted query
neither loses nor repeats a batch. Results are read back from the sinks:
duplicates are removed and daily counts computed over everything landed, so a
row filed late by ``submitted_at`` counts in its own day like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from arborist.operators.curation import CURATED_COLUMNS, heading_codes, with_parent_problem
from arborist.session import checkpoint_dir, output_dir
from arborist.sources.sinks import store_keys
from arborist.sources.tables import EXTENSIONS_SCHEMA, file_versions, read_table, table_path
from arborist.sources.versions import result_place


# Size of the files that one batch reads.
BATCH_BYTES = 512 << 20

CHECKED_SCHEMA = StructType(list(EXTENSIONS_SCHEMA.fields) + [StructField("problem", StringType(), True)])
LANDED_SCHEMA = StructType(list(EXTENSIONS_SCHEMA.fields) + [StructField("day", DateType(), True)])


def read_curated_stream(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES, file_glob: str | None = None
) -> DataFrame:
    """A streaming DataFrame over the curated Parquet files in the folder ``path``.

    A batch takes as many files as fit ``batch_bytes``, at least one, so many small
    files do not each cost the fixed time of a batch.

    ``file_glob`` restricts the files picked up (for example to one file name
    when several tables share a folder).
    """
    reader = spark.readStream.schema(EXTENSIONS_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def stream_source(spark: SparkSession, folder: str, table: str = "extensions") -> tuple[str, str | None]:
    """The folder to stream and the file filter for one stored table.

    A table stored as a folder of files is streamed as it is; a table stored
    as a single file is streamed from the enclosing folder, filtered to that
    file's name.
    """
    path = table_path(folder, table)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1]):
        return folder.rstrip("/"), path.rstrip("/").split("/")[-1]
    return path, None


def run_curated_intake_stream(
    spark: SparkSession,
    source: str,
    atoms: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Start the two validation queries; return them (finished when ``available_now``).

    The heading codes are taken from ``atoms`` once and stored, so no batch reads all names.
    """
    codes = store_keys(heading_codes(atoms), "heading-codes")
    checked = with_parent_problem(read_curated_stream(spark, source, file_glob=file_glob), codes)
    started = []
    for name, cond, path in (
        ("accepted", F.col("problem").isNull(), accepted_path),
        ("quarantine", F.col("problem").isNotNull(), quarantine_path),
    ):
        writer = (
            checked.where(cond)
            .writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        started.append(writer.start())
    if available_now:
        for query in started:
            query.awaitTermination()
    return started


def read_intake_result(spark: SparkSession, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Distinct accepted and quarantined rows with their problem."""
    schema = CHECKED_SCHEMA
    accepted = spark.read.schema(schema).parquet(accepted_path)
    quarantined = spark.read.schema(schema).parquet(quarantine_path)
    return accepted.unionByName(quarantined).distinct()


def utc_day(ts_col: str = "submitted_at"):
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(86400)).cast("int"))


def run_daily_intake_stream(
    spark: SparkSession,
    source: str,
    landing_path: str,
    checkpoint: str,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Land every curated row with its UTC day in a day-partitioned file sink."""
    landed = read_curated_stream(spark, source, file_glob=file_glob).withColumn("day", utc_day())
    writer = (
        landed.writeStream.format("parquet")
        .option("path", landing_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("day")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def daily_counts(landed: DataFrame) -> DataFrame:
    """Per UTC day: distinct rows, distinct codes and distinct parent codes."""
    row = F.struct(*[F.col(c) for c in CURATED_COLUMNS])
    return landed.groupBy("day").agg(
        F.countDistinct(row).alias("row_count"),
        F.countDistinct("childdui").alias("codes"),
        F.countDistinct("parentdui").alias("parents"),
    )


def _stream_folders(spark: SparkSession, name: str, folder: str, extensions: DataFrame, *settings) -> tuple[str, str]:
    """Checkpoint and sink folders of one stream over the curated rows in ``folder``.

    Both stay the same while files are added, so only new files are processed.
    A stream does not notice that a file it has read was replaced; it then starts
    over with new folders.
    """
    place = result_place(spark, name, table_path(folder, "extensions"), extensions, *settings)
    return f"{checkpoint_dir(spark)}/streams/{name}/{place}", f"{output_dir(spark)}/{name}/{place}"


def curated_terms_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the snapshot's curated rows as a stream; return accepted and quarantined rows.

    Rows are validated against the names as they are, so new names start the stream over.
    """
    atoms, extensions = read_table(spark, folder, "atoms"), read_table(spark, folder, "extensions")
    source, glob = stream_source(spark, folder)
    checkpoint, sinks = _stream_folders(
        spark, "curated_terms_stream", folder, extensions, file_versions(spark, atoms)
    )
    run_curated_intake_stream(
        spark, source, atoms, f"{sinks}/accepted", f"{sinks}/quarantine", checkpoint, file_glob=glob
    )
    return read_intake_result(spark, f"{sinks}/accepted", f"{sinks}/quarantine")


def curated_daily_intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the snapshot's curated submissions per UTC day through the landing stream."""
    source, glob = stream_source(spark, folder)
    checkpoint, sinks = _stream_folders(
        spark, "curated_daily_intake", folder, read_table(spark, folder, "extensions")
    )
    run_daily_intake_stream(spark, source, f"{sinks}/landed", checkpoint, file_glob=glob)
    return daily_counts(spark.read.schema(LANDED_SCHEMA).parquet(f"{sinks}/landed"))


__all__ = [
    "curated_daily_intake_job",
    "curated_terms_stream_job",
    "daily_counts",
    "read_curated_stream",
    "read_intake_result",
    "run_curated_intake_stream",
    "run_daily_intake_stream",
    "stream_source",
    "utc_day",
]
