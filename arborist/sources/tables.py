"""Schemas and readers for the vocabulary tables.

The thesaurus arrives as four tables:

* ``atoms``: one name of a concept in one source vocabulary,
* ``positions``: one dotted tree path of a concept's name,
* ``relations``: one directed edge between two concepts (for ``PAR`` edges
  ``cui1`` is the child and ``cui2`` the parent),
* ``extensions``: hand-curated terms placed under a declared parent code.

Operators only name the columns they use, so Parquet scans read just those
columns and push the vocabulary and prefix filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from arborist.sources.csv_records import read_csv_columns


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


ATOMS_SCHEMA = StructType(
    [StructField("atom_id", LongType(), True)]
    + _strings("cui", "sab", "tty", "code", "str", "lat", "suppress")
)
POSITIONS_SCHEMA = StructType(
    [StructField("position_id", LongType(), True), StructField("atom_id", LongType(), True)]
    + _strings("cui", "sab", "hcd")
)
RELATIONS_SCHEMA = StructType(
    [StructField("rel_id", LongType(), True)] + _strings("cui1", "cui2", "sab", "rel", "rela")
)
EXTENSIONS_SCHEMA = StructType(
    _strings("childdui", "suppterm", "parentdui", "parentterm", "rationale")
    + [StructField("submitted_at", TimestampType(), True)]
)

# Columns of the curated term file, in the order curators write them.
EXTENSION_COLUMNS = ("childdui", "suppterm", "parentdui", "parentterm", "rationale")

TABLE_NAMES = ("atoms", "positions", "relations", "extensions")


def table_path(folder: str, name: str) -> str:
    """Location of one stored table: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def file_versions(spark: SparkSession, df: DataFrame) -> list[str]:
    """``path|modified|size`` of every file behind ``df``.

    Identifies the exact data read, so state kept for one version of a table
    is not reused after the table is rewritten at the same path. The listing
    uses the ``binaryFile`` source without its ``content`` column, so no file
    is read; one small row per file reaches the driver.
    """
    files = df.inputFiles()
    if not files:
        return []
    listing = (
        spark.read.format("binaryFile")
        .load(files)
        .select("path", "modificationTime", "length")
        .collect()
    )
    return sorted(f"{r.path}|{r.modificationTime.isoformat()}|{r.length}" for r in listing)


@dataclass(frozen=True)
class VocabularyTables:
    """The four inputs of the hierarchy jobs, read from one snapshot."""

    atoms: DataFrame
    positions: DataFrame
    relations: DataFrame
    extensions: DataFrame


def load_vocabulary(spark: SparkSession, folder: str, curated_csv: str | None = None) -> VocabularyTables:
    """Read ``atoms``, ``positions``, ``relations`` and ``extensions`` from ``folder``.

    With ``curated_csv``, the curated terms come from that file instead of ``extensions``.
    """
    atoms, positions, relations = (read_table(spark, folder, n) for n in ("atoms", "positions", "relations"))
    curated = read_extensions_csv(spark, curated_csv) if curated_csv else read_table(spark, folder, "extensions")
    return VocabularyTables(atoms, positions, relations, curated)


# The column that each table is clustered by; all joins between them use concept ids.
CLUSTER_COLUMNS = {"atoms": "cui", "positions": "cui", "relations": "cui1"}


def cluster_vocabulary(tables: VocabularyTables, database: str, buckets: int) -> VocabularyTables:
    """Store a snapshot as tables of ``database`` that are clustered by concept, and return these.

    Names, positions and edges of a concept lie in buckets of the same number, so joins on
    the concept need no shuffle. Worth its cost when several jobs read one snapshot. Use as many
    ``buckets`` as make each a few hundred MB, the same for all snapshots. Fails if the tables exist.
    """
    spark = tables.atoms.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, column in CLUSTER_COLUMNS.items():
        # Rows come to the writing task of their bucket, so a bucket is one file.
        rows = getattr(tables, name).repartition(buckets, column)
        rows.write.bucketBy(buckets, column).sortBy(column).saveAsTable(f"`{database}`.{name}")
    return load_clustered_vocabulary(spark, database, tables.extensions)


def load_clustered_vocabulary(spark: SparkSession, database: str, extensions: DataFrame) -> VocabularyTables:
    """A snapshot stored by :func:`cluster_vocabulary`, with curated terms from elsewhere."""
    return VocabularyTables(*[spark.table(f"`{database}`.{name}") for name in CLUSTER_COLUMNS], extensions)


def read_extensions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read curated term files written as CSV, each in as many tasks as its size allows.

    A file has a header row (any letter case), may use CRLF line endings,
    quoted fields with commas, doubled quotes and line breaks. Every column is
    read as a string and kept as written, only empty fields become NULL, and columns
    are picked by name so their order in the file does not matter. Missing columns become NULL.
    """
    return read_csv_columns(spark, path, (*EXTENSION_COLUMNS, "submitted_at"))
