"""Writing result tables.

Each run writes its tables into a fresh folder named by a run id, so a failed
or concurrent run never touches the output of another one, and nothing that
already exists is removed. Callers return the written copy, so consumers read
the stored table instead of recomputing the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from arborist.session import checkpoint_path, small_tasks


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with small_tasks(df.sparkSession):
        writer.parquet(path)
    return path


def read_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`.

    Passing the schema keeps column types and order exact and lets an empty
    table (which may hold no data file) be read back.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def store_keys(df: DataFrame, name: str) -> DataFrame:
    """A copy of an aggregated or distinct table in the checkpoint directory, to join with.

    Adaptive execution splits a hot key only if both sides of the join come straight
    from a shuffle, which an aggregation on the join key does not.
    """
    return write_and_read(df, checkpoint_path(df.sparkSession, name))


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy with the same columns."""
    write_table(df, path, partition_by)
    stored = read_written(df.sparkSession, path, df.schema)
    return stored.select(*df.columns)
