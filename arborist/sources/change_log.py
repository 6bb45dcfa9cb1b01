"""Stored tables that are kept current by appending what changed.

Each version of a set of tables holds the rows that came (``copies`` is positive) or
went (negative) since the version before. Nothing is rewritten, so rows that didn't
change stay in the files they were first written to. A version counts once its note
is written, after all its tables, so readers see the tables of one version together.
One job at a time may add versions to a log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arborist.operators.sizing import broadcast_if_small
from arborist.session import new_run_id
from arborist.sources.sinks import store_keys
from arborist.sources.versions import read_if_present

_NOTES = "number int, state string, folder string, tables array<string>"


def net_changes(rows: DataFrame) -> DataFrame:
    """One row per distinct row whose ``copies`` don't add up to 0; NULLs are equal."""
    columns = [c for c in rows.columns if c != "copies"]
    return rows.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies != 0")


class ChangeLog:
    """Versions of the tables in ``schemas`` (name to columns, without ``copies``) below ``root``."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def versions(self) -> list[Row]:
        """The notes of all versions, oldest first."""
        notes = read_if_present(self.spark, f"{self.root}/versions", _NOTES)
        return sorted(notes.collect()) if notes else []

    def states(self) -> list[str]:
        """The name that each version was given, oldest first."""
        return [note.state for note in self.versions()]

    def _read(self, table: str, folder: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schemas[table]}, copies long").parquet(f"{folder}/{table}")

    def changes(self, table: str) -> DataFrame:
        """What the latest version changed in ``table``."""
        return self._read(table, self.versions()[-1].folder)

    def current(self, table: str) -> DataFrame:
        """All rows of ``table``, each as often as it occurs now.

        Only rows that later versions changed are grouped; the others are read as they are.
        """
        first, *later = [self._read(table, note.folder) for note in self.versions() if table in note.tables]
        if later:
            net = store_keys(net_changes(reduce(DataFrame.unionByName, later)), "changed-rows")
            columns = [c for c in net.columns if c != "copies"]
            changed = broadcast_if_small(net.select([F.col(c).alias(f"changed_{c}") for c in columns]))
            same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"changed_{c}")) for c in columns])
            touched = net_changes(first.join(changed, same, "left_semi").unionByName(net))
            first = first.join(changed, same, "left_anti").unionByName(touched)
        copies = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
        return first.withColumn("copy", copies).drop("copy", "copies")

    def commit(self, state: str, **changes: DataFrame) -> None:
        """Add a version named ``state``; tables without changes may be left out."""
        folder = f"{self.root}/changes/{new_run_id()}"
        for table, rows in changes.items():
            names = self._schema_names(table)
            rows.select(*names, F.col("copies").cast("long")).write.parquet(f"{folder}/{table}")
        note = [(len(self.versions()) + 1, state, folder, list(changes))]
        self.spark.createDataFrame(note, _NOTES).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def _schema_names(self, table: str) -> list[str]:
        return self.spark.createDataFrame([], self.schemas[table]).columns
