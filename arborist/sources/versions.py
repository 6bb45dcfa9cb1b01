"""Stored results that follow the files of their input.

A result that is kept up to date may be continued while its input only gains
files. Once a file that it covers is replaced or removed, its old rows would stay
in the result, so the work starts over in a new place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arborist.session import checkpoint_dir, input_fingerprint, new_run_id, output_dir
from arborist.sources.tables import file_versions


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no such path. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def result_place(spark: SparkSession, name: str, source: str, table: DataFrame, *settings: object) -> str:
    """The name of the place where the result ``name`` over ``table``, stored at ``source``, is kept.

    It stays the same while files are added and changes when a file is replaced or
    removed, when ``settings`` change, or when results go to another output folder.
    The files covered so far are noted under the checkpoint directory before the
    work starts, so work that was interrupted is continued.
    """
    key = input_fingerprint(name, source, output_dir(spark), *settings)
    log = f"{checkpoint_dir(spark)}/covered-files/{name}-{key}"
    schema = "place string, noted timestamp, files array<string>"
    files = file_versions(spark, table)
    notes = read_if_present(spark, log, schema)
    last = notes.orderBy(F.desc("noted")).first() if notes else None
    if last and set(last.files) <= set(files):
        place = last.place
    else:
        place = f"{key}-{new_run_id()}"
    if not last or set(last.files) != set(files):
        note = spark.createDataFrame([(place, files)], "place string, files array<string>")
        note.select("place", F.current_timestamp().alias("noted"), "files").write.mode("append").parquet(log)
    return place
