"""Session helpers: building a session and locating shared storage.

Jobs never invent machine-local folders. Lineage cuts and resumable state go
to the checkpoint directory the cluster names in ``spark.checkpoint.dir``;
written result tables go under the output directory, which is the
``spark.arborist.output.dir`` setting when present and otherwise a folder inside
the session's warehouse directory.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.arborist.output.dir"
# Stored input and shuffled rows per task while a table is written. Shuffled rows are dealt into many
# partitions first: small ones are joined up to the advised size, but those of an aggregation are never split.
_TASK_SIZES = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def build_session(master: str | None = None, app_name: str = "arborist", **conf: str) -> SparkSession:
    """Return a session tuned for the hierarchy jobs.

    Adaptive execution re-plans joins at run time (broadcasting only sides
    whose materialised size is below the threshold) and splits skewed join
    partitions, which matters for hot concepts that own a large share of
    relation rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside get more tasks for more rows, instead of larger ones.

    By default Spark makes about one task per core until tasks are rather large, and
    a few MB of compressed ids can fill a GB as keys of an aggregation. Sizes that the
    session sets itself stay as they are, but ``spark.sql.shuffle.partitions`` has no effect
    while adaptive execution joins small partitions.
    """
    unset = [key for key in _TASK_SIZES if spark.conf.get(key, None) is None]
    for key in unset:
        spark.conf.set(key, _TASK_SIZES[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    Prefers the ``spark.checkpoint.dir`` setting: it is the same folder for
    every application, so state written there (walk levels, stream offsets)
    can be resumed by a restarted application. Otherwise uses the directory
    set on the context (which Spark makes unique per application). Raises
    when neither is set, because a local temporary folder would not survive
    executor loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a folder on shared storage"
    )


def checkpoint_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for intermediate data under the checkpoint directory."""
    return f"{checkpoint_dir(spark)}/{name}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession) -> str:
    """Root folder for written result tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/arborist"


def new_run_id() -> str:
    """A sortable id that names the folders written by one run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def input_fingerprint(*parts: object) -> str:
    """Stable short hash of the values that identify one input snapshot."""
    digest = hashlib.sha1()
    for part in parts:
        if isinstance(part, (list, tuple)):
            for item in sorted(str(p) for p in part):
                digest.update(item.encode())
                digest.update(b"\0")
        else:
            digest.update(str(part).encode())
        digest.update(b"\1")
    return digest.hexdigest()[:16]
