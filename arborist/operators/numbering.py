"""Numbering rows inside groups without putting a whole group in one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to
one task. When one parent heading owns a third of all grafted terms, that task
holds a third of the data. :func:`number_within_groups` gives the same numbers
while spreading large groups over many tasks:

1. range-partition and sort by ``(g, o)``; a large group then spans several
   consecutive partitions,
2. tag each row with ``monotonically_increasing_id()``, whose upper bits are the
   partition index and lower 33 bits the row's place in the partition, and with the
   place of its group's first row there,
3. write that tagged copy to the checkpoint directory so the positions are
   fixed even if executors are lost and stages re-run,
4. only the first group of a partition can have rows in earlier ones: those are the last
   groups of their partitions, so one small row per partition tells how many there are,
5. number = rows of the group in earlier partitions + place inside this
   partition - place of the group's first row here + 1.

The numbered rows are shuffled once, in step 1. Neighbouring groups are told apart by 64-bit hashes.

Rows that tie on every ordering key get consecutive numbers in some order;
such rows are interchangeable wherever the library numbers them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.session import checkpoint_dir, small_tasks

_POS_BITS = 33


def _first_places() -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    """For each row of a partition, the place of the first row of its run of equal groups.

    An inner function, so that Spark sends its code along and executors need no copy of this library.
    """

    def first_places(groups: Iterator[pd.Series]) -> Iterator[pd.Series]:
        place, first, last = 0, 0, 0
        for group in groups:
            if len(group):
                before = np.concatenate(([last], group.to_numpy()[:-1]))
                places = np.arange(place, place + len(group))
                firsts = np.maximum.accumulate(np.where(group.to_numpy() != before, places, first))
                place, first, last = place + len(group), firsts[-1], group.iloc[-1]
                yield pd.Series(firsts)
            else:
                yield group

    return first_places


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    out_col: str = "n",
) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each group of ``group_cols``, by ``order_cols``.

    ``order_cols`` are sort expressions (for example ``F.col("x").asc_nulls_last()``).
    NULL group values form their own group; without ``group_cols`` all rows are
    one group. Returns the input columns plus ``out_col`` (a long).
    """
    columns = df.columns
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order_cols)
    # JSON tells a missing field from an empty one, which a hash of the columns does not.
    group = F.xxhash64(F.to_json(F.struct(*group_cols))) if group_cols else F.lit(0).cast("long")
    first_place = F.pandas_udf(_first_places(), "long")("_group") if group_cols else F.lit(0).cast("long")
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn("_group", group)
        .withColumn("_first", first_place)
    )
    stored = (
        _store(tagged, "numbering")
        .withColumn("_part", F.shiftrightunsigned("_row_tag", _POS_BITS))
        .withColumn("_pos", F.col("_row_tag").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
    )
    ends = stored.groupBy("_part").agg(
        F.min_by("_group", "_pos").alias("_group"),
        F.max_by("_group", "_pos").alias("_last_group"),
        (F.max("_pos") - F.max("_first") + 1).alias("_last_rows"),
    )
    ends = _store(ends, "numbering-ends")
    earlier = ends.select(F.col("_part").alias("_earlier"), F.col("_last_group").alias("_group"), "_last_rows")
    continued = (
        ends.select("_part", "_group")
        .join(F.broadcast(earlier), "_group")
        .where("_earlier < _part")
        .groupBy("_part", "_group")
        .agg(F.sum("_last_rows").alias("_before"))
    )
    number = F.coalesce("_before", F.lit(0)) + F.col("_pos") - F.col("_first") + 1
    return stored.join(F.broadcast(continued), ["_part", "_group"], "left").select(*columns, number.alias(out_col))


def _store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` under the checkpoint directory and return the stored copy."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{folder}/{uuid.uuid4().hex}"
    with small_tasks(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
