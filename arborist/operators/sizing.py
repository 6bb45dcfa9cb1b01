"""Broadcasting a join side only when its measured size is within a bound.

Label tables (headings per path, the concept lookup) grow with the thesaurus,
not with the rows being labelled, so they are normally small enough to ship to
every task; the large side then needs no shuffle at all, and a hot key on it
(a top-level path every node passes through) cannot overload one task. The size
is taken in bytes before choosing, since a name can be several KB long. A table
beyond the bound is joined by shuffling, where adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Largest table, in bytes as measured here, that is broadcast.
BROADCAST_BYTES = 128 << 20
# Rows, in bytes as measured here, that one task sorts.
SORT_BYTES = 128 << 20
# What a row and a field take in memory besides their text.
_ROW_BYTES, _FIELD_BYTES = 32, 12


def total_bytes(df: DataFrame) -> Column:
    """The size of the rows of ``df`` in memory, as an aggregate; NULL without rows."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    return F.sum(reduce(add, texts, F.lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows take at most ``max_bytes``, else ``df``.

    Measures ``df``, so pass a stored table or one that is cheap to compute.
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def in_order(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` sorted by ``columns``, in more tasks for more rows. Measures ``df``."""
    tasks = (df.agg(total_bytes(df)).first()[0] or 0) // SORT_BYTES + 1
    return df.repartitionByRange(tasks, *columns).orderBy(*columns)


def is_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the rows of ``df`` take at most ``max_bytes``. Measures ``df``."""
    return (df.agg(total_bytes(df)).first()[0] or 0) <= max_bytes
