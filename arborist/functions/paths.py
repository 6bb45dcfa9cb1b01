"""Expressions over dotted tree paths such as ``C04.557.012``.

A path is split at every dot, and empty segments count: ``C04..012`` has the
three segments ``C04``, ``""`` and ``012``, and ``C04.`` has two. The prefix of
depth ``k`` is the first ``k`` segments joined by dots, so every proper prefix
of a path is an ancestor position. All helpers are built-in expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_count(path: ColumnOrName) -> Column:
    """Number of dot-separated segments; empty segments count, NULL stays NULL."""
    p = _col(path)
    return (F.length(p) - F.length(F.replace(p, F.lit("."), F.lit(""))) + 1).cast("int")


def path_prefix(path: ColumnOrName, depth: ColumnOrName | int) -> Column:
    """First ``depth`` segments of ``path`` joined by dots (the whole path when deeper)."""
    d = F.lit(depth) if isinstance(depth, int) else _col(depth)
    return F.call_function("substring_index", _col(path), F.lit("."), d)


def top_segment(path: ColumnOrName) -> Column:
    """The first segment, which names the top-level tree (``C04`` of ``C04.557``)."""
    return path_prefix(path, 1)


def parent_path(path: ColumnOrName) -> Column:
    """The path without its last segment; NULL for one-segment paths."""
    p = _col(path)
    n = segment_count(p)
    return F.when(n >= 2, path_prefix(p, n - 1))


def prefix_depths(path: ColumnOrName, proper: bool = False) -> Column:
    """Array of depths ``1..s`` (or ``1..s-1`` when ``proper``) for exploding a path.

    Exploding ``sequence`` and applying :func:`path_prefix` keeps the expansion
    a shuffle-free generator. ``sequence(1, 0)`` would count down, so proper
    expansion of a one-segment path yields an empty array instead.
    """
    n = segment_count(path)
    last = n - 1 if proper else n
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def starts_with_any(path: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """True when the path, as stored, starts with any prefix (character match).

    ``C`` covers ``C01`` and ``C04.557``; matching is case-sensitive and a NULL
    path never matches (the test is NULL, which a filter drops). The OR of
    ``StringStartsWith`` tests is pushed down into Parquet scans.
    """
    p = _col(path)
    tests = [p.startswith(x) for x in prefixes]
    if not tests:
        raise ValueError("at least one prefix is required")
    return reduce(or_, tests)


def ordinal_path(path: ColumnOrName, n: ColumnOrName, width: int = 0) -> Column:
    """``<path>.<n>``, with ``n`` zero-padded to at least ``width`` digits.

    Padding never truncates: with width 3, ordinal 1000 is written ``1000``.
    """
    num = _col(n)
    suffix = F.format_string(f"%0{width}d", num) if width > 0 else num.cast("string")
    return F.concat(_col(path), F.lit("."), suffix)
