"""Remove runs of lines that already occurred earlier in the corpus.

Every document is a sequence of line ids. A suffix array over all sequences
brings equal runs together: neighbours whose longest common prefix reaches
``min_lines`` form an interval, that is, one run found at several places. The
place in the smallest (document id, line number) stays and the others go. A
longer repeated run is covered by its overlapping windows of ``min_lines``
lines, so suffixes are only ordered to that depth; sorting deeper would not
change what is removed.

The array is built by prefix doubling: the rank of the first 2h lines follows
from the ranks of the h lines at a place and of the h lines after it. Prefixes
found only once cannot begin a repeated run and leave after each round. Ranks
are given to distinct prefixes, not to places, so a line that is everywhere is
one row when sorted, and it meets its places in a join that can be split.

Results for unusual rows: NULL and empty texts and texts with fewer lines than
``min_lines`` stay as they are; rows that repeat id and text count as one
document, so neither copy removes the other; in a run that overlaps itself (one
line many times) only the lines before the overlap stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arborist.llm.common import KEY, keyed, remove_lines, stored
from arborist.operators.numbering import number_within_groups

MIN_LINES = 3


def _ranked(places: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` by the rank of their values; places with a unique value leave.

    ``first`` is the smallest place with the same value.
    """
    repeated = (
        places.groupBy(*keys)
        .agg(F.min(F.struct(*KEY, "at")).alias("first"), F.count(F.lit(1)).alias("places"))
        .where("places > 1")
        .drop("places")
    )
    ranks = stored(
        number_within_groups(repeated, [], [F.col(k).asc() for k in keys], "_rank"), "prefix-ranks"
    )
    return places.drop("first").join(ranks, keys).drop(*keys).withColumnRenamed("_rank", "rank")


def repeated_places(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Places (row key and ``at``) where a run of ``min_lines`` lines begins that occurred before."""
    places = keyed(docs.where("text is not null"), F.posexplode(F.split("text", "\n")).alias("at", "line")).select(
        *KEY, "at", F.xxhash64("line").alias("line")
    )
    places = stored(_ranked(places, ["line"]), "line-suffixes")
    depth = 1
    while depth < min_lines:
        step = min(depth, min_lines - depth)
        after = Window.partitionBy(*KEY).orderBy("at").rangeBetween(step, step)
        pairs = places.withColumn("after", F.max("rank").over(after)).where("after is not null")
        places = stored(_ranked(pairs, ["rank", "after"]), "line-suffixes")
        depth += step
    return places.where(F.struct(*KEY, "at") != F.col("first")).select(*KEY, "at")


def removable_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """The row key and ``lines``: numbers of the lines inside later copies of a run."""
    covered = F.explode(F.sequence("at", F.col("at") + min_lines - 1))
    return repeated_places(docs, min_lines).select(*KEY, covered.alias("at")).groupBy(*KEY).agg(
        F.collect_set("at").alias("lines")
    )


def remove_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` without later copies of line runs; documents left without a line go."""
    cleaned = remove_lines(docs, removable_lines(docs, min_lines))
    return cleaned.where("lines_left is null or lines_left > 0").select("row.*")


def line_run_report(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Each document with its remaining ``text`` and the number of lines before and after."""
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines")
    source = docs.select("doc_id", "text", lines)
    return remove_lines(source, removable_lines(source, min_lines)).select(
        "row.doc_id", "row.n_lines", F.coalesce("lines_left", "row.n_lines").alias("n_lines_left"), "row.text"
    )
