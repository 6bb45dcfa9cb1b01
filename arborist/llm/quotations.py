"""Link replies to the messages they quote and order conversations by reply.

Lines that start with ``>`` are quotes; the number of marks is the level. Lines are
normalised (lower case, single spaces) and hashed. Where first-level quotes, all of them
or those between two of the reply's own lines, are the whole text of earlier messages,
they lead to the latest of these. Each other quoted line leads to the first message of
the thread that has the line as its own. The message that explains most of a reply's
first-level quotes is its parent. Deeper levels tell what the quoted message answered
itself, which counts when that message lost its own quotes.

Only one writer of a text or line is joined, so a line that everybody writes does not
link everybody to everybody. Roots are found by doubling the distance that each
message looks up, so long chains take few rounds.

Results for unusual rows: NULL and empty texts quote nothing and begin their own
conversation if nobody answers them; rows that repeat thread, turn, role and text are
one message; messages never answer one with the same or a later turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arborist.llm.common import stored
from arborist.operators.numbering import number_within_groups

_QUOTED = r"^\s*>"
# A line such as "On Monday, Ann wrote:" right above a quote.
_ATTRIBUTION = r"(?m)^[^>\n]*\bwrote:[ \t]*\n(?=[ \t]*>)"


def message_lines(messages: DataFrame) -> DataFrame:
    """``node, thread, turn`` and for each line with text its place ``at``, quote ``level``, ``size`` and ``hash``."""
    lines = messages.select(
        "node", "thread", "turn", F.posexplode(F.split(F.regexp_replace("text", _ATTRIBUTION, ""), "\n")).alias("at", "line")
    )
    marks = F.regexp_extract("line", r"^((?:\s*>)*)", 1)
    plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace("line", r"^(?:\s*>)+", ""), r"\s+", " ")))
    return lines.select(
        "node", "thread", "turn", "at", F.length(F.regexp_replace(marks, r"\s", "")).alias("level"), plain.alias("plain")
    ).where("plain != ''").select("node", "thread", "turn", "at", "level", F.length("plain").alias("size"), F.xxhash64("plain").alias("hash"))


def latest_writers(texts: DataFrame) -> DataFrame:
    """The quotes among ``texts`` with the latest earlier ``writer`` of the same text in the thread.

    ``texts`` has ``node, thread, turn, hash, block, size``; ``block`` is NULL for what a message
    says itself. The texts are dealt out in order, so that a text that is written again and again
    is spread over many tasks; each task's latest writer is then handed on to the next ones.
    """
    order = ["thread", "hash", "turn", "wrote", "node"]
    dealt = stored(
        texts.withColumn("wrote", F.col("block").isNull()).repartitionByRange(*order)
        .withColumn("writer", F.when(F.col("wrote"), F.struct("turn", "node"))).withColumn("part", F.spark_partition_id()),
        "quoted-texts",
    )
    group = ["thread", "hash"]
    # At the same turn, quotes come before writers.
    within = Window.partitionBy("part", *group).orderBy("turn", "wrote", "node").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = dealt.groupBy("part", *group).agg(F.max("writer").alias("last")).select(
        "part", *group, F.max("last").over(before).alias("handed")
    )
    found = dealt.withColumn("here", F.max("writer").over(within)).where("not wrote").join(handed, ["part", *group])
    return found.select("node", "turn", "block", "size", F.coalesce("here", "handed").alias("writer")).where("writer is not null")


def whole_quotes(lines: DataFrame) -> DataFrame:
    """The first-level quotes that are the whole text of an earlier message, with their ``writer``.

    ``block`` is the number of own lines above the quote, or -1 for all quotes of the message.
    """
    above = Window.partitionBy("node").orderBy("at")
    placed = lines.where("level < 2").withColumn("block", F.sum(F.expr("int(level = 0)")).over(above))
    blocks = F.when(F.col("level") == 1, F.array(F.lit(-1).cast("long"), "block")).otherwise(F.array(F.lit(None).cast("long")))
    texts = placed.withColumn("block", F.explode(blocks)).groupBy("node", "thread", "turn", "block").agg(
        F.xxhash64(F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda line: line["hash"])).alias("hash"),
        F.sum("size").alias("size"),
    )
    return latest_writers(texts)


def reply_links(messages: DataFrame) -> DataFrame:
    """``node, parent``: the earlier message that each reply quotes most."""
    lines = stored(message_lines(messages), "message-lines")
    writers = stored(
        lines.where("level = 0").groupBy("thread", "hash").agg(F.min(F.struct("turn", "node")).alias("writer")),
        "line-writers",
    )
    quotes = stored(whole_quotes(lines), "whole-quotes")
    complete = quotes.where("block = -1")
    blocks = quotes.where("block >= 0").join(complete.select("node"), "node", "left_anti")
    above = Window.partitionBy("node").orderBy("at")
    numbered = lines.withColumn("block", F.sum(F.expr("int(level = 0)")).over(above)).where("level > 0")
    explained = quotes.select("node", F.col("block").alias("whole"), F.lit(1).alias("level"))
    single = numbered.join(
        explained, (numbered.node == explained.node) & (numbered.level == explained.level)
        & ((explained.whole == -1) | (explained.whole == numbered.block)), "left_anti",
    ).join(writers, ["thread", "hash"]).where("writer.turn < turn")
    columns = ["node", "turn", "level", "writer", "size"]
    found = (
        single.select(*columns)
        .unionByName(complete.unionByName(blocks).withColumn("level", F.lit(1)).select(*columns))
        .groupBy("node", "turn", "level", "writer").agg(F.sum("size").alias("size"))
        .groupBy("node", "turn", "level").agg(F.max(F.struct("size", "writer")).alias("best"))
    )
    levels = Window.partitionBy("node").orderBy("level")
    implied = found.select(
        F.lag("best.writer").over(levels).alias("child"), "level", F.lag("level").over(levels).alias("before"), "best"
    ).where("before = level - 1 and best.writer.turn < child.turn")
    direct = found.where("level = 1").select("node", F.lit(True).alias("direct"), "best")
    votes = direct.unionByName(implied.select(F.col("child.node").alias("node"), F.lit(False).alias("direct"), "best"))
    return votes.groupBy("node").agg(F.max(F.struct("direct", "best")).alias("vote")).select(
        "node", F.col("vote.best.writer.node").alias("parent")
    )


def reply_roots(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, root, depth``: where each chain of replies begins and how far away that is."""
    ends = stored(
        nodes.select("node").join(links, "node", "left").select(
            "node", F.coalesce("parent", "node").alias("root"), F.col("parent").isNotNull().cast("long").alias("depth")
        ),
        "reply-chains",
    )
    while True:
        above = ends.select(F.col("node").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        further = stored(
            ends.join(above, "root").select(
                "node", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
                (F.col("more") > 0).alias("moved"),
            ),
            "reply-chains",
        )
        ends = further.drop("moved")
        if further.where("moved").isEmpty():
            return ends


def reply_conversations(
    messages: DataFrame, thread: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Conversations in reply order: every message comes after the one it answers, without quotes.

    Returns ``thread, conversation, position, depth, turn, parent_turn, role, text``;
    ``conversation`` is the turn of the first message.
    """
    # The hash passes over NULLs, so it also takes in which fields are NULL.
    fields = [thread, turn, role, text]
    found = stored(
        messages.select(
            F.xxhash64(*fields, *[F.col(c).isNull() for c in fields]).alias("node"), F.col(thread).alias("thread"),
            F.coalesce(F.col(turn).cast("long"), F.lit(-1)).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"),
        ).dropDuplicates(["node"]),
        "messages",
    )
    known = found.withColumn("thread", F.coalesce(F.col("thread").cast("string"), F.lit("")))
    links = stored(reply_links(known), "reply-links")
    roots = reply_roots(found, links)
    own = F.filter(F.split(F.regexp_replace("text", _ATTRIBUTION, ""), "\n"), lambda line: ~line.rlike(_QUOTED))
    turns = found.select(F.col("node").alias("other"), F.col("turn").alias("other_turn"))
    joined = (
        found.join(roots, "node").join(links, "node", "left")
        .join(turns.withColumnsRenamed({"other": "root", "other_turn": "conversation"}), "root")
        .join(turns.withColumnsRenamed({"other": "parent", "other_turn": "parent_turn"}), "parent", "left")
        .select("thread", "root", "conversation", "depth", "turn", "parent_turn", "role",
                F.trim(F.array_join(own, "\n")).alias("text"), "node")
    )
    placed = number_within_groups(joined, ["root"], [F.col("depth"), F.col("turn"), F.col("node")], "position")
    return placed.select("thread", "conversation", "position", "depth", "turn", "parent_turn", "role", "text")
