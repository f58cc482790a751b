"""Conversations rebuilt from the quotations in their messages.

Replies quote earlier messages behind ``>`` marks, nested once for each reply in
between.  A quoted line leads to the latest earlier message that says it itself; the
message that most of the shallowest known quotes lead to is the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiolens.session import materialize

MARKS = r"^(?:\s*>)+ ?"


def quoted_lines(text: Column) -> Column:
    """Array of ``depth, line``: how many quote marks a line stands behind, and the line without them."""
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.regexp_count(F.regexp_extract(line, MARKS, 0), F.lit(">")).alias("depth"),
        F.regexp_replace(line, MARKS, "").alias("line"),
    ))


def own_text(lines: Column) -> Column:
    """The lines that are not quoted, without blank lines at either end."""
    own = F.transform(F.filter(lines, lambda x: x["depth"] == 0), lambda x: x["line"])
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def find_parents(lines: DataFrame) -> DataFrame:
    """``id, parent`` of every message that quotes an earlier one.

    ``lines`` has ``id, sent`` and ``lines`` of each message.  Lines are compared by a hash of
    their lower-case text with single spaces; blank lines lead nowhere.
    """
    plain = F.trim(F.regexp_replace(F.lower("line"), r"\s+", " "))
    passages = (
        lines.select("id", "sent", F.inline("lines")).withColumn("plain", plain).filter("plain <> ''")
        .select("id", "depth", F.xxhash64("plain").alias("passage"), F.struct("sent", "id").alias("at")).distinct()
    )
    # All uses of a passage in order of time, in partitions that split a frequent one.
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(
        passages.repartitionByRange(partitions, "passage", "at").withColumn("part", F.spark_partition_id()), "passages"
    )
    said = F.when(F.col("depth") == 0, F.col("at"))
    earlier = Window.partitionBy("passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("passage", "part").agg(F.max(said).alias("said")).select(
        "passage", "part", F.max("said").over(earlier).alias("before")
    ).filter("before IS NOT NULL")
    # A message's quotes come before its own lines, so it never leads to itself.
    within = Window.partitionBy("passage", "part").orderBy("at", F.desc("depth")).rowsBetween(Window.unboundedPreceding, -1)
    latest = (
        dealt.withColumn("same", F.max(F.when(F.col("depth") == 0, F.col("at"))).over(within))
        .filter("depth > 0").join(before, ["passage", "part"], "left")
        .select("id", "depth", F.coalesce("same", "before")["id"].alias("parent"))
        .filter("parent IS NOT NULL")
    )
    votes = latest.groupBy("id", "depth", "parent").count()
    best = F.min_by("parent", F.struct("depth", -F.col("count"), -F.col("parent")))
    return votes.groupBy("id").agg(best.alias("parent"))


def follow_parents(parents: DataFrame) -> DataFrame:
    """``id, root, turn``: the first message that each one goes back to, and the number of steps to it.

    Every round doubles the steps taken, and only messages that have not arrived take part.
    """
    step = F.lit(1).cast("bigint").alias("turn")
    moving = parents.select("id", F.col("parent").alias("root"), step, F.lit(False).alias("arrived"))
    arrived = moving.limit(0)
    while True:
        ahead = arrived.unionByName(moving).toDF("root", "next", "more", "last")
        moved = moving.join(ahead, "root", "left").select(
            "id",
            F.coalesce("next", "root").alias("root"),
            (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"),
            F.coalesce("last", F.lit(True)).alias("arrived"),
        )
        moved = materialize(moved, "turns")
        arrived, moving = arrived.unionByName(moved.filter("arrived")), moved.filter("NOT arrived")
        if moving.isEmpty():
            return arrived.select("id", "root", "turn")


def link_conversations(
    messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Conversations in order of reply, without the quotations.

    Returns one row per input row: ``conversation_id`` (id of its first message), ``turn`` (0 for
    that one, one more for each reply), ``id_col``, ``parent_id`` (null for a first message),
    ``role_col`` and ``text_col`` (own lines only).  Ids are bigints; of equally recent
    messages the one with the larger id counts as later.  A message with a null text, or one that quotes
    nothing known, starts a conversation of its own.
    """
    lines = messages.select(
        F.col(id_col).alias("id"), F.col(sent_col).alias("sent"), F.col(role_col).alias("role"),
        quoted_lines(F.col(text_col)).alias("lines"),
    )
    parents = materialize(find_parents(lines), "parents")
    places = follow_parents(parents).join(parents, "id")
    return lines.join(places, "id", "left").select(
        F.coalesce("root", "id").alias("conversation_id"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.col("id").alias(id_col), F.col("parent").alias("parent_id"), F.col("role").alias(role_col),
        own_text(F.col("lines")).alias(text_col),
    )
