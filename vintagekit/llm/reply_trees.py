"""Training conversations from reply trees.

Each path from a root to a leaf is a conversation. Paths are found by self-joins that double their
reach each time, ranked by the scores of their messages, and the chosen ones are written in a chat
template with a mask for what a model shall learn to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.storage import materialized

BEGIN, END = "<s>", "</s>"
#: What chat tokenizers read as control strings, after its first character.
_REST = r"(/?s>|/?INST\]|/?SYS>>)"


def escape_text(text: Column) -> Column:
    """Put one more backslash after the first character of each control string, so none is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def reply_paths(messages: DataFrame) -> DataFrame:
    """For each leaf the messages on the way from its root: ``tree``, ``leaf``, ``id`` and ``up`` (0 for the leaf).

    ``messages`` has ``tree``, ``id`` and ``parent``; a parent that doesn't exist makes a root. After k
    joins all ancestors up to 2^k steps away are known. A message whose ancestors form a circle is left
    out, as it has no root.
    """
    links = materialized(messages.select("tree", "id", "parent").distinct())
    known = links.select("tree", F.col("id").alias("parent")).distinct()
    jump = materialized(links.join(known, ["tree", "parent"], "left_semi").where("id <> parent").select("tree", "id", F.col("parent").alias("above")))
    leaves = links.join(jump.select("tree", F.col("above").alias("id")), ["tree", "id"], "left_anti")
    paths, reach = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("up")).distinct(), 1
    size = links.count()
    while reach <= size and jump.limit(1).count():
        higher = paths.join(jump, ["tree", "id"]).select("tree", "leaf", F.col("above").alias("id"), (F.col("up") + reach).alias("up"))
        paths = materialized(paths.union(higher))
        jump = materialized(jump.join(jump.select("tree", F.col("id").alias("above"), F.col("above").alias("next")), ["tree", "above"]).select("tree", "id", F.col("next").alias("above")))
        reach *= 2
    return paths


def format_reply_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` highest-scored paths of each tree as formatted conversations.

    ``messages`` has ``tree``, ``id``, ``parent``, ``role``, ``text`` and ``score``. Returns ``tree``, ``rank``
    (1 is best), ``n_turns``, ``formatted`` and ``loss_mask``, the character ranges (end exclusive) of
    what assistants say. A path's score is the mean of its messages' scores; ties go to the longer
    path, then the smaller leaf. Null roles and texts count as empty and null scores as 0. Rows without
    tree or id are passed over; if an id occurs twice in a tree, the first by role and text counts.
    Other columns are not read.
    """
    given = messages.where(F.col("tree").isNotNull() & F.col("id").isNotNull()).select(
        "tree", "id", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    one = materialized(given.groupBy("tree", "id").agg(F.min(F.struct("role", "text", "parent", "score")).alias("m")).select("tree", "id", "m.*"))
    paths = reply_paths(one)
    scored = paths.join(one.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.max("up").alias("up"))
    order = F.struct((-F.col("score")).alias("s"), (-F.col("up")).alias("u"), "leaf")
    # Only the best few of a tree are kept while counting, however many branches it has.
    chosen = scored.groupBy("tree").agg(F.min_by(F.col("leaf"), order).alias("leaf")).select("tree", "leaf", F.lit(1).alias("rank")) if best == 1 else _ranked(scored, order, best)
    turn = F.struct((-F.col("up")).alias("at"), "role", "text")
    turns = F.array_sort(F.collect_list(turn))
    rows = (paths.join(chosen, ["tree", "leaf"]).join(one.select("tree", "id", "role", "text"), ["tree", "id"])
            .groupBy("tree", "rank").agg(turns.alias("turns")))
    head = lambda t: F.concat(F.lit(BEGIN), escape_text(F.regexp_replace(t["role"], "\n", " ")), F.lit("\n"))
    rows = rows.withColumn("turns", F.transform("turns", lambda t: F.struct(head(t).alias("head"), escape_text(t["text"]).alias("said"), (t["role"] == "assistant").alias("learn"))))
    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask")), lambda a, t: F.struct(
        (a["at"] + F.length(t["head"]) + F.length(t["said"]) + len(END)).alias("at"),
        F.when(t["learn"], F.concat(a["mask"], F.array(F.struct((a["at"] + F.length(t["head"])).alias("start"), (a["at"] + F.length(t["head"]) + F.length(t["said"])).alias("end")))))
        .otherwise(a["mask"]).alias("mask")))
    return rows.select("tree", "rank", F.size("turns").cast("long").alias("n_turns"),
                       F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["said"], F.lit(END))), "").alias("formatted"), spans["mask"].alias("loss_mask"))


def _ranked(scored: DataFrame, order: Column, best: int) -> DataFrame:
    from pyspark.sql import Window

    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(order))).where(F.col("rank") <= best).select("tree", "leaf", "rank")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before escaping."""
    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    body = lambda p: F.substr(p, F.lit(len(BEGIN) + 1), F.length(p))
    return F.transform(parts, lambda p: F.struct(unescape_text(F.substring_index(body(p), "\n", 1)).alias("role"),
                                                 unescape_text(F.substr(body(p), F.instr(body(p), "\n") + 1, F.length(p))).alias("text")))


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under the mask, unescaped."""
    return F.array_join(F.transform(mask, lambda m: unescape_text(F.substr(formatted, m["start"] + 1, m["end"] - m["start"]))), "")
