"""Chat training texts from trees of replies, with DataFrame operations only.

A message may have several replies. Every path from a first message to one without replies is a
branch; branches are ranked by score and the best are formatted as conversations. Paths are found by
self-joins that double their reach each time, so a thread of n messages takes log2(n) of them.

A turn reads ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``. Inside texts ``<|`` can't
occur: a backslash is put between, and one more where backslashes already stand there, which undoes exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiervault.llm.components import stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as messages, each replying to the one before.

    Rows that share a turn follow each other by role and text; rows without a turn come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    rows = conversations.select("conv_id", number.alias("message_id"), "role", "text")
    return rows.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def branches(messages: DataFrame) -> DataFrame:
    """Every branch's messages: thread, leaf, message_id, distance (from the leaf).

    ``messages`` has thread, message_id and parent_id. A parent that doesn't exist counts as none.
    Messages that reply to each other in a circle have no first message and are in no branch.
    """
    known = messages.select("thread", F.col("message_id").alias("parent_id"))
    up = messages.select("thread", "message_id", "parent_id").join(known, ["thread", "parent_id"], "left_semi")
    up = stored(up.select("thread", F.col("message_id").alias("below"), F.col("parent_id").alias("above")), "replies")
    longest = messages.groupBy("thread").count().agg(F.max("count")).first()[0] or 0
    jumps = [up]
    while 1 << len(jumps) < longest and not jumps[-1].isEmpty():
        last = jumps[-1]
        onward = last.select("thread", F.col("below").alias("above"), F.col("above").alias("to"))
        jumps.append(stored(last.join(onward, ["thread", "above"]).select("thread", "below", F.col("to").alias("above")), "replies"))
    leaves = messages.select("thread", F.col("message_id")).join(up.select("thread", F.col("above").alias("message_id")), ["thread", "message_id"], "left_anti")
    paths = leaves.select("thread", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("distance"))
    for k in range(len(jumps) - 1, -1, -1):
        paths = stored(paths, "branches")
        further = paths.join(jumps[k].withColumnRenamed("below", "message_id"), ["thread", "message_id"])
        paths = paths.unionAll(further.select("thread", "leaf", F.col("above").alias("message_id"), F.col("distance") + (1 << k)))
    return paths


def format_branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """Each thread's ``best`` branches as training texts: conv_id, branch (from 1), formatted, loss.

    ``messages`` has conv_id, message_id (unique in its thread), parent_id, role, text and score. A
    branch's score is the mean of its messages', a NULL counting as 0; of equal branches the one whose
    last message has the least id comes first. ``loss`` lists start and length, in code points of ``formatted``, of every
    assistant's text. NULL roles and texts are empty; rows without conv_id form one thread.
    """
    thread = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    body = F.concat(F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    turns = messages.select(
        thread.alias("thread"), "conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learned"),
        F.concat(F.lit(TURN_START), body).alias("head"), text.alias("body"),
    )
    turns = stored(turns, "messages")
    placed = branches(turns).join(turns, ["thread", "message_id"])
    size = F.char_length("head") + F.char_length("body") + len(TURN_END)
    upward = Window.partitionBy("thread", "leaf").orderBy(F.desc("distance"))
    placed = placed.withColumn("end", F.sum(size).over(upward)).withColumn("length", F.char_length("body"))
    turn = F.struct(
        F.col("distance") * -1, F.concat("head", "body", F.lit(TURN_END)).alias("turn"), "learned",
        (F.col("end") - len(TURN_END) - F.col("length")).cast("long").alias("start"), F.col("length").cast("long").alias("length"),
    )
    whole = placed.groupBy("thread", "leaf").agg(
        F.first("conv_id").alias("conv_id"), F.avg("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns")
    )
    rank = F.row_number().over(Window.partitionBy("thread").orderBy(F.desc("score"), "leaf"))
    chosen = whole.withColumn("branch", rank).filter(F.col("branch") <= best)
    return chosen.select(
        "conv_id", "branch", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))
        ).alias("loss"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), unescaped."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 1 - len(TURN_END))
        return F.struct(F.url_decode(role).alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask in order, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
