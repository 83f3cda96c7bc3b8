"""Conversations in reply order, found from the passages that messages quote.

Only DataFrame functions are used. Each line of a message has a quote level, its number of
leading ``>`` marks. Quoted lines are normalised, hashed and joined to the message of the same
conversation that first said them; the message quoted most is the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from growthlens.llm.storage import RunFolder

_MARKS = r"^(?:[ \t]*>)+[ \t]?"


def _lines(text: Column) -> Column:
    return F.split(F.regexp_replace(F.coalesce(text, F.lit("")), "\r\n?", "\n"), "\n")


def quoted_lines(messages: DataFrame) -> DataFrame:
    """Lines ``conv_id, turn, level, hash`` that are not blank.

    Case, white space and quote marks don't count in the hash.
    """
    lines = messages.select("conv_id", "turn", F.explode(_lines(F.col("text"))).alias("line"))
    marks = F.regexp_extract("line", _MARKS, 0)
    said = F.trim(F.lower(F.regexp_replace(F.regexp_replace("line", _MARKS, ""), r"\s+", " ")))
    return (lines.select("conv_id", "turn", F.length(F.regexp_replace(marks, "[^>]", ""))
                         .alias("level"), said.alias("said"))
            .where("said <> ''").select("conv_id", "turn", "level", F.md5("said").alias("hash")))


def find_replies(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, parent_turn`` for every message that quotes an earlier one.

    The least nested quotes count first, then the number of lines quoted, then the later turn.
    """
    lines = quoted_lines(messages)
    first = (lines.where("level = 0").groupBy("conv_id", "hash")
             .agg(F.min("turn").alias("parent_turn")))
    votes = (lines.where("level > 0").join(first, ["conv_id", "hash"])
             .where("parent_turn < turn").groupBy("conv_id", "turn", "level", "parent_turn")
             .agg(F.count("*").alias("n")))
    best = F.max(F.struct((-F.col("level")).alias("near"), "n", "parent_turn"))
    return (votes.groupBy("conv_id", "turn").agg(best.alias("best"))
            .select("conv_id", "turn", F.col("best.parent_turn").alias("parent_turn")))


def find_roots(replies: DataFrame, folder: RunFolder) -> DataFrame:
    """``conv_id, turn, root_turn, depth`` for every reply.

    Each round doubles how far up a message looks, so a chain of n replies takes log2(n).
    """
    done = None
    open_ends = replies.select("conv_id", "turn", F.col("parent_turn").alias("up"),
                               F.lit(1).cast("long").alias("depth"))
    turn = 0
    while True:
        known = folder.keep(open_ends, f"ancestors-{turn}")
        above = known.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("higher"),
                             F.col("depth").alias("more"))
        step = known.join(above, ["conv_id", "up"], "left")
        if not step.where("higher is not null").take(1):
            done = known
            break
        open_ends = step.select("conv_id", "turn", F.coalesce("higher", "up").alias("up"),
                                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        turn += 1
    return done.withColumnRenamed("up", "root_turn")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, each with its place in the conversation.

    `messages` needs ``conv_id, turn, role, text``. Returns ``conv_id, root_turn, depth, turn,
    parent_turn, role, text``; sorted by the first four columns, every message comes after the
    one it replies to. A message that quotes nothing said before begins a thread of its own
    (depth 0, no parent). Repeated rows stay, with equal places. Null texts stay null; a row
    with a null turn is a thread of its own with a null root.
    """
    messages = messages.select("conv_id", F.col("turn").cast("long"), F.col("role").cast("string"),
                               F.col("text").cast("string"))
    folder = RunFolder(messages.sparkSession, "quote-links")
    replies = folder.keep(find_replies(messages), "replies")
    places = replies.join(find_roots(replies, folder), ["conv_id", "turn"])
    own = F.filter(_lines(F.col("text")), lambda line: ~line.rlike(_MARKS))
    text = F.when(F.col("text").isNotNull(), F.trim(F.regexp_replace(
        F.array_join(own, "\n"), r"^\s+|\s+$", "")))
    return messages.join(places, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("root_turn", "turn").alias("root_turn"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "turn", "parent_turn", "role",
        text.alias("text"))
