"""Turns conversations into training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only this reply is trainable.  A turn is written as
`<s>role[INST]text</s>`.  Control strings that occur inside a role or text are
broken up by a backslash, which reading removes again, so nobody can close a turn
from within its text.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BEGIN, BODY, END = "<s>", "[INST]", "</s>"


def escape(text: Column) -> Column:
    """Doubles backslashes, and puts one after the first character of each control string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(\\|<(?=/?s>)|\[(?=/?INST\]))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, example, n_turns, text, loss_start and loss_end of every example.

    `conversations` has conv_id, turn, role and text.  Turns are ordered by number,
    then role, then text; null roles and texts are empty, and rows without a
    conv_id are one conversation.  `text` holds the context and the reply; the
    reply's characters are those from loss_start on, before loss_end, counted from
    0.  Turns after the last reply are kept in a last example in which nothing is
    trainable.  A conversation of n replies has n contexts, so its examples are
    together up to n times as long as itself.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    head = lambda t: F.concat(F.lit(BEGIN), escape(t["role"]), F.lit(BODY))
    written = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), head(t).alias("head"), escape(t["text"]).alias("body")))
    whole = lambda part: F.array_join(F.transform(part, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    last = F.size("turns")
    is_reply = F.col("turn.role") == "assistant"
    context = whole(F.slice("turns", F.lit(1), F.col("at")))
    start = F.char_length("context") + F.char_length("turn.head")
    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", written.alias("turns"))
            .select("conv_id", "turns", F.posexplode("turns").alias("at", "turn"))
            .where(is_reply | (F.col("at") == last - 1))
            .select("conv_id", "at", "turn", is_reply.alias("is_reply"), context.alias("context"))
            .select("conv_id", F.col("at").alias("example"), (F.col("at") + 1).alias("n_turns"),
                    F.concat("context", "turn.head", "turn.body", F.lit(END)).alias("text"),
                    start.alias("loss_start"),
                    F.when(F.col("is_reply"), start + F.char_length("turn.body")).otherwise(start).alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of role and text."""
    parts = F.filter(F.split(text, END, -1), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(BEGIN) + 1, 2**31 - 1), BODY, 1)).alias("role"),
        unescape(F.substring_index(part, BODY, -1)).alias("text")))


def trainable_text(example: DataFrame) -> Column:
    """The text under an example's loss mask, as the conversation had it."""
    return unescape(F.substring(example["text"], example["loss_start"] + 1, example["loss_end"] - example["loss_start"]))
