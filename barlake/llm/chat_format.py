"""Turn conversations into training examples, one for every assistant reply.

A turn is written as `<|turn|>role<|text|>text<|end|>`.  Every `<` of a role or
text becomes `<~`, so no text can write a mark, and reading it back restores
it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
ASSISTANT = "assistant"


def format_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Write each conversation once, and mark the replies in it.

    Returns per conversation: the id, `formatted` (all turns in order) and
    `replies`, the place of each assistant text in it (`start` and `chars`, in
    code points from 0).  The example of a reply is all of `formatted` up to its
    end, with the reply alone trained on; see `reply_examples`.

    Null roles and texts are empty.  Turns with equal numbers all stay, in the
    order of role and text, and turns without a number come first.  Rows
    without an id form one conversation.
    """
    escaped = lambda name: F.replace(F.coalesce(F.col(name), F.lit("")), F.lit("<"), F.lit("<~"))
    turns = conversations.select(
        F.col(id_col).alias("id"), F.struct(
            F.col(turn_col).alias("turn"), escaped(role_col).alias("role"),
            escaped(text_col).alias("text")).alias("turn"))
    written = F.transform("turns", lambda t: F.concat(
        F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    # Each reply starts after the turns before it and its own marks.
    walk = F.aggregate(
        F.transform("turns", lambda t: F.struct(
            (t["role"] == ASSISTANT).alias("reply"), F.length(t["text"]).alias("chars"),
            (F.length(t["role"]) + len(TURN + TEXT)).alias("head"))),
        F.struct(F.lit(0).alias("at"),
                 F.array().cast("array<struct<start:int,chars:int>>").alias("replies")),
        lambda done, t: F.struct(
            (done["at"] + t["head"] + t["chars"] + len(END)).alias("at"),
            F.when(t["reply"], F.concat(done["replies"], F.array(F.struct(
                (done["at"] + t["head"]).alias("start"), t["chars"].alias("chars")))))
            .otherwise(done["replies"]).alias("replies")))
    return (turns.groupBy("id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select(F.col("id").alias(id_col), F.array_join(written, "").alias("formatted"),
                    walk["replies"].alias("replies")))


def reply_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant reply: `example` (from 0), `context` (all before it) and `target`.

    A conversation without replies has one row, where these are null.
    """
    others = [c for c in formatted.columns if c not in ("formatted", "replies")]
    place = lambda name: F.col(f"reply.{name}")
    return (formatted.select(*others, "formatted", F.posexplode_outer("replies").alias("example", "reply"))
            .select(*others, "example",
                    F.substr("formatted", F.lit(1), place("start")).alias("context"),
                    F.substr("formatted", place("start") + 1, place("chars")).alias("target")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of `role` and `text`."""
    restored = lambda part: F.replace(part, F.lit("<~"), F.lit("<"))
    body = lambda turn: F.split(F.replace(turn, F.lit(END), F.lit("")), r"<\|text\|>", -1)
    turns = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(F.slice(turns, 2, F.size(turns)), lambda t: F.struct(
        restored(F.get(body(t), F.lit(0))).alias("role"),
        restored(F.get(body(t), F.lit(1))).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their own text.

    `formatted_chars` counts every example with its whole context.
    """
    formatted = format_conversations(conversations)
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    examples = reply_examples(
        formatted.withColumn("turns", read_turns(F.col("formatted")))
        .select("conv_id", "formatted", "replies", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(told, 256).alias("turns_sha256")))
    loss = F.replace(F.array_join(F.transform(F.array_sort("targets"), lambda t: t["target"]), ""),
                     F.lit("<~"), F.lit("<"))
    return (examples.withColumn("chars", F.length(F.concat("context", "target")))
            .groupBy("conv_id", "n_turns", "turns_sha256")
            .agg(F.collect_list(F.when(F.col("example").isNotNull(), F.struct("example", "target")))
                 .alias("targets"), F.coalesce(F.sum("chars"), F.lit(0)).alias("formatted_chars"))
            .withColumn("loss", loss)
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
                    F.size("targets").cast("long").alias("n_examples")))
