"""Training dialogues from every participant's point of view.

Each conversation is rendered once per participant: that speaker is the assistant, whose
words are learned, and the others are users with their names.  Context such as system
messages is shared by all and belongs to nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.tables import read_table

#: Speakers whose messages set the scene and who get no perspective of their own.
CONTEXT = ("system",)
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """Text in which the format's own marks cannot occur."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per conversation, perspective and turn: the turn as rendered, and its mask.

    Columns: conversation and turn under their own names, `perspective` (the speaker who
    is the assistant), `header`, `body` and `learned`.  A perspective's training text is
    header and body of its rows in order of turn, and only bodies with `learned` count in
    the loss.  A body ends with the closing mark, so that the model learns to stop.

    Rows stay apart, so a conversation of any length is never held by one task.  Repeated
    rows are rendered once each.  Null or blank speakers are context, null texts empty,
    and a conversation without participants gives no rows.
    """
    name = F.trim(F.coalesce(F.col(speaker), F.lit("")))
    rows = turns.select(F.col(conversation).alias("c"), F.col(turn).alias("t"), name.alias("s"), F.col(text).alias("x"))
    people = rows.where((F.col("s") != "") & ~F.col("s").isin(*CONTEXT)).select(
        F.col("c").alias("of"), F.col("s").alias("perspective")).distinct()
    seen = rows.join(people, F.col("c").eqNullSafe(F.col("of")))
    own = F.col("s") == F.col("perspective")
    context = (F.col("s") == "") | F.col("s").isin(*CONTEXT)
    label = F.regexp_replace(_plain(F.col("s")), r"\s+", " ")
    role = F.when(own, F.lit("assistant")).when(context, F.lit("system")).otherwise(F.concat(F.lit("user name="), label))
    return seen.select(
        F.col("c").alias(conversation), F.col("t").alias(turn), "perspective",
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("header"),
        F.concat(_plain(F.col("x")), F.lit(CLOSE)).alias("body"), own.alias("learned"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return perspectives(read_table(spark, folder, "conversations"))
