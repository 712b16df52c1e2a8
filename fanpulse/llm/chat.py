"""Training examples from conversations: one for each assistant turn.

An example is one string that holds all turns up to its target, and the
bounds of the target's text, the only part to train on.  A turn reads

    <s>role [INST] text [/INST]</s>

and any of these marks inside a role or text gets a backslash in front, which
reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanpulse.llm.columns import column

MARKS = r"(<s>|</s>|\[INST\]|\[/INST\])"
OPEN, CLOSE = " [INST] ", " [/INST]"
TARGET = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*)" + MARKS, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*)" + MARKS, "$1$2")


def training_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text") -> DataFrame:
    """conversation, position (of the last turn, from 1), formatted, loss_start and loss_end.

    The bounds count code points, the end exclusive.  Turns are taken by turn
    number, ties by role and text; null roles and texts are empty, and rows
    without a conversation form one of their own.  A conversation that doesn't
    end with an assistant turn gives one more example, with nothing to train
    on, so that its last turns aren't lost.
    """
    ordered = turns.groupBy(column(conversation).alias("conversation")).agg(
        F.sort_array(F.collect_list(F.struct(
            column(turn).alias("turn"), F.coalesce(column(role), F.lit("")).alias("role"),
            F.coalesce(column(text), F.lit("")).alias("text")))).alias("turns"))
    shown = ordered.select("conversation", F.transform("turns", lambda t: F.struct(
        (t["role"] == TARGET).alias("target"), escape(t["text"]).alias("text"),
        F.concat(F.lit("<s>"), escape(t["role"]), F.lit(OPEN)).alias("head"))).alias("turns"))
    last = F.size("turns")
    expanded = shown.select("conversation", "turns", F.explode(F.filter(
        F.sequence(F.lit(1), last), lambda i: F.element_at("turns", i)["target"] | (i == last))).alias("position"))
    end = F.lit(CLOSE + "</s>")
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("position") - 1),
                                      lambda t: F.concat(t["head"], t["text"], end)), "")
    parts = expanded.select("conversation", "position", before.alias("before"),
                            F.element_at("turns", F.col("position")).alias("turn"))
    start = F.char_length("before") + F.char_length("turn.head")
    trained = F.col("turn.target")
    return parts.select(
        "conversation", "position", F.concat("before", "turn.head", "turn.text", end).alias("formatted"),
        F.when(trained, start).otherwise(0).alias("loss_start"),
        F.when(trained, start + F.char_length("turn.text")).otherwise(0).alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of an example, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"(?<!\\)</s>"), lambda p: p != "")
    at = F.lit(len("<s>"))
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring(p, at + 1, F.instr(p, OPEN) - 1 - at)).alias("role"),
        unescape(F.substring(p, F.instr(p, OPEN) + len(OPEN),
                             F.char_length(p) - F.instr(p, OPEN) + 1 - len(OPEN) - len(CLOSE))).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and trained texts, read back from its examples."""
    examples = training_examples(turns)
    trained = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conversation").agg(
        F.max_by("formatted", "position").alias("formatted"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", trained.alias("text")))),
                                 lambda t: t["text"]), "").alias("trained"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
    told = whole.withColumn("turns", read_turns(F.col("formatted")))
    return told.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                            ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars")
