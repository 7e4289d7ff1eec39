"""Logged conversations as chat text, without the snapshots that longer ones contain.

Chat services log a conversation anew after each turn, so most logged
conversations are the beginning of another one.  A rolling hash names every
prefix of every conversation; one whose whole content is a proper prefix of
another is dropped by an anti-join, and equal ones leave the smallest id.
What is left is rendered with a header and an end mark for each turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 64


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """Turns in order (conv_id, position, role, text), with the hash of all turns so far and whether the turn is the last."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.withColumn("position", F.row_number().over(order))
            .withColumn("last", F.lead("position").over(order).isNull())
            .withColumn("one", F.bit_xor(F.xxhash64("position", "role", "text")).over(so_far))
            .withColumn("two", F.bit_xor(F.xxhash64("text", "position", "role", F.lit(1))).over(so_far)))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, n_turns, n_copies) that no longer one begins with; of equal ones the smallest id."""
    prefix = ["position", "one", "two"]
    whole = turns.where("last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = turns.where("not last").select(*prefix).distinct()
    return whole.join(inner, prefix, "left_anti").select("conv_id", F.col("position").alias("n_turns"), "n_copies")


def render_chats(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Maximal conversations as chat text: conv_id, part, n_turns, n_copies, text.

    A conversation has one row for each ``turns_per_part`` turns (part 0, 1,
    ...), so no row grows without bound; its text is that of its parts in
    order.  Turns go by their number, those without one last, then by role and
    text.  Repeated rows count once, rows without a conv_id are left out, a
    null role reads ``unknown`` and a null text is empty.  A start or end mark
    inside a text loses its bar, so that it can't pass for a turn.
    """
    turns = prefix_hashes(conversations.select("conv_id", "turn", "role", "text"))
    body = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<$1>")
    line = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), body, F.lit("<|im_end|>\n"))
    parts = (turns.join(maximal_conversations(turns), "conv_id")
             .groupBy("conv_id", F.floor((F.col("position") - 1) / turns_per_part).cast("int").alias("part"))
             .agg(F.first("n_turns").alias("n_turns"), F.first("n_copies").alias("n_copies"),
                  F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("lines")))
    return parts.select("conv_id", "part", "n_turns", "n_copies", F.array_join("lines.line", "").alias("text"))
