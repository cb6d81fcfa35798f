"""Chat formatting: drop logged snapshots of conversations that went on, then render.

A client that logs the whole history after every reply leaves many conversations
that are the beginning of a longer one. Rolling hashes of the first n turns tell
these: a conversation goes if its own hash is among those of longer ones. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import saved

SEGMENT = 256  # turn numbers that are ordered, or rendered, together
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, position, a, b, size``: for each turn, a 128-bit hash of all turns up to it.

    Long conversations are ordered in segments of turn numbers, so none has to
    pass through one task.
    """
    turn = turns.select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-1)).alias("segment"),
        F.xxhash64(F.lit(1), "role", F.lit(0), "text").alias("h"),
        F.xxhash64(F.lit(2), "text", F.lit(0), "role").alias("g")).distinct()
    key = ["conv_id", "segment"]
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turn.groupBy(*key).count().select(
        *key, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("skipped"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("size"))
    here = Window.partitionBy(*key).orderBy("turn", "h", "g")
    placed = turn.join(sizes, key).withColumn("position", F.row_number().over(here) + F.col("skipped"))
    placed = placed.select(*key, "position", "size", F.xxhash64("position", "h", "g").alias("a"),
                           F.xxhash64("g", "position", "h").alias("b"))
    before = placed.groupBy(*key).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        *key, *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"))
    so_far = Window.partitionBy(*key).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(before, key).select(
        "conv_id", "position", "size", *(F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "ab"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of conversations that don't begin a longer one; of equal ones, the smallest id."""
    prefixes = saved(turn_prefixes(turns.where("conv_id is not null")), "turn-prefixes")
    key = ["position", "a", "b"]
    whole = prefixes.where("position = size").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    longer = prefixes.where("position < size").select(*key).distinct()
    return whole.join(longer, key, "left_anti").select("conv_id")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``conv_id, turn, role, text`` as training text.

    Returns ``conv_id, part, n_turns, text``. A part holds 256 turn numbers, so most
    conversations have one and none is gathered whole. Turns stand in order, those
    without a number first; repeated rows count once, null roles and texts are
    empty, and rows without ``conv_id`` belong to no conversation. Turn marks inside
    texts are parted by a blank, so that no text can pretend to be a turn.
    """
    turns = turns.select("conv_id", "turn", "role", "text")

    def plain(column: str) -> Column:
        return F.regexp_replace(F.coalesce(column, F.lit("")), r"<\|(im_(start|end)\|>)", "<| $1")

    line = F.concat(F.lit(OPEN), plain("role"), F.lit("\n"), plain("text"), F.lit(CLOSE + "\n"))
    chosen = turns.join(maximal_conversations(turns), "conv_id", "left_semi").distinct()
    return (chosen.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-1)).alias("part"))
            .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), line.alias("line"))))
                 .alias("lines"))
            .select("conv_id", "part", F.size("lines").alias("n_turns"),
                    F.array_join(F.transform("lines", lambda x: x.line), "").alias("text")))
