"""Chat logs as training texts, without the snapshots that longer logs of the same conversation contain.

Chat services log a conversation again after every turn. A rolling hash over the turns gives every beginning of a
conversation a value; one whose whole value is the beginning of another is a snapshot and goes. Only hashes are
compared. Texts are shuffled to drop repeated turns, and again to join the turns of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, prefix, whole) for every turn: a hash of the turns up to it, and whether it is the last.

    The hash joins those of (position, role, text) by exclusive or, which a running window can do; positions keep
    the order. Two hashes make 128 bits.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "own", "other")
    hashed = turns.select("conv_id", "turn", *(
        F.xxhash64(F.lit(seed), F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias(name)
        for seed, name in ((1, "own"), (2, "other"))))
    placed = hashed.select("conv_id", F.row_number().over(order).alias("turns"), "own", "other",
                           F.lead(F.lit(False), 1, True).over(order).alias("whole"))
    so_far = Window.partitionBy("conv_id").orderBy("turns").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("conv_id", "turns", "whole", F.struct(*(
        F.bit_xor(F.xxhash64("turns", name)).over(so_far).alias(name) for name in ("own", "other"))).alias("prefix"))


def maximal(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of the conversations that no other one continues; of equal ones the smallest id."""
    every = prefixes(turns)
    whole = every.filter("whole").groupBy("prefix", "turns").agg(F.min("conv_id").alias("conv_id"))
    continued = every.filter("not whole").select("prefix", "turns").distinct()
    return whole.join(continued, ["prefix", "turns"], "left_anti").select("conv_id", "turns")


def render(role: Column, text: Column) -> Column:
    """One turn as ``<|role|>``, its text and ``<|end|>``, on lines of their own."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")),
                    F.lit("\n<|end|>\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, text) of every maximal conversation.

    Turns are ordered by their number; equal or missing numbers by a hash of their content, missing ones last. Exactly
    repeated turns of a conversation count once. A null role is rendered as ``unknown`` and a null text as an empty
    one. Rows without a conversation id belong to none and are left out.
    """
    turns = turns.filter("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    line = F.struct(F.col("turn").isNull().alias("last"), "turn", *(
        F.xxhash64(F.lit(seed), F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias(name)
        for seed, name in ((1, "own"), (2, "other"))), render(F.col("role"), F.col("text")).alias("line"))
    texts = (turns.join(maximal(turns), "conv_id").groupBy("conv_id", "turns")
             .agg(F.sort_array(F.collect_list(line)).alias("lines")))
    return texts.select("conv_id", "turns", F.array_join(F.col("lines.line"), "").alias("text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as one text."""
    return format_chats(spark.read.parquet(f"{folder}/conversations.parquet"))
