"""Turning logged conversations into training text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.staging import staged


def number_turns(turns: DataFrame) -> DataFrame:
    """Give every turn its ``place`` in the conversation, from 1, and hashes of all turns up to it.

    Takes ``conv_id, turn, role, text``. Rows repeated whole count once; turns
    with one number follow each other by role and text, null first. Rows with
    a null conv_id are left out. ``prefix`` is 128 bits long, and equal for two
    conversations that start with the same roles and texts, also when their
    turns are numbered differently.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct() \
        .withColumn("place", F.row_number().over(ordered))
    # Each hash knows the turn's place, so their exclusive-or tells the order too. A null differs from empty text.
    content = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return placed.withColumn("prefix", F.struct(*(
        F.bit_xor(F.xxhash64(F.lit(seed), *content)).over(upto).alias(name) for seed, name in ((1, "a"), (2, "b")))))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """Drop conversations that are the beginning of another one, as logs of growing chats repeat them.

    Of equal conversations the smallest conv_id stays. Returns the remaining
    turns as ``conv_id, place, role, text``.
    """
    numbered = staged(number_turns(turns), "turns")
    last = numbered.groupBy("conv_id").agg(F.max("place").alias("turns"),
                                           F.max_by("prefix", "place").alias("prefix"))
    kept = last.groupBy("turns", "prefix").agg(F.min("conv_id").alias("conv_id"))
    # Prefixes that a further turn follows.
    inner = numbered.join(last.select("conv_id", "turns"), "conv_id").where("place < turns") \
        .select(F.col("place").alias("turns"), "prefix").distinct()
    longest = kept.join(inner, ["turns", "prefix"], "left_anti").select("conv_id")
    return numbered.join(longest, "conv_id", "left_semi").select("conv_id", "place", "role", "text")


def render(turns: DataFrame) -> DataFrame:
    """One training text per conversation, from ``conv_id, place, role, text``.

    Every turn becomes ``<|im_start|>role``, a line break, its text and
    ``<|im_end|>``, each on a line of its own. A null role reads ``user``, a
    null text is empty. Markers inside a text lose their bars, so that a text
    can't end its turn. Returns ``conv_id, n_turns, text``; a conversation
    must fit into one text cell.
    """
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), plain, F.lit("<|im_end|>\n"))
    lines = turns.groupBy("conv_id").agg(F.collect_list(F.struct("place", line.alias("line"))).alias("lines"))
    return lines.select("conv_id", F.size("lines").alias("n_turns"),
                        F.array_join(F.transform(F.array_sort("lines"), lambda x: x["line"]), "").alias("text"))
