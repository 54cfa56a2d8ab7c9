"""Format preference pairs: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<turn: bigint, role: string, text: string>>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _segments(turns: Column) -> Column:
    """Pieces of the rendered turns; ``train`` marks what the assistant wrote."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("train")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("train")))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    Both inputs hold one row per turn: ``pair_id``, ``turn`` (order), ``role``, ``text``. The
    longest prefix of turns that both conversations share, by role and text, is
    rendered once as ``prompt``. What follows is each side's completion: an array of
    pieces whose texts, joined, are the rendered turns, and whose ``train`` flag is true
    for assistant text with its end mark and false for anything to be masked.

    Returns per pair: pair_id, prompt_turns, prompt, chosen, rejected. A pair found on
    one side only has an empty other side. Two equal conversations give empty
    completions. A NULL text is rendered as the empty text and a NULL role as an empty
    role, but in comparisons NULL equals only NULL. Exact repeats of a turn count
    once; different turns under one number are ordered by role, then text. Rows
    without a ``pair_id`` belong to no pair and are left out. Other columns are ignored.
    """
    columns = ["pair_id", "turn", "role", "text"]
    turns = (chosen.select(*columns, F.lit(True).alias("is_chosen"))
             .unionByName(rejected.select(*columns, F.lit(False).alias("is_chosen")))
             .where(F.col("pair_id").isNotNull()))
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text")
    pairs = turns.groupBy("pair_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("is_chosen"), turn))).cast(TURNS).alias("c"),
        F.sort_array(F.collect_set(F.when(~F.col("is_chosen"), turn))).cast(TURNS).alias("r"))
    shorter = F.least(F.size("c"), F.size("r"))
    same = F.zip_with(F.slice("c", F.lit(1), shorter), F.slice("r", F.lit(1), shorter),
                      lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first_difference = F.array_position(same, F.lit(False))
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(shorter).cast("int")
    prompt = F.array_join(F.transform(F.slice("c", F.lit(1), F.col("prompt_turns")),
                                      lambda t: F.concat(_header(t), _body(t))), "")
    rest = lambda side: _segments(F.slice(side, F.col("prompt_turns") + 1, F.size(side)))
    return (pairs.withColumn("prompt_turns", shared)
            .select("pair_id", "prompt_turns", prompt.alias("prompt"),
                    rest("c").alias("chosen"), rest("r").alias("rejected")))
