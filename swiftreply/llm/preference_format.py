"""Preference pairs: one prompt and two masked completions from two versions of a conversation.

The longest run of equal first turns (role and text) of the chosen and the rejected
version is rendered once as the prompt.  What follows is rendered for each version,
with the character spans of assistant text that training should learn from.

A pair becomes one row, so its turns meet in one task; nothing else is grouped.
Defined cases: turns come in order of number, role and text, those without a number
first; repeated rows count once; a null text is empty and a null role is ``unknown``;
equal versions give an empty completion on both sides, and a missing version an empty
one; markers inside texts are broken up; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .line_cleaning import bind

LEARNED_ROLE = "assistant"
END = "<|end|>"
SPANS = "array<struct<start:int,stop:int>>"


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(END))


def render(turns: Column) -> Column:
    """The turns as one text, each with its role before it and an end marker after it."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _body(t), F.lit("\n"))), "")


def learned_spans(turns: Column) -> Column:
    """Where ``render(turns)`` holds assistant text, its end marker included."""
    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_opening(turn))
        stop = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"), F.when(turn["role"] == LEARNED_ROLE, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step,
                       lambda state: state["spans"])


def preference_pairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """From rows ``key, version`` (``chosen`` or ``rejected``)``, turn, role, text``, one row per key.

    Columns: ``key, n_common_turns, prompt, chosen, rejected, chosen_learned, rejected_learned``.
    """
    role = F.lower(F.coalesce("role", F.lit("unknown")))
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text"))

    def of(version: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("version") == version, turn))).alias(version)

    both = turns.groupBy(F.col(key).alias("key")).agg(of("chosen"), of("rejected"))

    def leading(version: str) -> Column:
        return F.transform(version, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    same = F.zip_with(leading("chosen"), leading("rejected"), lambda a, b: a.eqNullSafe(b))
    length = bind(same, lambda s: F.when(F.array_position(s, False) > 0, F.array_position(s, False) - 1)
                  .otherwise(F.size(s))).cast("int")
    cut = both.select("key", length.alias("n"), "chosen", "rejected")
    parts = cut.select("key", "n", F.slice("chosen", 1, F.col("n")).alias("shared"), *[
        F.slice(v, F.col("n") + 1, F.size(v)).alias(v) for v in ("chosen", "rejected")])
    return parts.select(
        F.col("key").alias(key), F.col("n").alias("n_common_turns"), render(F.col("shared")).alias("prompt"),
        *[render(F.col(v)).alias(v) for v in ("chosen", "rejected")],
        *[learned_spans(F.col(v)).alias(f"{v}_learned") for v in ("chosen", "rejected")])
