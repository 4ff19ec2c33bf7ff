"""Render pairs of a chosen and a rejected conversation for preference training.

The longest common prefix of turns is rendered once as the prompt.  What
follows in each conversation becomes its completion: a list of pieces, each
with a mark whether it is trained on.  Only what an assistant says is, with the
mark that ends its turn; headers and turns of others are masked.

A null conversation counts as one without turns, a null role or text as empty.
If one conversation is a prefix of the other, its completion has no piece.
Repeated rows are rendered one by one, other columns are kept, and an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
NO_TURNS = "array<struct<role: string, text: string>>"
NO_PIECES = "array<struct<text: string, trained: boolean>>"


def _turns(column: str) -> Column:
    return F.transform(F.coalesce(F.col(column), F.array().cast(NO_TURNS)), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _pieces(turn: Column) -> Column:
    return F.array(F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
                   F.struct(F.concat(turn["text"], F.lit("<|end|>\n")).alias("text"),
                            (turn["role"] == TRAINED_ROLE).alias("trained")))


def _from(turns: str, start: Column) -> Column:
    """The turns from number ``start`` on, counted from 1."""
    return F.slice(turns, start, F.greatest(F.lit(0), F.size(turns) - start + 1))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with prompt, prompt_turns, chosen_completion and rejected_completion in place of the turns.

    The two columns are arrays of (role, text) in the order of the turns.
    """
    kept = [F.col(f"`{c}`") for c in pairs.columns
            if c not in (chosen, rejected, "prompt", "prompt_turns", "chosen_completion", "rejected_completion")]
    turns = pairs.select(*kept, _turns(chosen).alias("_chosen"), _turns(rejected).alias("_rejected"))
    shorter = F.least(F.size("_chosen"), F.size("_rejected"))
    # The first place where the turns differ; past the shorter conversation if they never do.
    differs = F.filter(F.sequence(F.lit(1), shorter + 1), lambda i: (i > shorter) | (F.get("_chosen", i - 1) != F.get("_rejected", i - 1)))
    split = turns.withColumn("_start", F.element_at(differs, 1))
    return split.select(
        *kept,
        F.array_join(F.transform(F.slice("_chosen", 1, F.col("_start") - 1),
                                 lambda t: F.concat(_header(t), t["text"], F.lit("<|end|>\n"))), "").alias("prompt"),
        (F.col("_start") - 1).alias("prompt_turns"),
        *(F.flatten(F.transform(_from(f"_{side}", F.col("_start")), _pieces)).cast(NO_PIECES).alias(f"{side}_completion")
          for side in ("chosen", "rejected")))


def gather_turns(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per conversation with its turns in order, from one row per turn."""
    turns = F.array_sort(F.collect_list(F.struct(F.col(order), "role", "text")))
    return rows.groupBy(key).agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
