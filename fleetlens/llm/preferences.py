"""Format preference pairs for training: one prompt, two masked completions.

A pair is two conversations, one preferred over the other.  The turns that both
begin with are rendered once, as the prompt.  What follows in each becomes a
completion, with the character spans to train on: the assistant's words and
the end mark after them, never the other side's turns or the role lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"
TRAINED_ROLE = "assistant"


def _role_line(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _said(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def render(turns: Column) -> Column:
    """Turns as text: a role line, what was said and an end mark for each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_role_line(t), _said(t))), "")


def trained_spans(turns: Column) -> Column:
    """``start`` and ``end`` (exclusive, in characters of the rendered turns) of what is trained on."""
    empty = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + F.length(_role_line(t)) + F.length(_said(t))).alias("at"),
            F.when(
                t["role"] == TRAINED_ROLE,
                F.concat(
                    s["spans"],
                    F.array(
                        F.struct(
                            (s["at"] + F.length(_role_line(t))).alias("start"),
                            (s["at"] + F.length(_role_line(t)) + F.length(_said(t))).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
        lambda s: s["spans"],
    )


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns, from the first on, that are equal in role and text."""
    length = F.least(F.size(chosen), F.size(rejected))
    differs = F.filter(
        F.sequence(F.lit(0), length),
        lambda i: (i == length)
        | ~(F.get(chosen, i)["role"].eqNullSafe(F.get(rejected, i)["role"]) & F.get(chosen, i)["text"].eqNullSafe(F.get(rejected, i)["text"])),
    )
    return F.array_min(differs)


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (role and text in order of ``turn``) from a table of turns.

    Exact repeats of a turn count once; turns without a number come last.
    """
    rows = turns.select("conv_id", F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text").alias("t")).distinct()
    ordered = F.array_sort(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``prompt``, and ``chosen`` and ``rejected`` (``text`` and ``trained`` spans), for each pair.

    ``pairs`` needs ``pair_id`` and two arrays of turns (structs with ``role``
    and ``text``), ``chosen`` and ``rejected``; NULL arrays count as empty.
    Equal conversations give two empty completions.  Repeated pairs are kept.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    rows = pairs.select("pair_id", F.coalesce("chosen", none).alias("c"), F.coalesce("rejected", none).alias("r"))
    rows = rows.withColumn("shared", shared_turns(F.col("c"), F.col("r")))

    def completion(turns: str) -> Column:
        rest = F.slice(turns, F.col("shared") + 1, F.size(turns))
        return F.struct(render(rest).alias("text"), trained_spans(rest).alias("trained"))

    return rows.select(
        "pair_id",
        "shared",
        render(F.slice("c", F.lit(1), F.col("shared"))).alias("prompt"),
        completion("c").alias("chosen"),
        completion("r").alias("rejected"),
    ).withColumnRenamed("shared", "shared_turns")
