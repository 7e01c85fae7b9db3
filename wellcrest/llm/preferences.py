"""Preference pairs as one shared prompt and two masked completions.

A pair holds a chosen and a rejected conversation. The turns on which both agree
from the start are rendered once as the prompt; what follows is rendered per side,
with the character spans that count in training: the assistant's texts and the end
marks after them. A side without further turns has an empty completion. Null turns
are left out, a null role or text is empty, and a null conversation has no turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def _turns(side: str) -> Column:
    given = F.coalesce(F.col(side), F.array().cast("array<struct<role:string,text:string>>"))
    return F.transform(
        F.filter(given, lambda t: t.isNotNull()),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END))), "")


def _trained(turns: Column, role: str) -> Column:
    """(start, end) in the rendered turns of each text by ``role`` with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state, t):
        begin = state["at"] + F.char_length(_head(t))
        end = begin + F.char_length(t["text"]) + len(END)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda s: s["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", trained_role: str = "assistant") -> DataFrame:
    """One row per pair: its id, shared_turns, prompt, and text and trained spans of both completions.

    ``pairs`` has ``id_col`` and the arrays of (role, text) ``chosen`` and
    ``rejected``. Equal conversations give two empty completions.
    """
    sides = pairs.select(F.col(id_col), _turns("chosen").alias("chosen"), _turns("rejected").alias("rejected"))
    differ = F.filter(
        F.transform(F.arrays_zip("chosen", "rejected"), lambda z, i: F.when(~z["chosen"].eqNullSafe(z["rejected"]), i)),
        lambda i: i.isNotNull(),
    )
    cut = sides.withColumn("shared_turns", F.coalesce(F.array_min(differ), F.size("chosen")))
    rest = {s: F.slice(s, F.col("shared_turns") + 1, F.greatest(F.size(s) - F.col("shared_turns"), F.lit(0))) for s in ("chosen", "rejected")}
    split = cut.select(id_col, "shared_turns", F.slice("chosen", F.lit(1), F.col("shared_turns")).alias("prompt"), *[c.alias(s) for s, c in rest.items()])
    return split.select(
        id_col, "shared_turns", _render(F.col("prompt")).alias("prompt"),
        _render(F.col("chosen")).alias("chosen"), _trained(F.col("chosen"), trained_role).alias("chosen_trained"),
        _render(F.col("rejected")).alias("rejected"), _trained(F.col("rejected"), trained_role).alias("rejected_trained"),
    )
