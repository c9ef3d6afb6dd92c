"""Preference pairs as one prompt and two completions, with the stretches of text that training counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("")), F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """Each turn as a header with its role, the text and a line break."""
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t["role"]), F.coalesce(t["text"], F.lit("")), F.lit("\n"))), "")


def trained(turns: Column, role: str) -> Column:
    """``start, end`` of each text by ``role``, with the line break that ends it, in characters of the rendered turns."""
    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(header(turn["role"]))
        end = start + F.length(F.coalesce(turn["text"], F.lit(""))) + 1
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, none, step, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected", role: str = "assistant") -> DataFrame:
    """Replace the two conversations of each row by ``prompt, chosen, rejected, chosen_spans, rejected_spans``.

    Conversations are arrays of turns with ``role`` and ``text``.  The turns that both begin with are rendered once
    as the prompt; what follows in each is a completion, and its spans are the texts by ``role``, the only ones to train
    on.  Null conversations are empty, null roles and texts are empty strings, and equal ones leave two empty
    completions.  Other columns are kept unless an added one has their name.
    """
    a, b = (F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)) for c in (chosen, rejected))
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x["role"], F.lit("")).eqNullSafe(F.coalesce(y["role"], F.lit(""))) & (
        F.coalesce(x["text"], F.lit("")) == F.coalesce(y["text"], F.lit(""))) & x.isNotNull() & y.isNotNull())
    first = F.array_position(same, False)
    shared = F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")
    cut = pairs.withColumns({"_a": a, "_b": b}).withColumn("_shared", shared)

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("_shared") + 1, F.greatest(F.size(turns), F.lit(1)))

    added = {"prompt": rendered(F.slice("_a", F.lit(1), F.col("_shared"))), "chosen": rendered(rest("_a")), "rejected": rendered(rest("_b")),
             "chosen_spans": trained(rest("_a"), role), "rejected_spans": trained(rest("_b"), role)}
    others = [F.col(c) for c in pairs.columns if c not in {chosen, rejected, *added}]
    return cut.select(*others, *[v.alias(k) for k, v in added.items()])
