"""Format pairs of a preferred and a rejected conversation for preference training.

What both conversations have in common from the start, turn by turn, becomes the prompt and
is rendered once; what follows in each becomes its completion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPLATE = "<|{role}|>\n{text}\n<|end|>\n"
TRAINED_ROLE = "assistant"


def _turn(turn: Column) -> Column:
    """One turn as text; a NULL role or text is rendered empty."""
    text = F.lit(TEMPLATE.split("{role}")[0])
    middle, end = TEMPLATE.split("{role}")[1].split("{text}")
    return F.concat(text, F.coalesce(turn["role"], F.lit("")), F.lit(middle), F.coalesce(turn["text"], F.lit("")), F.lit(end))


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order."""
    turn = F.struct("turn", "role", "text")
    return turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias(name))


def _trained(turns: Column) -> Column:
    """Character spans (end exclusive) of the trained turns in the rendered completion."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        end = done["at"] + F.length(_turn(turn))
        span = F.array(F.struct(done["at"].alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation that has both a chosen and a rejected version.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``,
    ``prompt_turns`` (length of the longest common prefix), ``prompt``, ``chosen`` and
    ``rejected`` (the completions), and ``chosen_spans`` and ``rejected_spans``: the
    characters to train on, which are the assistant's turns; the rest is masked.  When one
    version is the start of the other, its completion is empty.  NULLs count as equal to
    each other; a turn number that repeats keeps all its turns, in order of role and text.
    Turns without a ``conv_id`` are left out, and other columns are ignored.
    """
    pairs = _conversations(chosen, "a").join(_conversations(rejected, "b"), "conv_id")
    same = lambda i: F.get("a", i)["role"].eqNullSafe(F.get("b", i)["role"]) & F.get("a", i)["text"].eqNullSafe(F.get("b", i)["text"])
    shorter = F.least(F.size("a"), F.size("b"))
    first_other = F.array_position(F.transform(F.sequence(F.lit(0), shorter - 1), same), F.lit(False))
    common = F.when(first_other > 0, first_other - 1).otherwise(shorter).cast("int")
    pairs = pairs.withColumn("prompt_turns", common)
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.size(c))
    pairs = pairs.select(
        "conv_id", "prompt_turns", F.slice("a", F.lit(1), F.col("prompt_turns")).alias("p"), rest("a").alias("a"), rest("b").alias("b")
    )
    render = lambda c: F.array_join(F.transform(c, _turn), "")
    return pairs.select(
        "conv_id", "prompt_turns", render("p").alias("prompt"), render("a").alias("chosen"), render("b").alias("rejected"),
        _trained(F.col("a")).alias("chosen_spans"), _trained(F.col("b")).alias("rejected_spans"),
    )
