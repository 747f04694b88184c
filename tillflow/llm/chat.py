"""Preference pairs for training: one prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn; a role follows the opening one.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: Turns of this role are learnt; all others are only read.
LEARNT_ROLE = "assistant"


def _common_turns(chosen: Column, rejected: Column) -> Column:
    """How many first turns agree in role and text."""
    differs = F.zip_with(chosen, rejected, lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differs, F.lit(True))
    return F.when(first == 0, F.size(chosen)).otherwise(first - 1).cast("int")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _learnt_spans(turns: Column) -> Column:
    """(start, length) in characters of what is learnt: text and end mark of each assistant turn."""

    def turn_size(turn: Column) -> Column:
        return F.length(_header(turn)) + F.length(_body(turn))

    starts = F.transform(
        turns,
        lambda _, i: F.aggregate(F.slice(turns, 1, i), F.lit(0), lambda total, t: total + turn_size(t)),
    )
    spans = F.zip_with(
        turns,
        starts,
        lambda t, start: F.struct(
            t["role"].alias("role"), (start + F.length(_header(t))).alias("start"), F.length(_body(t)).alias("length")
        ),
    )
    learnt = F.filter(spans, lambda s: s["role"] == LEARNT_ROLE)
    return F.transform(learnt, lambda s: F.struct(s["start"], s["length"]))


def format_preferences(pairs: DataFrame, key: str = "pair_id", chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Each pair's common first turns as one prompt, and the rest of either side with its loss mask.

    `chosen` and `rejected` are arrays of turns (role, text). Turns agree if role and text are
    equal, nulls included. A mask lists the (start, length) character spans of the completion that
    are learnt: the text and end mark of assistant turns. Spans never touch the prompt.

    Returns `key`, prompt_turns, prompt, chosen, chosen_mask, rejected and rejected_mask. A null
    conversation counts as one without turns, a null role or text as empty when rendered. Equal
    conversations give two empty completions; repeated rows are formatted as often as they occur.
    """
    empty = F.array().cast("array<struct<role: string, text: string>>")

    def turns(side: str) -> Column:
        return F.coalesce(F.transform(side, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), empty)

    rows = pairs.select(F.col(key), turns(chosen).alias("_chosen"), turns(rejected).alias("_rejected"))
    rows = rows.withColumn("prompt_turns", _common_turns(F.col("_chosen"), F.col("_rejected")))
    after = F.col("prompt_turns") + 1
    rest = {side: F.slice(side, after, F.size(side)) for side in ("_chosen", "_rejected")}
    return rows.select(
        key,
        "prompt_turns",
        _rendered(F.slice("_chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _rendered(rest["_chosen"]).alias("chosen"),
        _learnt_spans(rest["_chosen"]).alias("chosen_mask"),
        _rendered(rest["_rejected"]).alias("rejected"),
        _learnt_spans(rest["_rejected"]).alias("rejected_mask"),
    )
