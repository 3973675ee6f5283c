"""Preference pairs as training examples.

A pair of conversations, one chosen and one rejected, usually begins with the
same turns. The longest common beginning is rendered once, as the prompt; what
follows becomes two completions. A completion is a list of pieces that say
whether a model learns from them: it learns an assistant's words and where they
end, not the other turns or the role headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before a role, before its text and behind a turn.
OPEN, BODY, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(BODY))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(CLOSE))


def _pieces(turns: Column) -> Column:
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(_head(t), F.lit(False)), piece(_body(t), t["role"] == "assistant")
    )))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """``<pair_col>, n_shared, prompt, chosen, rejected`` for each pair in
    ``turns`` (``<pair_col>, side, turn, role, text``; side is ``chosen`` or
    ``rejected``).

    Turns are equal if role and text are. ``chosen`` and ``rejected`` are arrays
    of ``text, learn``; they are empty where a side ends with the prompt or is
    missing. Null roles and texts count as empty, repeated rows once, turns of
    one number come in order of role and text. Other columns are ignored."""
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda name: F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == name, said)))).alias(name)
    both = turns.groupBy(pair_col).agg(side("chosen"), side("rejected"))
    # One row's turns are one pair's, which its result row holds as well.
    same = F.zip_with(
        F.slice("chosen", F.lit(1), F.least(F.size("chosen"), F.size("rejected"))),
        F.slice("rejected", F.lit(1), F.least(F.size("chosen"), F.size("rejected"))),
        lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]),
    )
    first_other = F.array_position(same, False)
    shared = both.withColumn("n_shared", F.when(first_other > 0, first_other - 1).otherwise(F.size(same)).cast("int"))
    rest = lambda name: _pieces(F.slice(name, F.col("n_shared") + 1, F.size(name))).alias(name)
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_shared")), lambda t: F.concat(_head(t), _body(t))), "")
    return shared.select(pair_col, "n_shared", prompt.alias("prompt"), rest("chosen"), rest("rejected"))
