"""Words that go together more often than chance would have it: two-word phrases,
and terms with a day of their own.

Both ask how surely two properties depend on each other, by the log-likelihood
ratio of the two-by-two table of how often each occurs with and without the
other. Unlike a plain ratio it doesn't favour what occurs only a few times.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusweave.functions.text import tokens
from corpusweave.operators.joins import lookup
from corpusweave.session import saved

#: The ratio that chance reaches once in a thousand times.
SURE = 10.83


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """``2 * sum(o * ln(o / e))`` over the four cells of a two-by-two table, to 6
    decimals: ``both`` cases with both properties, ``first`` and ``second`` with
    each of them, of ``total``. Empty cells add nothing."""
    neither = total - first - second + both
    cells = [
        (both, first, second),
        (first - both, first, total - second),
        (second - both, total - first, second),
        (neither, total - first, total - second),
    ]
    parts = [F.when(o > 0, o * F.log(o * total.cast("double") / (row.cast("double") * column))).otherwise(0.0) for o, row, column in cells]
    return F.round(2 * reduce(operator.add, parts), 6)


def phrases(docs: DataFrame, text_col: str = "text", least_n: int = 5, least_score: float = SURE) -> DataFrame:
    """``first, second, n, expected, score`` for every two neighbouring tokens
    that occur at least ``least_n`` times, more often than ``expected`` from how
    often each stands first and second, with a score of at least ``least_score``.

    A NULL text and one with a single token hold no pair. Pairs are counted in
    each task before they are brought together, and a token that starts or ends a
    large share of all pairs is dealt out over tasks."""
    words = docs.select(tokens(text_col).alias("words")).where(F.size("words") > 1)
    following = F.slice("words", F.lit(2), F.size("words") - 1)
    pair = F.explode(F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("first"), following.alias("second"))).alias("pair")
    counts = saved(words.select(pair).groupBy("pair.first", "pair.second").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    found = counts.where(F.col("n") >= least_n)
    for side in ("first", "second"):
        ends = counts.groupBy(side).agg(F.sum("n").alias(f"n_{side}"), F.count_if(F.col("n") >= least_n).alias(f"rows_{side}"))
        found = lookup(found, ends.where(F.col(f"rows_{side}") > 0), side, f"rows_{side}")
    expected = F.col("n_first").cast("double") * F.col("n_second") / F.col("total")
    scored = found.withColumn("total", total).withColumn("expected", expected).where(F.col("n") > F.col("expected"))
    scored = scored.withColumn("score", log_likelihood(F.col("n"), F.col("n_first"), F.col("n_second"), F.col("total")))
    return scored.where(F.col("score") >= least_score).select("first", "second", "n", "expected", "score")


def trending_terms(docs: DataFrame, text_col: str = "text", day_col: str = "day", k: int = 10) -> DataFrame:
    """``day, rank, term, n_lines, n_before, score``: for each day the ``k`` terms
    whose share of its documents most surely exceeds their share of all earlier
    ones; ties by term. ``n_lines`` and ``n_before`` count documents with the term.

    The first day has nothing to compare with and gives no row. Documents without
    a day count nowhere; those without text (NULL) hold no term."""
    dated = docs.where(F.col(day_col).isNotNull()).select(F.col(day_col).alias("day"), text_col)
    earlier = lambda window: window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row per calendar day: small however many documents there are.
    days = dated.groupBy("day").agg(F.count("*").alias("of_day")).withColumn("of_before", F.sum("of_day").over(earlier(Window)))
    held = dated.select("day", F.explode(F.array_distinct(tokens(text_col))).alias("term"))
    counts = held.groupBy("day", "term").agg(F.count("*").alias("n_lines"))
    before = F.coalesce(F.sum("n_lines").over(earlier(Window.partitionBy("term"))), F.lit(0))
    shares = counts.withColumn("n_before", before).join(F.broadcast(days.where("of_before > 0")), "day")
    risen = shares.where(F.col("n_lines") / F.col("of_day") > F.col("n_before") / F.col("of_before"))
    score = log_likelihood(F.col("n_lines"), F.col("of_day"), F.col("n_lines") + F.col("n_before"), F.col("of_day") + F.col("of_before"))
    order = Window.partitionBy("day").orderBy(F.desc("score"), "term")
    ranked = risen.withColumn("score", score).withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "term", "n_lines", "n_before", "score")
