"""Ranked retrieval over TF-IDF weights.

Words that most documents hold tell little about a subject, but joining on them
pairs nearly everything with everything. The search bounds what such words can
add to a score, and leaves them out of the join where that is too little to
matter. Results are exact: the bounds only rule out what can't be in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusweave.session import saved

#: Scores are compared after rounding to this many decimals.
DECIMALS = 9
#: More than rounding can change.
MARGIN = 1e-8


def _best(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each search. Spark keeps at most ``k`` of a
    search in each task before it brings them together."""
    order = Window.partitionBy("search").orderBy(F.desc("score"), "doc")
    return scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k)


def best_matches(weights: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """``search, rank, doc, score``: for each search the ``k`` documents with
    the highest sum of the weights of its terms, ties by ``doc``.

    ``weights`` has ``doc, term, weight`` and ``most``, the highest weight that
    the term has in any document; ``searches`` has ``search, term``, each once.

    The rarest terms, which hold half of a search's possible score, are scored
    first. The k-th best of these scores is a floor: documents that hold only
    terms that can't reach it together, the commonest ones, are never joined."""
    limits = weights.groupBy("term").agg(F.max("most").alias("most"))
    asked = searches.join(limits, "term")
    common_first = Window.partitionBy("search").orderBy("most", "term")
    asked = saved(asked.withColumn("upto", F.sum("most").over(common_first)).withColumn("total", F.sum("most").over(Window.partitionBy("search"))))
    score = F.round(F.sum("weight"), DECIMALS).alias("score")

    rare = asked.where("2 * upto > total").select("search", "term")
    first = _best(weights.join(rare, "term").groupBy("search", "doc").agg(score), k)
    floors = first.where(F.col("rank") == k).select("search", F.col("score").alias("floor"))
    needed = asked.join(floors, "search", "left").where(F.col("upto") >= F.coalesce("floor", F.lit(0.0)) - MARGIN)
    found = weights.join(needed.select("search", "term"), "term").select("search", "doc").distinct()

    held = found.join(weights, "doc").join(asked.select("search", "term"), ["search", "term"])
    return _best(held.groupBy("search", "doc").agg(score), k).select("search", "rank", "doc", "score")
