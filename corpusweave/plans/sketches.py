"""Approximate corpus statistics that avoid an exact distinct count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusweave.functions.text import tokens as tokens_expr
from corpusweave.plans.documents import documents

# HyperLogLog++ relative standard deviation: 0.5 %, so a 2 % error bound holds
# at four standard deviations.
VOCABULARY_RSD = 0.005

# Heavy terms hold at least this share of all tokens.
HEAVY_SHARE = 0.001


def approx_vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    """The number of distinct terms of the valid lines, estimated with a
    HyperLogLog++ sketch merged across tasks (a few kilobytes per task)."""
    terms = documents(spark, base).select(F.explode(tokens_expr("text")).alias("term"))
    return terms.agg(F.approx_count_distinct("term", VOCABULARY_RSD).cast("double").alias("n_terms_estimate"))


def approx_heavy_terms(spark: SparkSession, base: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Terms holding at least ``share`` of all tokens, with their counts.

    Counting uses map-side partial aggregation, so each task ships one count
    per term it saw; the counts reported are exact, which meets any error
    bound, and the cut is taken against the exact token total.
    """
    terms = documents(spark, base).select(F.explode(tokens_expr("text")).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_estimate"))
    total = counts.agg(F.sum("n_estimate")).scalar()
    return counts.where(F.col("n_estimate") >= total * F.lit(share))
