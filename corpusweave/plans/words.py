"""Queries over the word-count lines (``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusweave.operators import weighting as wt
from corpusweave.plans import tables
from corpusweave.sources import lines as src


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """``term, n``: every token of every distinct line, counted."""
    return wt.word_count(src.word_lines(spark, tables.text_lines(base)))


def top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return wt.top_words(word_count(spark, base), k)
