"""Audits of the landed line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusweave.plans import tables
from corpusweave.sources import lines as src

_LINE_TABLES = [
    ("doc_lines", tables.doc_lines, src.DOC_LINES_SCHEMA),
    ("text_lines", tables.text_lines, src.TEXT_LINES_SCHEMA),
    ("tf_lines", tables.tf_lines, src.SCORE_LINES_SCHEMA),
    ("idf_lines", tables.idf_lines, src.SCORE_LINES_SCHEMA),
]


def repeated_loads_of(table: DataFrame, table_name: str) -> DataFrame:
    """Lines stored in more than one row: ``n_rows`` and ``n_versions``, the
    number of distinct full rows (NULLs compare equal).

    The first aggregate groups whole rows, which both removes copies map-side
    and spreads a line with many copies over one row per version.
    """
    versions = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_line = versions.groupBy("file", "line_no").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_line.where(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"), "file", "line_no", "n_rows", "n_versions"
    )


def repeated_loads(spark: SparkSession, base: str) -> DataFrame:
    parts = [
        repeated_loads_of(src.read_table(spark, path(base), schema), name) for name, path, schema in _LINE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
