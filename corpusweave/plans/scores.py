"""Queries over saved TF and IDF lines (``tf_lines``, ``idf_lines``): typed
scans, quarantines, the TF-IDF join and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusweave.operators import weighting as wt
from corpusweave.plans import tables
from corpusweave.sources import lines as src


def scan_tf_scores(spark: SparkSession, base: str) -> DataFrame:
    return src.tf_scores(spark, tables.tf_lines(base))


def tf_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return src.tf_rejects(spark, tables.tf_lines(base))


def scan_idf_scores(spark: SparkSession, base: str) -> DataFrame:
    return src.idf_scores(spark, tables.idf_lines(base))


def idf_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return src.idf_rejects(spark, tables.idf_lines(base))


def tfidf_join(spark: SparkSession, base: str) -> DataFrame:
    """Every valid TF line scored by the largest valid IDF of its term (0.0
    when none), with no cut."""
    joined = wt.tfidf_join(scan_tf_scores(spark, base), scan_idf_scores(spark, base).select("term", "idf"))
    return joined.select("file", "line_no", "term", "doc_id", "tf", "idf", "tfidf")


def top_docs_per_term(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    ranked = wt.top_docs_per_term(scan_tf_scores(spark, base), k)
    return ranked.select("term", "rank", "doc_id", "file", "line_no", "tf")


def tfidf_top_docs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The index from saved files: per term its k best TF lines scored by
    ``tf * idf``."""
    ranked = wt.tfidf_top_docs(scan_tf_scores(spark, base), scan_idf_scores(spark, base).select("term", "idf"), k)
    return ranked.select("term", "rank", "doc_id", "file", "line_no", "tf", "tfidf")


def union_scores(spark: SparkSession, base: str) -> DataFrame:
    return wt.union_scores(scan_tf_scores(spark, base), scan_idf_scores(spark, base))


def tf_terms_without_idf(spark: SparkSession, base: str) -> DataFrame:
    """TF terms with no valid IDF line, which the join scores as zero."""
    terms = scan_tf_scores(spark, base).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_tf_lines"), F.count_distinct("doc_id").alias("n_docs")
    )
    return terms.join(scan_idf_scores(spark, base).select("term"), "term", "left_anti")


def idf_from_saved_tf(spark: SparkSession, base: str, total_documents: int | None = None) -> DataFrame:
    """Document frequency and IDF worked out again from the saved TF lines,
    beside the saved IDF that the join uses: shows where the two files drifted
    apart. Terms of only one of them have NULL for what the other would give."""
    computed = wt.idf_from_tf(scan_tf_scores(spark, base), total_documents)
    used = wt.collapse_idf(scan_idf_scores(spark, base)).withColumnRenamed("idf", "saved_idf")
    both = computed.join(used, "term", "full").withColumn("df", F.coalesce("df", F.lit(0).cast("bigint")))
    return both.select("term", "df", "idf", "saved_idf", (F.col("saved_idf") - F.col("idf")).alias("difference"))


def idf_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Terms with two or more valid IDF lines and the value the join uses."""
    idf = scan_idf_scores(spark, base)
    return (
        idf.groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("idf").alias("n_values"),
            F.min("idf").alias("min_idf"),
            F.max("idf").alias("max_idf"),
        )
        .where(F.col("n_lines") >= 2)
        .withColumn("used_idf", F.col("max_idf"))
    )


def tf_out_of_range(spark: SparkSession, base: str) -> DataFrame:
    """Valid TF lines whose tf the augmented formula cannot produce."""
    tf = scan_tf_scores(spark, base)
    finite = ~F.isnan("tf") & (F.abs("tf") != F.lit(float("inf")))
    return tf.where((F.col("tf") <= 0.5) | (F.col("tf") > 1.0) | ~finite)
