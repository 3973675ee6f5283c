"""Queries over the landed document lines (``doc_lines``).

Each function takes a session and a table folder and returns a lazy
DataFrame. Every valid line is a document keyed by ``(file, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusweave.functions.text import tokens as tokens_expr
from corpusweave.operators import text as textops
from corpusweave.operators import weighting as wt
from corpusweave.plans import tables
from corpusweave.sources import lines as src


def documents(spark: SparkSession, base: str) -> DataFrame:
    return src.documents(spark, tables.doc_lines(base))


def scan_documents_tsv(spark: SparkSession, base: str) -> DataFrame:
    """Typed ``(file, line_no, doc_id, text)`` rows of the lines that parse."""
    return documents(spark, base).select("file", "line_no", "doc_id", "text")


def doc_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine: every line that does not parse, with its reason."""
    return src.document_rejects(spark, tables.doc_lines(base))


def export_documents_tsv(spark: SparkSession, base: str) -> DataFrame:
    """Clean ``id<TAB>text`` lines: the id in plain decimal, the text verbatim."""
    docs = documents(spark, base)
    return docs.select(
        "file", "line_no", F.concat(F.col("doc_id").cast("string"), F.lit("\t"), F.col("text")).alias("value")
    )


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    return textops.tokenize(documents(spark, base))


def distinct_terms(spark: SparkSession, base: str) -> DataFrame:
    return textops.distinct_terms(documents(spark, base))


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    return textops.term_counts(documents(spark, base))


def max_term_count(spark: SparkSession, base: str) -> DataFrame:
    return textops.max_term_count(textops.counted_terms(documents(spark, base)))


def term_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``term, doc_id, file, line_no, tf`` for every valid line and distinct term."""
    return wt.term_frequency(documents(spark, base)).select("term", "doc_id", "file", "line_no", "tf")


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    return wt.document_frequency(documents(spark, base))


def inverse_document_frequency(spark: SparkSession, base: str, total_documents: int | None = None) -> DataFrame:
    return wt.inverse_document_frequency(documents(spark, base), total_documents)


def tfidf_index(spark: SparkSession, base: str, total_documents: int | None = None, k: int = 10) -> DataFrame:
    """The ranked inverted index: per term the ``k`` lines with the highest
    tf (ties by doc_id, file, line_no), scored by ``tf * ln(N / df)``."""
    docs = documents(spark, base)
    tf = wt.term_frequency(docs)
    idf = wt.inverse_document_frequency(docs, total_documents).select("term", "idf")
    ranked = wt.top_docs_per_term(tf, k)
    return wt.score_ranked(ranked, idf).select("term", "rank", "doc_id", "file", "line_no", "tf", "tfidf")


def tfidf_matrix(spark: SparkSession, base: str) -> DataFrame:
    return wt.tfidf_matrix(documents(spark, base)).select(
        "file", "line_no", "doc_id", "term", "tf", "idf", "tfidf"
    )


def shingle_counts(spark: SparkSession, base: str) -> DataFrame:
    return textops.shingle_counts(documents(spark, base), k=4)


def first_shingles(spark: SparkSession, base: str) -> DataFrame:
    return textops.first_shingles(documents(spark, base), k=4, n=10)


def shingle_sets(spark: SparkSession, base: str) -> DataFrame:
    return textops.word_shingles(documents(spark, base), k=4)


def repeated_doc_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids carried by two or more valid lines, with how many lines and
    distinct texts share each and when they landed."""
    docs = documents(spark, base)
    return (
        docs.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("text").alias("n_texts"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("n_lines") >= 2)
    )


def doc_lines_summary(spark: SparkSession, base: str) -> DataFrame:
    """A one-row health report of the document lines."""
    raw = src.read_doc_lines(spark, tables.doc_lines(base))
    parsed = src.parse_document_lines(src.distinct_lines(raw))
    n_rows = raw.agg(F.count(F.lit(1))).scalar()
    per_line = parsed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason") == "null", 1)).alias("n_null"),
        F.count(F.when(F.col("reason") == "no_text_field", 1)).alias("n_no_text_field"),
        F.count(F.when(F.col("reason") == "bad_id", 1)).alias("n_bad_id"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        F.sum(F.when(F.col("reason").isNull(), F.size(tokens_expr("text")))).alias("n_tokens"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("doc_id"))).alias("n_doc_ids"),
    )
    valid = src.valid(parsed)
    n_terms = valid.select(F.explode(F.array_distinct(tokens_expr("text"))).alias("term")).distinct().agg(
        F.count(F.lit(1))
    ).scalar()
    return per_line.select(
        n_rows.cast("bigint").alias("n_rows"),
        *[F.col(c).cast("bigint").alias(c) for c in ["n_lines", "n_null", "n_no_text_field", "n_bad_id", "n_valid"]],
        F.coalesce(F.col("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
        n_terms.cast("bigint").alias("n_terms"),
        F.col("n_doc_ids").cast("bigint").alias("n_doc_ids"),
    )
