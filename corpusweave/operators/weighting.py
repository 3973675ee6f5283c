"""Term weighting: word count, augmented TF, document frequency, IDF and the
ranked TF-IDF index of the best documents per term.

Design notes for large corpora:

* Aggregations on ``term`` use Spark's partial (map-side) aggregation, so a
  term found in most documents does not funnel its rows into one task.
* The top-k cut is a ``row_number`` window with ``rank <= k``, which Spark
  plans as a ``WindowGroupLimit`` both before and after the shuffle: each map
  task forwards at most k rows per term.
* Ranking happens before the IDF join, so only the k survivors per term are
  joined and multiplied.
* The corpus size N is a scalar subquery (computed once, inlined as a value),
  not a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusweave.operators.joins import lookup
from corpusweave.operators.text import DOC_KEY, counted_terms, max_term_count
from corpusweave.functions.text import tokens as tokens_expr


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of each token over all lines: ``term, n``. The whole line is
    split; no id is parsed. NULL lines have no tokens."""
    exploded = lines.select(F.explode(tokens_expr(text_col)).alias("term"))
    return exploded.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def tf_from_counts(counted: DataFrame) -> DataFrame:
    """``tf = 0.5 + 0.5 * n / max_n`` in double precision, in (0.5, 1]."""
    return counted.withColumn("tf", F.lit(0.5) + (F.lit(0.5) * F.col("n")) / F.col("max_n"))


def term_frequency(docs: DataFrame, text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
    """Augmented term frequency of each term in each document:
    ``term, *keys, tf``. Terms absent from a document get no row."""
    keys = DOC_KEY if keys is None else keys
    counted = max_term_count(counted_terms(docs, text_col, keys), keys)
    return tf_from_counts(counted).select("term", *keys, "tf")


def document_frequency(docs: DataFrame, text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
    """Number of documents holding each term: ``term, df``.

    Terms are made distinct inside each row first, so the shuffle carries
    one partial count per (map task, term).
    """
    exploded = docs.select(F.explode(F.array_distinct(tokens_expr(text_col))).alias("term"))
    return exploded.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def document_count(docs: DataFrame) -> Column:
    """The number of documents, as a scalar-subquery column."""
    return docs.agg(F.count(F.lit(1)).alias("n")).scalar()


def _checked_total(total_documents: int | Column | None, docs: DataFrame) -> Column:
    if total_documents is None:
        return document_count(docs)
    if isinstance(total_documents, int):
        if total_documents < 1:
            raise ValueError("the corpus size N must be at least 1")
        return F.lit(total_documents).cast("bigint")
    return total_documents


def idf_from_df(freq: DataFrame, total: Column) -> DataFrame:
    """``idf = ln(N / df)``, natural log, no smoothing. ``df = N`` gives 0 and
    ``df > N`` a negative value; both are kept."""
    return freq.withColumn("idf", F.log(total.cast("double") / F.col("df")))


def inverse_document_frequency(
    docs: DataFrame, total_documents: int | Column | None = None, text_col: str = "text"
) -> DataFrame:
    """``term, df, idf`` with N the caller's corpus size, or the number of
    documents when not given. An explicit N below 1 is rejected."""
    total = _checked_total(total_documents, docs)
    return idf_from_df(document_frequency(docs, text_col), total)


def collapse_idf(idf: DataFrame) -> DataFrame:
    """One IDF per term: the largest of its values, so duplicates never
    multiply TF rows."""
    return idf.groupBy("term").agg(F.max("idf").alias("idf"))


def idf_from_tf(tf: DataFrame, total_documents: int | Column | None = None) -> DataFrame:
    """``term, df, idf`` from saved TF rows, whose documents are their distinct
    ``doc_id`` values. Several rows of one term and document count once."""
    total = _checked_total(total_documents, tf.select("doc_id").distinct())
    return idf_from_df(tf.groupBy("term").agg(F.count_distinct("doc_id").alias("df")), total)


def _scored(joined: DataFrame) -> DataFrame:
    return joined.withColumn("idf", F.coalesce("idf", F.lit(0.0))).withColumn("tfidf", F.col("tf") * F.col("idf"))


def tfidf_join(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Left join of TF rows to their term's IDF; a term with no IDF scores 0.0.
    Adds ``idf`` and ``tfidf = tf * idf``. A term may be in most documents."""
    counted = tf.groupBy("term").agg(F.count("*").alias("n_rows"))
    return _scored(lookup(tf, counted.join(collapse_idf(idf), "term", "left"), "term", "n_rows").drop("n_rows"))


def score_ranked(ranked: DataFrame, idf: DataFrame) -> DataFrame:
    """As :func:`tfidf_join`, for the few best rows of each term."""
    return _scored(ranked.join(collapse_idf(idf), "term", "left"))


def top_docs_per_term(tf: DataFrame, k: int = 10, order_keys: list[str] | None = None) -> DataFrame:
    """The ``k`` highest-TF rows of each term with a 1-based ``rank``.

    Ties on tf are broken by ``order_keys`` ascending (default
    ``doc_id, file, line_no``), so the cut is deterministic.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order_keys = ["doc_id", "file", "line_no"] if order_keys is None else order_keys
    w = Window.partitionBy("term").orderBy(F.col("tf").desc(), *[F.col(c).asc() for c in order_keys])
    return tf.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def tfidf_top_docs(tf: DataFrame, idf: DataFrame, k: int = 10, order_keys: list[str] | None = None) -> DataFrame:
    """The ranked inverted index: per term its ``k`` best documents by tf,
    scored by ``tf * idf``. Ranking uses tf, never the product."""
    ranked = top_docs_per_term(tf, k, order_keys)
    return score_ranked(ranked, idf)


def union_scores(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """TF and IDF rows stacked into one tagged table:
    ``term, kind, doc_id, score, file, line_no`` (doc_id NULL for IDF)."""
    tf_part = tf.select(
        "term", F.lit("TF").alias("kind"), "doc_id", F.col("tf").alias("score"), "file", "line_no"
    )
    idf_part = idf.select(
        "term",
        F.lit("IDF").alias("kind"),
        F.lit(None).cast("bigint").alias("doc_id"),
        F.col("idf").alias("score"),
        "file",
        "line_no",
    )
    return tf_part.unionByName(idf_part)


def tfidf_matrix(docs: DataFrame, text_col: str = "text", keys: list[str] | None = None) -> DataFrame:
    """Every (document, term) weighted by TF-IDF with N = number of documents:
    ``*keys, term, tf, idf, tfidf``."""
    keys = DOC_KEY if keys is None else keys
    tf = term_frequency(docs, text_col, keys)
    # A term has as many TF rows as documents.
    idf = inverse_document_frequency(docs, None, text_col).select("term", "idf", "df")
    # There are far fewer terms than TF rows: hashed, they spare a sort of all rows.
    return lookup(tf, idf.hint("shuffle_hash"), "term", "df").select(*keys, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def keywords(docs: DataFrame, k: int = 10, text_col: str = "text", keys: list[str] | None = None,
             parts: int | None = None) -> DataFrame:
    """The ``k`` terms of each document with the highest TF-IDF, fewer if it has
    fewer: ``*keys, rank, term, tfidf``; ties by term. Here the product ranks,
    so a word that every document holds comes last however often it is used.

    With ``parts``, documents are ranked in so many parts, each sorted in memory."""
    keys = DOC_KEY if keys is None else keys
    best = Window.partitionBy(*keys).orderBy(F.desc("tfidf"), "term")
    weighted = tfidf_matrix(docs, text_col, keys)
    if parts:
        weighted = weighted.repartition(parts, *keys)
    ranked = weighted.withColumn("rank", F.row_number().over(best).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "term", "tfidf")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent terms: ``rank, term, n``; ties by term ascending."""
    ranked = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    return ranked.select(F.row_number().over(w).cast("bigint").alias("rank"), "term", "n")
