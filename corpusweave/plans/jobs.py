"""Batch jobs: compute a result, quarantine malformed input, and publish the
outputs atomically (see :mod:`corpusweave.sinks.publish`).

Each ``run_*`` function takes explicit input and output paths. The functions
named after a job take a table folder, publish into a fresh run folder under
the session's shared checkpoint folder, and return the published table, so
what is returned is exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusweave.operators import text as textops
from corpusweave.operators import weighting as wt
from corpusweave.plans import sets as setplans
from corpusweave.plans import similarity as simplans
from corpusweave.plans import tables
from corpusweave.session import fresh_run_dir
from corpusweave.sinks.publish import publish, read_table
from corpusweave.sources import lines as src

INDEX_SHARDS = 3


# -- document lines ----------------------------------------------------------------


def run_term_frequency(spark: SparkSession, doc_lines_path: str, output_path: str) -> DataFrame:
    """TF table of every valid line; ``term<TAB>doc_id<TAB>tf`` lines."""
    parsed = src.parsed_documents(spark, doc_lines_path)
    tf = wt.term_frequency(src.valid(parsed)).select("term", "doc_id", "file", "line_no", "tf")
    publish(spark, output_path, tf, ["term", "doc_id", "tf"], quarantine=src.rejects(parsed))
    return read_table(spark, output_path)


def run_inverse_document_frequency(
    spark: SparkSession, doc_lines_path: str, output_path: str, total_documents: int | None = None
) -> DataFrame:
    """``term<TAB>idf`` lines in 3 part files, each sorted by term."""
    parsed = src.parsed_documents(spark, doc_lines_path)
    idf = wt.inverse_document_frequency(src.valid(parsed), total_documents)
    publish(
        spark, output_path, idf, ["term", "idf"], shards=INDEX_SHARDS, shard_key=["term"], sort_within=["term"],
        quarantine=src.rejects(parsed),
    )
    return read_table(spark, output_path)


def run_tfidf_index(
    spark: SparkSession, doc_lines_path: str, output_path: str, total_documents: int | None = None, k: int = 10
) -> DataFrame:
    """The ranked inverted index; ``term<TAB>doc_id<TAB>tfidf`` lines in 3
    files, each term in one file, sorted by term then rank."""
    parsed = src.parsed_documents(spark, doc_lines_path)
    docs = src.valid(parsed)
    idf = wt.inverse_document_frequency(docs, total_documents).select("term", "idf")
    ranked = wt.top_docs_per_term(wt.term_frequency(docs), k)
    index = wt.score_ranked(ranked, idf).select("term", "rank", "doc_id", "file", "line_no", "tf", "tfidf")
    publish(
        spark, output_path, index, ["term", "doc_id", "tfidf"], shards=INDEX_SHARDS, shard_key=["term"],
        sort_within=["term", "rank"], quarantine=src.rejects(parsed),
    )
    return read_table(spark, output_path)


def run_export_documents(spark: SparkSession, doc_lines_path: str, output_path: str) -> DataFrame:
    """Valid lines rewritten as clean ``id<TAB>text`` lines.

    A line whose text is empty or ends in a carriage return gets a spare third
    field, ``x``. Readers ignore it; without it they would reject the line or
    drop the carriage return."""
    parsed = src.parsed_documents(spark, doc_lines_path)
    spare = F.when((F.col("text") == "") | F.col("text").endswith("\r"), "\tx").otherwise("")
    value = F.concat(F.col("doc_id").cast("string"), F.lit("\t"), F.col("text"), spare)
    docs = src.valid(parsed).select("file", "line_no", value.alias("value"))
    publish(spark, output_path, docs, ["value"], quarantine=src.rejects(parsed))
    return read_table(spark, output_path)


def run_doc_line_rejects(spark: SparkSession, doc_lines_path: str, output_path: str) -> DataFrame:
    """The quarantine table of the document jobs."""
    publish(spark, output_path, src.rejects(src.parsed_documents(spark, doc_lines_path)))
    return read_table(spark, output_path)


def run_shingle_sets(spark: SparkSession, doc_lines_path: str, output_path: str, k: int = 4) -> DataFrame:
    parsed = src.parsed_documents(spark, doc_lines_path)
    shingles = textops.word_shingles(src.valid(parsed), k)
    publish(spark, output_path, shingles, quarantine=src.rejects(parsed))
    return read_table(spark, output_path)


def run_minhash_signatures(spark: SparkSession, doc_lines_path: str, hash_family_path: str, output_path: str,
                           n_functions: int = simplans.SIGNATURE_SIZE) -> DataFrame:
    parsed = src.parsed_documents(spark, doc_lines_path)
    family = simplans.HashFamily.from_table(spark.read.parquet(hash_family_path), n_functions)
    sigs = simplans.line_signatures(simplans.line_shingle_sets(src.valid(parsed)), family)
    out = sigs.select("key.file", "key.line_no", "key.doc_id", "signature")
    publish(spark, output_path, out, quarantine=src.rejects(parsed))
    return read_table(spark, output_path)


def run_similar_documents(spark: SparkSession, doc_lines_path: str, hash_family_path: str,
                          output_path: str) -> DataFrame:
    parsed = src.parsed_documents(spark, doc_lines_path)
    r, b = simplans.ROWS_PER_BAND, simplans.BANDS
    family = simplans.HashFamily.from_table(spark.read.parquet(hash_family_path), r * b)
    pairs = simplans.similar_pairs(simplans.distinct_sets(src.valid(parsed)), family, r, b)
    publish(spark, output_path, simplans.flatten_pairs(pairs, "jaccard"), quarantine=src.rejects(parsed))
    return read_table(spark, output_path)


# -- saved scores and word lines -----------------------------------------------------


def run_tfidf_join(spark: SparkSession, tf_lines_path: str, idf_lines_path: str, output_path: str,
                   k: int = 10) -> DataFrame:
    """Saved TF and IDF lines joined into the ranked index."""
    tf_parsed = src.parse_tf_lines(src.distinct_lines(src.read_score_lines(spark, tf_lines_path)))
    idf_parsed = src.parse_idf_lines(src.read_score_lines(spark, idf_lines_path))
    tf = src.valid(tf_parsed).select("file", "line_no", "term", "doc_id", "tf")
    idf = src.valid(idf_parsed).select("term", "idf")
    index = wt.tfidf_top_docs(tf, idf, k).select("term", "rank", "doc_id", "tf", "tfidf")
    bad = src.rejects(tf_parsed).withColumn("table_name", F.lit("tf_lines")).unionByName(
        src.rejects(idf_parsed).withColumn("table_name", F.lit("idf_lines"))
    )
    publish(
        spark, output_path, index, ["term", "doc_id", "tfidf"], shards=INDEX_SHARDS, shard_key=["term"],
        sort_within=["term", "rank"], quarantine=bad,
    )
    return read_table(spark, output_path)


def run_word_count(spark: SparkSession, text_lines_path: str, output_path: str, text_files: bool = False) -> DataFrame:
    """``term<TAB>n`` lines in 3 part files. ``text_files=True`` reads every
    text file under the input path instead of a landed line table."""
    if text_files:
        lines = src.scan_text_lines(spark, text_lines_path).select(src.strip_one_cr(F.col("value")).alias("value"))
    else:
        lines = src.word_lines(spark, text_lines_path)
    counts = wt.word_count(lines)
    publish(spark, output_path, counts, ["term", "n"], shards=INDEX_SHARDS, shard_key=["term"], sort_within=["term"])
    return read_table(spark, output_path)


def run_quarantine(spark: SparkSession, output_path: str, rejects: DataFrame) -> DataFrame:
    publish(spark, output_path, rejects)
    return read_table(spark, output_path)


# -- jobs bound to a table folder ------------------------------------------------------


def term_frequency_job(spark: SparkSession, base: str) -> DataFrame:
    return run_term_frequency(spark, tables.doc_lines(base), fresh_run_dir(spark, "term_frequency"))


def inverse_document_frequency_job(spark: SparkSession, base: str) -> DataFrame:
    return run_inverse_document_frequency(spark, tables.doc_lines(base), fresh_run_dir(spark, "idf"))


def tfidf_index_job(spark: SparkSession, base: str) -> DataFrame:
    return run_tfidf_index(spark, tables.doc_lines(base), fresh_run_dir(spark, "tfidf_index"))


def export_documents_tsv_job(spark: SparkSession, base: str) -> DataFrame:
    return run_export_documents(spark, tables.doc_lines(base), fresh_run_dir(spark, "export_documents"))


def doc_line_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return run_doc_line_rejects(spark, tables.doc_lines(base), fresh_run_dir(spark, "doc_line_rejects"))


def tf_line_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return run_quarantine(spark, fresh_run_dir(spark, "tf_line_rejects"), src.tf_rejects(spark, tables.tf_lines(base)))


def idf_line_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return run_quarantine(spark, fresh_run_dir(spark, "idf_line_rejects"), src.idf_rejects(spark, tables.idf_lines(base)))


def shingle_sets_job(spark: SparkSession, base: str) -> DataFrame:
    return run_shingle_sets(spark, tables.doc_lines(base), fresh_run_dir(spark, "shingle_sets"))


def minhash_signature_job(spark: SparkSession, base: str) -> DataFrame:
    return run_minhash_signatures(
        spark, tables.doc_lines(base), tables.hash_family(base), fresh_run_dir(spark, "minhash_signatures")
    )


def similar_documents_job(spark: SparkSession, base: str) -> DataFrame:
    return run_similar_documents(
        spark, tables.doc_lines(base), tables.hash_family(base), fresh_run_dir(spark, "similar_documents")
    )


def tfidf_join_job(spark: SparkSession, base: str) -> DataFrame:
    return run_tfidf_join(spark, tables.tf_lines(base), tables.idf_lines(base), fresh_run_dir(spark, "tfidf_join"))


def word_count_job(spark: SparkSession, base: str) -> DataFrame:
    return run_word_count(spark, tables.text_lines(base), fresh_run_dir(spark, "word_count"))


def set_similarity_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_run_dir(spark, "set_similarity")
    publish(spark, out, setplans.set_similarity(spark, base))
    return read_table(spark, out)


def set_lsh_similar_pairs_job(spark: SparkSession, base: str) -> DataFrame:
    out = fresh_run_dir(spark, "set_lsh_similar_pairs")
    publish(spark, out, setplans.set_lsh_similar_pairs(spark, base))
    return read_table(spark, out)


def matrix_minhash_job(spark: SparkSession, base: str) -> DataFrame:
    """Publishes the pair table with the signature matrix beside it
    (``_signatures``: one row per set and hash_id)."""
    out = fresh_run_dir(spark, "matrix_minhash")
    publish(
        spark, out, setplans.matrix_minhash(spark, base),
        extra_tables={"signatures": setplans.matrix_signature_rows(spark, base)},
    )
    return read_table(spark, out)
