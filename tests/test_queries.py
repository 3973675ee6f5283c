"""Queries over the landed tables compared with reference SQL and with the
laws their results obey."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from corpusweave.plans import audits, documents, oracle, scores, sets, words
from corpusweave.sources import lines as src
from corpusweave.plans import jobs
from corpusweave.sinks.publish import publish, read_quarantine
from corpusweave.sources import lines as src

TABLES = ["doc_lines", "text_lines", "tf_lines", "idf_lines", "set_members", "char_matrix", "lsh_configs",
          "hash_family"]


@pytest.fixture(scope="module")
def duck(small_tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_tables, t + '.parquet')}')")
    return con


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _duck_rows(con, sql, cols):
    return sorted(tuple(r) for r in con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall())


@pytest.mark.parametrize(
    "query, cols",
    [
        (documents.scan_documents_tsv, ["file", "line_no", "doc_id", "text"]),
        (documents.document_frequency, ["term", "df"]),
        (documents.term_frequency, ["term", "doc_id", "file", "line_no", "tf"]),
        (words.word_count, ["term", "n"]),
        (documents.doc_line_rejects, ["file", "line_no", "line", "reason"]),
        (sets.set_sizes, ["set_id", "n_rows", "n_null", "n_elements", "n_popular"]),
        (words.top_words, ["rank", "term", "n"]),
        (audits.repeated_loads, ["table_name", "file", "line_no", "n_rows", "n_versions"]),
        (sets.matrix_to_sets, ["set_id", "element"]),
        (sets.lsh_config_rejects, ["config_id", "r", "b", "reason"]),
        (sets.matrix_bad_cells, ["element", "set_id", "value"]),
        (scores.scan_tf_scores, ["file", "line_no", "term", "doc_id", "tf"]),
        (scores.scan_idf_scores, ["file", "line_no", "term", "idf"]),
        (scores.top_docs_per_term, ["term", "rank", "doc_id", "file", "line_no", "tf"]),
        (scores.tfidf_join, ["file", "line_no", "term", "doc_id", "tf", "idf", "tfidf"]),
        (scores.idf_conflicts, ["term", "n_lines", "n_values", "min_idf", "max_idf", "used_idf"]),
        (scores.tf_terms_without_idf, ["term", "n_tf_lines", "n_docs"]),
        (scores.tf_out_of_range, ["file", "line_no", "term", "doc_id", "tf"]),
    ],
)
def test_matches_reference_sql(spark, duck, small_tables, query, cols):
    name = {
        documents.scan_documents_tsv: "scan_documents_tsv",
        documents.document_frequency: "document_frequency",
        documents.term_frequency: "term_frequency_job",
        words.word_count: "word_count_job",
        documents.doc_line_rejects: "doc_line_rejects",
        sets.set_sizes: "set_sizes",
        words.top_words: "top_words",
        audits.repeated_loads: "repeated_loads",
        sets.matrix_to_sets: "matrix_to_sets",
        sets.lsh_config_rejects: "lsh_config_rejects",
        sets.matrix_bad_cells: "matrix_bad_cells",
        scores.scan_tf_scores: "scan_tf_scores",
        scores.scan_idf_scores: "scan_idf_scores",
        scores.top_docs_per_term: "top_docs_per_term",
        scores.tfidf_join: "tfidf_join",
        scores.idf_conflicts: "idf_conflicts",
        scores.tf_terms_without_idf: "tf_terms_without_idf",
        scores.tf_out_of_range: "tf_out_of_range",
    }[query]
    assert _rows(query(spark, small_tables), cols) == _duck_rows(duck, oracle.ORACLE_SQL[name], cols)


def test_rejects_and_valid_lines_partition_the_lines(spark, small_tables):
    valid = documents.scan_documents_tsv(spark, small_tables).select("file", "line_no")
    bad = documents.doc_line_rejects(spark, small_tables).select("file", "line_no")
    lines = src.read_doc_lines(spark, os.path.join(small_tables, "doc_lines.parquet")).select("file", "line_no").distinct()
    assert valid.count() + bad.count() == lines.count()
    assert valid.union(bad).distinct().count() == lines.count()


def test_index_laws(spark, small_tables):
    index = documents.tfidf_index(spark, small_tables)
    df = documents.document_frequency(spark, small_tables)
    per_term = index.groupBy("term").agg(F.count(F.lit(1)).alias("k"), F.max("rank").alias("top"))
    joined = per_term.join(df, "term", "right")
    assert joined.where(F.col("k") != F.least(F.col("df"), F.lit(10))).count() == 0
    assert joined.where(F.col("k") != F.col("top")).count() == 0
    tf = documents.term_frequency(spark, small_tables)
    assert tf.where((F.col("tf") <= 0.5) | (F.col("tf") > 1.0)).count() == 0
    best = tf.groupBy("file", "line_no").agg(F.max("tf").alias("m"))
    assert best.where(F.col("m") != 1.0).count() == 0


def test_saved_score_lines_partition(spark, small_tables):
    for parse, path in [(src.parse_tf_lines, "tf_lines"), (src.parse_idf_lines, "idf_lines")]:
        lines = src.distinct_lines(src.read_score_lines(spark, os.path.join(small_tables, path + ".parquet")))
        parsed = parse(lines)
        assert src.valid(parsed).count() + src.rejects(parsed).count() == lines.count()
    joined = scores.tfidf_join(spark, small_tables)
    assert joined.count() == scores.scan_tf_scores(spark, small_tables).count()


def test_job_publishes_once_and_refuses_existing_output(spark, small_tables, tmp_path):
    out = str(tmp_path / "idf")
    table = jobs.run_inverse_document_frequency(spark, os.path.join(small_tables, "doc_lines.parquet"), out)
    assert table.count() == documents.document_frequency(spark, small_tables).count()
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) == 3
    seen = set()
    for p in parts:
        terms = [line.split("\t")[0] for line in open(os.path.join(out, p), encoding="utf-8").read().split("\n") if line]
        assert terms == sorted(terms, key=lambda t: t.encode("utf-8"))
        assert not (seen & set(terms))
        seen |= set(terms)
    assert read_quarantine(spark, out).count() == documents.doc_line_rejects(spark, small_tables).count()
    with pytest.raises(FileExistsError):
        jobs.run_inverse_document_frequency(spark, os.path.join(small_tables, "doc_lines.parquet"), out)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_exported_lines_read_back_as_the_same_documents(spark, data_dir, tmp_path, scale):
    folder, out = os.path.join(data_dir, scale), str(tmp_path / "export")
    jobs.run_export_documents(spark, os.path.join(folder, "doc_lines.parquet"), out)
    lines = spark.read.option("lineSep", "\n").text(out).select(
        F.lit("export").alias("file"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
    parsed = src.parse_document_lines(lines)
    assert src.rejects(parsed).count() == 0
    back = src.valid(parsed).select("doc_id", "text")
    want = documents.scan_documents_tsv(spark, folder).select("doc_id", "text")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_word_count_files_hold_every_term(spark, data_dir, tmp_path):
    out = str(tmp_path / "words")
    table = jobs.run_word_count(spark, os.path.join(data_dir, "sf0.01", "text_lines.parquet"), out)
    lines = [r.value.rpartition("\t") for r in spark.read.option("lineSep", "\n").text(out).collect()]
    assert sorted((term, int(n)) for term, _, n in lines) == sorted((r.term, r.n) for r in table.collect())
    assert any("\t" in term for term, _, _ in lines)


@pytest.mark.parametrize("value", [None, "two\nlines"])
def test_a_row_that_no_line_can_hold_stops_the_job(spark, tmp_path, value):
    out = str(tmp_path / "broken")
    with pytest.raises(Exception, match="line feed"):
        publish(spark, out, spark.createDataFrame([(value,)], "term string"), ["term"])
    assert not os.path.exists(out)


def test_publish_leaves_nothing_when_a_write_fails(spark, tmp_path):
    out = str(tmp_path / "broken")
    bad = spark.range(3).select(F.raise_error(F.lit("stop")).alias("x"))
    with pytest.raises(Exception):
        publish(spark, out, bad)
    assert not os.path.exists(out)
