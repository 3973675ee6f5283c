import math

import pytest

from corpusweave.operators import weighting as wt

SMALL = [(0, "hello hello world"), (1, "big data mining big data big program"), (2, "hadoop mapreduce hadoop file mining")]

# Expected (term, doc_id) -> (tf, idf, tfidf) for the three-document corpus with N = 3.
EXPECTED = {
    ("big", 1): (1.0, 1.0986122886681098, 1.0986122886681098),
    ("data", 1): (0.8333333333333333, 1.0986122886681098, 0.9155102405567581),
    ("file", 2): (0.75, 1.0986122886681098, 0.8239592165010823),
    ("hadoop", 2): (1.0, 1.0986122886681098, 1.0986122886681098),
    ("hello", 0): (1.0, 1.0986122886681098, 1.0986122886681098),
    ("mapreduce", 2): (0.75, 1.0986122886681098, 0.8239592165010823),
    ("mining", 2): (0.75, 0.4054651081081644, 0.3040988310811233),
    ("mining", 1): (0.6666666666666666, 0.4054651081081644, 0.27031007207210955),
    ("program", 1): (0.6666666666666666, 1.0986122886681098, 0.7324081924454064),
    ("world", 0): (0.75, 1.0986122886681098, 0.8239592165010823),
}


def _docs(spark, rows):
    return spark.createDataFrame(
        [(f"doc{i}.txt", 0, i, t) for i, t in rows], "file string, line_no bigint, doc_id bigint, text string"
    )


def test_small_corpus_tf_idf_tfidf(spark):
    docs = _docs(spark, SMALL)
    tf = wt.term_frequency(docs)
    got_tf = {(r.term, r.doc_id): r.tf for r in tf.collect()}
    assert got_tf == {k: v[0] for k, v in EXPECTED.items()}
    idf = wt.inverse_document_frequency(docs, 3).select("term", "idf")
    got_idf = {r.term: r.idf for r in idf.collect()}
    for (term, _), (_, want, _) in EXPECTED.items():
        assert math.isclose(got_idf[term], want, rel_tol=1e-12)
    index = wt.tfidf_top_docs(tf, idf, 10).collect()
    assert len(index) == len(EXPECTED)
    for r in index:
        assert math.isclose(r.tfidf, EXPECTED[(r.term, r.doc_id)][2], rel_tol=1e-12)
    # The default N is the number of documents.
    default = {r.term: r.idf for r in wt.inverse_document_frequency(docs).collect()}
    assert default == got_idf


def test_word_count_sums_to_tokens(spark):
    lines = spark.createDataFrame([(t,) for _, t in SMALL] + [(None,), ("",)], "value string")
    counts = {r.term: r.n for r in wt.word_count(lines).collect()}
    assert counts["big"] == 3 and counts["data"] == 2 and counts["program"] == 1 and counts[""] == 1
    assert sum(counts.values()) == 16


def test_explicit_n_below_one_is_rejected(spark):
    with pytest.raises(ValueError):
        wt.inverse_document_frequency(_docs(spark, SMALL), 0)


def _tf(spark, rows):
    return spark.createDataFrame(
        [(t, d, "f", d, tf) for t, d, tf in rows], "term string, doc_id bigint, file string, line_no bigint, tf double"
    )


def test_join_and_ranking_edge_cases(spark):
    rows = [("x", d, 1.0) for d in range(1, 13)]
    rows += [("zero", d, 0.5 + d / 32) for d in range(1, 13)]
    rows += [("neg", d, 0.5 + d / 32) for d in range(1, 13)]
    rows += [("orphan", 1, 0.75), ("twice", 1, 1.0)]
    idf = spark.createDataFrame(
        [("x", 2.0), ("zero", 0.0), ("neg", -1.0), ("unused", 3.0), ("twice", 1.0), ("twice", 2.0)], "term string, idf double"
    )
    out = wt.tfidf_top_docs(_tf(spark, rows), idf, 10).collect()
    by_term = {}
    for r in out:
        by_term.setdefault(r.term, []).append(r)
    assert sorted(r.doc_id for r in by_term["x"]) == list(range(1, 11))
    assert all(r.tfidf == 2.0 for r in by_term["x"])
    assert [r.doc_id for r in sorted(by_term["zero"], key=lambda r: r.rank)] == list(range(12, 2, -1))
    neg = sorted(by_term["neg"], key=lambda r: r.rank)
    assert neg[0].doc_id == 12 and neg[0].tfidf == -0.875
    assert [(r.doc_id, r.tfidf) for r in by_term["orphan"]] == [(1, 0.0)]
    assert "unused" not in by_term
    assert [(r.doc_id, r.tfidf) for r in by_term["twice"]] == [(1, 2.0)]


def test_repeated_ids_are_separate_documents(spark):
    docs = spark.createDataFrame(
        [("f", 0, 1, "a a b"), ("f", 1, 1, "b")], "file string, line_no bigint, doc_id bigint, text string"
    )
    tf = sorted((r.term, r.doc_id, r.tf) for r in wt.term_frequency(docs).collect())
    assert tf == [("a", 1, 1.0), ("b", 1, 0.75), ("b", 1, 1.0)]
    df = {r.term: r.df for r in wt.document_frequency(docs).collect()}
    assert df == {"a": 1, "b": 2}


def test_top_words_ties_by_term(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "term string, n bigint")
    got = [(r.rank, r.term, r.n) for r in wt.top_words(counts, 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


def test_idf_from_tf_counts_each_document_once(spark):
    tf = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 0.5), ("a", 2, 1.0), ("", 3, 1.0)], "term string, doc_id long, tf double")
    got = {r.term: (r.df, round(r.idf, 9)) for r in wt.idf_from_tf(tf).collect()}
    assert got == {"a": (2, round(math.log(3 / 2), 9)), "": (1, round(math.log(3), 9))}
    with pytest.raises(ValueError):
        wt.idf_from_tf(tf, 0)


def test_weights_are_not_sorted_to_find_their_terms(spark):
    docs = spark.createDataFrame([("f", n, n, f"same words {n}") for n in range(9)], "file string, line_no long, doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = wt.tfidf_matrix(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Join" in plan and "Sort [" not in plan
