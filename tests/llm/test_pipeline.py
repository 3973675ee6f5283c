import os

import numpy as np
import pytest

import corpus_pipeline


def test_stages_keep_documents_and_their_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    strange = [(None, None, "en", "made up", 0), (-5, "12 34", "en", "made up", 5), (-6, "12 34", None, None, 5)]
    now = docs.unionByName(spark.createDataFrame(strange, docs.schema)).cache()
    first = now.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, now, folder).cache()
        assert after.columns == docs.columns, name
        assert after.exceptAll(now).count() == 0 and 0.7 * now.count() < after.count() <= now.count(), name
        if name == "near copies":
            assert stage(spark, after, folder).count() == after.count()
        now = after
    assert now.count() <= first - 3
    tokens = corpus_pipeline.STAGES[-1][1](spark, now, folder)
    assert tokens.count() == now.count() and tokens.where("n_tokens * 4 != octet_length(token_ids)").count() == 0


def test_columns_named_like_results_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.createDataFrame([(n, "some", f"Text number {n}, made up.", n, ["x"], -n) for n in range(5)], "doc_id long, kept string, text string, n_words long, items array<string>, component long")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        assert stage(spark, docs, folder).exceptAll(docs).count() == 0, name


def test_run(spark, data_dir):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).columns == ["doc_id", "n_tokens", "token_ids", "decoded"]


def test_documents_without_language_labels_stay(spark):
    texts = [(1, "Some words", None), (2, "12 34", None), (3, None, None), (4, "漢字", None), (5, "", "en")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_tokens_are_decoded(spark):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(corpus_pipeline.tokenizer_file("word_bpe_49k.json"))
    docs = spark.createDataFrame([(1, "Plain words, and more."), (2, ""), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in corpus_pipeline.tokenised(spark, docs, "").collect()}
    assert all(r.decoded == library.decode(np.frombuffer(r.token_ids, "<u4").tolist(), skip_special_tokens=False) for r in rows.values())
    assert "words" in rows[1].decoded and rows[2].decoded == rows[3].decoded == ""
