"""Queries over small tables written for the test, against plain Python."""

import itertools

import pytest
from pyspark.sql import functions as F

from corpusweave.plans import documents, scores, sets
from corpusweave.sources import lines as src

TEXTS = {
    1: "a rose is a rose is a rose",
    2: "a rose is a rose is a flower",
    3: "Rose  rose a",  # two spaces: an empty token
    4: "is a rose is a thorn",
    5: "nothing like the others here",
}
SETTINGS = [(1, 3, 10), (2, 1, 1), (3, 0, 4), (4, 5, None), (5, 100, 3)]
FUNCTIONS = [(n, 2 * n + 1, n, 97) for n in range(256)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up lines, some of them stored twice and some malformed."""
    root = tmp_path_factory.mktemp("tables")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))

    lines = [("d", n, f"{n % 3}\t{text}") for n, text in TEXTS.items()]
    write("doc_lines", [(*r, None) for r in [*lines, lines[0], ("d", 9, "no number\ttext")]], "file string, line_no long, line string, landed_at timestamp")
    tf = [("t", 1, "rose\t7\t0.75"), ("t", 1, "rose\t7\t0.75"), ("t", 2, "rose\t8\t1\r"), ("t", 3, "\t+9\t6e-1\tmore"), ("t", 4, "rose\tx\t1")]
    write("tf_lines", tf, "file string, line_no long, line string")
    write("idf_lines", [("i", 1, "rose\t0.5"), ("i", 2, "rose\t0.25"), ("i", 3, "thorn")], "file string, line_no long, line string")
    write("lsh_configs", SETTINGS, "config_id long, r long, b long")
    write("hash_family", FUNCTIONS, "hash_id long, a long, b long, m long")
    write("char_matrix", [(0, 1, 0), (5, None, 1), (5, None, 1), (1 << 40, 0, 0)], "element long, S1 long, S2 long")
    return str(root)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_distinct_terms(spark, folder):
    want = sorted(("d", n, n % 3, term) for n, text in TEXTS.items() for term in set(text.split(" ")))
    assert _rows(documents.distinct_terms(spark, folder), "file", "line_no", "doc_id", "term") == want
    assert ("d", 3, 0, "") in want


def test_tfidf_matrix_weights_every_term(spark, folder):
    import math

    tokens = {n: text.split(" ") for n, text in TEXTS.items()}
    got = {(r.line_no, r.term): r.tfidf for r in documents.tfidf_matrix(spark, folder).collect()}
    want = {}
    for n, words in tokens.items():
        most = max(map(words.count, words))
        for term in set(words):
            df = sum(term in other for other in tokens.values())
            want[n, term] = (0.5 + 0.5 * words.count(term) / most) * math.log(len(tokens) / df)
    assert got == pytest.approx(want)


def test_repeated_doc_ids(spark, folder):
    got = documents.repeated_doc_ids(spark, folder).collect()
    assert sorted((r.doc_id, r.n_lines) for r in got) == [(1, 2), (2, 2)]


def test_union_scores_stacks_all_valid_lines(spark, folder):
    got = scores.union_scores(spark, folder)
    assert got.columns == ["term", "kind", "doc_id", "score", "file", "line_no"]
    assert {tuple(r) for r in got.collect()} == {
        ("rose", "TF", 7, 0.75, "t", 1), ("rose", "TF", 8, 1.0, "t", 2), ("", "TF", 9, 0.6, "t", 3),
        ("rose", "IDF", None, 0.5, "i", 1), ("rose", "IDF", None, 0.25, "i", 2),
    }
    assert got.count() == 5


def test_hash_elements_applies_every_function_once(spark, folder):
    want = sorted((e, h, (a * e + b) % m) for e in (0, 5, 1 << 40) for h, a, b, m in FUNCTIONS)
    assert _rows(sets.hash_elements(spark, folder), "element", "hash_id", "hash_value") == want


def test_text_files_are_read_line_by_line(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "one.txt").write_bytes(b"\xef\xbb\xbffirst\nsecond\r\n\r\nthird\rfourth")
    (tmp_path / "deep" / "two.txt").write_bytes("first\ncafé\t1\n".encode())
    (tmp_path / "empty.txt").write_bytes(b"")
    found = src.scan_text_lines(spark, str(tmp_path))
    got = sorted((r.file.rpartition("/")[2], r.value) for r in found.collect())
    assert got == [("one.txt", ""), ("one.txt", "first"), ("one.txt", "fourth"), ("one.txt", "second"), ("one.txt", "third"),
                   ("two.txt", "café\t1"), ("two.txt", "first")]
    assert found.where(F.col("line_no").isNotNull()).count() == 0
