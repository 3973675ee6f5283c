"""Near-duplicate queries over the small landed tables, checked against exact
pair similarity."""

import pytest

from corpusweave.plans import documents, sketches

KEYS = ["file_a", "line_no_a", "file_b", "line_no_b"]
THRESHOLD = (1 - 0.5 ** (1 / 10)) ** (1 / 3)


def test_vocabulary_estimate_within_two_percent(spark, small_tables):
    est = sketches.approx_vocabulary_size(spark, small_tables).first()[0]
    exact = documents.doc_lines_summary(spark, small_tables).first()["n_terms"]
    assert abs(est - exact) <= 0.02 * exact
