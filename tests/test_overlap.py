"""Pairs of sets that share members, against plain Python."""

import itertools

import numpy as np
import pytest

from corpusweave.functions.hashing import HashFamily
from corpusweave.plans import sets
from corpusweave.sources import lines
from corpusweave.sources.lines import distinct_lines


def _docs(spark):
    # Invented lines: a notice on most of them, one text three times, one line of its own.
    texts = [f"this same notice stands here {n} then {n % 3} words follow" for n in range(30)]
    texts += [texts[4], texts[4], "nothing like any other line here", "too short"]
    return texts, spark.createDataFrame([("f", n, n, t) for n, t in enumerate(texts)], "file string, line_no long, doc_id long, text string")


def test_signatures_of_long_form_sets_are_not_joined_to_each_pair(spark, tmp_path):
    held = {n: {n % 7, 10 + n % 3, 100 + n} for n in range(40)} | {50: {999}}
    rows = [(k, e) for k, elements in held.items() for e in elements] * 2 + [(60, None), (None, 10)]
    spark.createDataFrame(rows, "set_id long, element long").write.parquet(f"{tmp_path}/set_members.parquet")
    family = [(i, 2 * i + 1, 7 * i, 1009) for i in range(256)]
    spark.createDataFrame(family, "hash_id long, a long, b long, m long").write.parquet(f"{tmp_path}/hash_family.parquet")
    found = sets.set_minhash_error(spark, str(tmp_path))
    signed = {k: [min((a * x + b) % m for x in e) for _, a, b, m in family] for k, e in held.items()}
    want = {}
    for a, b in itertools.combinations(held, 2):
        if held[a] & held[b]:
            jaccard, estimate = len(held[a] & held[b]) / len(held[a] | held[b]), sum(map(int.__eq__, signed[a], signed[b])) / 256
            want[a, b] = (jaccard, estimate, estimate - jaccard)
    assert {(r.id_a, r.id_b): (r.jaccard, r.estimate, r.error) for r in found.collect()} == want
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]


def test_lines_are_not_sorted_before_they_are_dealt_out(spark):
    rows = spark.createDataFrame([("f", 1, "a"), ("f", 1, "a"), ("f", 2, "a")], "file string, line_no long, line string")
    once = distinct_lines(rows)
    assert sorted(map(tuple, once.collect())) == [("f", 1, "a"), ("f", 2, "a")]
    plan = once._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert "Aggregate" not in plan.split("Exchange")[-1]


def test_more_lines_make_more_tasks_not_larger_ones(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "doc_lines.parquet")
    rows = [("f", n, f"{n}\tword {n}", None) for n in range(500)]
    spark.createDataFrame(rows, lines.DOC_LINES_SCHEMA).write.parquet(path)
    assert lines.parts_of(spark, path) is None
    monkeypatch.setattr(lines, "PART_BYTES", 500)
    docs = lines.documents(spark, path)
    assert docs.rdd.getNumPartitions() == lines.parts_of(spark, path) > 8
    assert sorted(r.doc_id for r in docs.collect()) == list(range(500))
