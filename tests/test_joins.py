"""Joins on frequent keys and pairs among many copies, against plain Python."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpusweave.functions.hashing import HashFamily
from corpusweave.operators import joins
from corpusweave.operators import weighting as wt


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lookup_deals_out_a_frequent_key(spark, no_broadcast):
    # Key 0 has a third of all rows; 2000 others have one each; key 5 has no value.
    rows = spark.range(3000).select("id", F.when(F.col("id") < 1000, 0).otherwise(F.col("id")).alias("k"))
    values = rows.groupBy("k").agg(F.count("*").alias("n")).withColumn("v", F.col("k") * 2)
    got = joins.lookup(rows.unionByName(spark.createDataFrame([(-1, -5)], "id long, k long")), values, "k", "n")
    tasks = Counter(r.task for r in got.select("*", F.spark_partition_id().alias("task")).collect() if r.k == 0)
    assert len(tasks) == 8 and max(tasks.values()) < 300
    want = {(i, 0 if i < 1000 else i, 1000 if i < 1000 else 1, 0 if i < 1000 else 2 * i) for i in range(3000)}
    assert {tuple(r) for r in got.collect()} == want | {(-1, -5, None, None)}
    assert got.count() == 3001


def test_term_in_every_document_is_scored(spark, no_broadcast):
    tf = spark.range(1500).select(F.explode(F.array(F.lit("the"), F.concat(F.lit("w"), "id"))).alias("term"), F.col("id").alias("doc_id"), F.lit(0.5).alias("tf"))
    idf = spark.createDataFrame([("the", 0.25), ("the", 0.5), ("w7", 4.0), ("unused", 1.0)], "term string, idf double")
    joined = wt.tfidf_join(tf, idf)
    got = {(r.term, r.doc_id): r.tfidf for r in joined.collect()}
    assert joined.columns == ["term", "doc_id", "tf", "idf", "tfidf"] and len(got) == 3000
    assert all(got["the", d] == 0.25 and got[f"w{d}", d] == (2.0 if d == 7 else 0.0) for d in range(1500))


def test_pairs_of_copies_cover_every_copy_once(spark):
    content = {k: "a" for k in range(11)} | {20: "b", 21: "b", 30: "c", 40: "d"}
    rows = spark.createDataFrame(list(content.items()), "key long, text string")
    copies = joins.find_copies(rows, "key", F.col("text"))
    firsts = {"a": 0, "b": 20, "c": 30, "d": 40}
    assert {tuple(r) for r in copies.collect()} == {(k, firsts[t], list(content.values()).count(t)) for k, t in content.items()}
    pairs = spark.createDataFrame([(0, 0, "aa"), (0, 20, "ab"), (20, 30, "bc")], "key_a long, key_b long, what string")
    got = [tuple(r) for r in joins.pairs_of_copies(pairs, copies, "key", block=3).collect()]
    linked = {"aa", "ab", "bc"}
    want = [(a, b, content[a] + content[b]) for a, b in itertools.combinations(sorted(content), 2) if content[a] + content[b] in linked]
    assert sorted(got) == want
