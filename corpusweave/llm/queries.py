"""The corpus operators applied to whole tables of a folder.

Each function takes the session and a folder of ``<table>.parquet`` datasets and
returns one row per row of its main table, with digests in place of long values.
Files of public tokenizers are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusweave.llm import bpe, decontaminate, exact, html, language, minmax, packing, phrases, preferences, quality, sharding, simhash, turntrie
from corpusweave.plans.tables import table_path
from corpusweave.session import fresh_run_dir, saved

#: The least score of a text that counts as good.
GOOD = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int) -> Column:
    """The fold that a document's id puts it in, for hold-out tests."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of at most 128 MB of text: ``doc_id, shard_id, n_bytes``."""
    return sharding.assign_shards(_table(spark, folder, "documents")).select("doc_id", "shard_id", "n_bytes")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, of which the newest row (the largest id) stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact.exact_duplicates(docs, keep="largest").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = _table(spark, folder, "pages").select("page_id", "url", html.main_text_column("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.judged(decontaminate.find_passages(docs, _table(spark, folder, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def preference_examples(turns: DataFrame) -> DataFrame:
    """Prompt and masked completions of every pair of conversations."""
    return preferences.format_preferences(turns)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's tokens and decoded text."""
    tokens = bpe.round_trip_column("text", tokenizer_file("word_bpe_49k.json"))
    return _table(spark, folder, "documents").select("doc_id", tokens.alias("tokens")).select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, learnt from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    learnt = docs.where(_fold(5) != 0)
    labels = _table(spark, folder, "labels").where((_fold(5) != 0) & F.col("quality").isNotNull()).select("doc_id", "quality")
    prior = labels.agg(F.avg("quality")).first()[0] or 0.5
    # Ids are chosen before texts are touched: so few that every task can have them.
    trusted = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(quality.POSITIVES)
    good = learnt.join(F.broadcast(trusted), "doc_id", "left_semi")
    model = quality.train(good, learnt, prior)
    scored = docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), quality.score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' tokens to packed files and reads them back."""
    files = fresh_run_dir(spark, "token-files")
    encoder = packing.library_encoder(tokenizer_file("byte_bpe_50k.json"))
    written = saved(packing.write_token_files(_table(spark, folder, "documents"), files, encoder))
    return packing.read_token_files(written, files)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(_fold(3) != 1))
    found = docs.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), language.predict(model, "text").alias("is"))
    return found.select("doc_id", "held_out", F.col("is.language").alias("lang_pred"), "is.score", "is.ambiguous")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles, of which
    the one with the least id stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = minmax.near_duplicates(docs, shingle=5, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def conversation_beginnings(turns: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations and what sharing it saves."""
    return turntrie.conversation_trie(turns)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most
    strictly."""
    return phrases.collocations(_table(spark, folder, "documents"))
