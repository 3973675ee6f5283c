"""A corpus made ready for training: five stages, each on what the last kept.

Documents in no recognisable language go, then all but one of equal texts and
of near copies, then documents that hold benchmark passages; the rest is
tokenised, and the tokens decoded again. Stages before the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusweave.llm import bpe, decontaminate, exact, language, simhash
from corpusweave.llm.queries import tokenizer_file
from corpusweave.plans.tables import table_path
from corpusweave.session import fresh_run_dir


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text in one, ``others``, so that
    no column is taken for one that a stage adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others")) if others else docs


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select([F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents whose language can be told. Where none is labelled to
    learn from, these are all that have a letter."""
    model = language.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.predict(model, "text")["language"] != language.UNDETERMINED)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the newest (largest id) of documents with equal texts."""
    return _restored(exact.exact_duplicates(_set_aside(docs), keep="largest").where("kept"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the least id of each group of near copies, and
    of several with that id the one whose text has the least hash."""
    text = F.xxhash64("text").alias("text_hash")
    found = simhash.near_duplicates(docs.select("doc_id", text, "text"), shingle=3, max_bits=2)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    stay = found.groupBy("component").agg(first).select("first.doc_id", "first.text_hash")
    same = docs["doc_id"].eqNullSafe(stay["doc_id"]) & (F.xxhash64(docs["text"]) == stay["text_hash"])
    return docs.join(stay, same, "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents of which less than a twentieth is benchmark text."""
    found = decontaminate.find_passages(_set_aside(docs), spark.read.parquet(table_path(folder, "benchmark")))
    return _restored(decontaminate.judged(found).where("not contaminated"), docs)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, the number of tokens, the ids as packed 32-bit numbers, and
    the text that they decode to."""
    tokens = bpe.round_trip_column("text", tokenizer_file("word_bpe_49k.json")).alias("tokens")
    ids = F.col("tokens.ids")
    return docs.select("doc_id", tokens).select("doc_id", (F.octet_length(ids) / 4).cast("bigint").alias("n_tokens"), ids.alias("token_ids"), F.col("tokens.decoded").alias("decoded"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenised documents of ``folder``. Each stage's result is a Parquet
    folder in the session's shared work folder, from which the next one reads."""
    docs, work = spark.read.parquet(table_path(folder, "documents")), fresh_run_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{n}")
        docs = spark.read.parquet(f"{work}/{n}")
    return docs
