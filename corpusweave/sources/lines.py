"""Readers and parsers for landed line tables.

A landed line table stores raw text lines, one row per line, keyed by
``(file, line_no)``. Loaders may store a line more than once; such rows are
exact copies, so a line is deduplicated on its key before any parsing.

Parsing never fails a job: every line either parses into typed columns or
gets a ``reason`` and goes to a quarantine table. The valid and rejected rows
partition the distinct lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusweave.functions.numbers import parse_int64, parse_number
from corpusweave.functions.text import strip_one_cr, strip_trailing_tabs, tab_fields, with_value
from corpusweave.sinks.publish import stored

LINE_KEY = ["file", "line_no"]

#: Stored bytes of the lines that one task takes. It may have to sort all their
#: terms, which need about forty times as much memory.
PART_BYTES = 8 << 20

DOC_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SCORE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REJECT_SCHEMA = "file STRING, line_no BIGINT, line STRING, reason STRING"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet line table with an explicit schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def read_doc_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, DOC_LINES_SCHEMA)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TEXT_LINES_SCHEMA)


def read_score_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SCORE_LINES_SCHEMA)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``, with the file it came from.

    Text files carry no line numbers, so ``line_no`` is NULL and no line is
    deduplicated: each physical line counts once.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value"),
        )
    )


def parts_of(spark: SparkSession, path: str) -> int | None:
    """Into how many parts the lines at ``path`` are dealt, so that a task's
    memory doesn't grow with the table; None for so few that each core gets less."""
    parts = math.ceil(stored(spark, path)[1] / PART_BYTES)
    return parts if parts > spark.sparkContext.defaultParallelism else None


def distinct_lines(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per ``(file, line_no)``, dealt into ``parts`` if given.

    Rows sharing the key are copies, so any one of them stands for the line.
    Rows are dealt out by the key first: a task that reads a large file would
    otherwise sort all of its lines in memory, only to find few copies.
    """
    return lines.repartition(*([parts] if parts else []), *LINE_KEY).dropDuplicates(LINE_KEY)


def _clean(line: Column) -> Column:
    return strip_trailing_tabs(strip_one_cr(line))


def parse_document_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``id<TAB>text`` lines.

    Adds ``doc_id``, ``text`` and ``reason``. A line is valid when, after one
    trailing CR and all trailing tabs are dropped, it has at least two tab
    fields and the first is a signed 64-bit integer; ``text`` is the second
    field verbatim and later fields are ignored. ``reason`` is the first
    failing rule: ``null``, ``no_text_field`` or ``bad_id``.
    """
    parsed = with_value(lines, "_f", tab_fields(_clean(F.col(line_col))))
    doc_id = parse_int64(F.get(F.col("_f"), 0))
    reason = (
        F.when(F.col(line_col).isNull(), F.lit("null"))
        .when(F.size("_f") < 2, F.lit("no_text_field"))
        .when(doc_id.isNull(), F.lit("bad_id"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("doc_id", F.when(F.col("reason").isNull(), doc_id))
        .withColumn("text", F.when(F.col("reason").isNull(), F.get(F.col("_f"), 1)))
        .drop("_f")
    )


def parse_tf_lines(lines: DataFrame) -> DataFrame:
    """Parse saved ``term<TAB>doc_id<TAB>tf`` lines.

    Adds ``term``, ``doc_id``, ``tf`` and ``reason`` (``missing_field``,
    ``bad_id`` or ``bad_tf``). The term may be empty; fields after the third
    are ignored; tf values are kept as written, even above 1.
    """
    parsed = with_value(lines, "_f", tab_fields(_clean(F.col("line"))))
    doc_id = parse_int64(F.get(F.col("_f"), 1))
    tf = parse_number(F.get(F.col("_f"), 2))
    reason = (
        F.when(F.col("line").isNull() | (F.size("_f") < 3), F.lit("missing_field"))
        .when(doc_id.isNull(), F.lit("bad_id"))
        .when(tf.isNull(), F.lit("bad_tf"))
    )
    ok = F.col("reason").isNull()
    return (
        parsed.withColumn("reason", reason)
        .withColumn("term", F.when(ok, F.get(F.col("_f"), 0)))
        .withColumn("doc_id", F.when(ok, doc_id))
        .withColumn("tf", F.when(ok, tf))
        .drop("_f")
    )


def parse_idf_lines(lines: DataFrame) -> DataFrame:
    """Parse saved ``term<TAB>idf`` lines.

    Adds ``term``, ``idf`` and ``reason`` (``missing_field`` or ``bad_idf``).
    Zero, negative and repeated values are all kept.
    """
    parsed = with_value(lines, "_f", tab_fields(_clean(F.col("line"))))
    idf = parse_number(F.get(F.col("_f"), 1))
    reason = F.when(F.col("line").isNull() | (F.size("_f") < 2), F.lit("missing_field")).when(
        idf.isNull(), F.lit("bad_idf")
    )
    ok = F.col("reason").isNull()
    return (
        parsed.withColumn("reason", reason)
        .withColumn("term", F.when(ok, F.get(F.col("_f"), 0)))
        .withColumn("idf", F.when(ok, idf))
        .drop("_f")
    )


def utc_day(timestamp: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejects(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """The quarantine rows: ``file, line_no, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file", "line_no", F.col(line_col).alias("line"), "reason"
    )


def parsed_documents(spark: SparkSession, doc_lines_path: str) -> DataFrame:
    """All distinct document lines, parsed."""
    lines = distinct_lines(read_doc_lines(spark, doc_lines_path), parts_of(spark, doc_lines_path))
    return parse_document_lines(lines)


def documents(spark: SparkSession, doc_lines_path: str) -> DataFrame:
    """Valid document lines: ``file, line_no, doc_id, text, landed_at``."""
    return valid(parsed_documents(spark, doc_lines_path)).select("file", "line_no", "doc_id", "text", "landed_at")


def document_rejects(spark: SparkSession, doc_lines_path: str) -> DataFrame:
    return rejects(parsed_documents(spark, doc_lines_path))


def tf_scores(spark: SparkSession, tf_lines_path: str) -> DataFrame:
    """Valid saved TF lines: ``file, line_no, term, doc_id, tf``."""
    parsed = parse_tf_lines(distinct_lines(read_score_lines(spark, tf_lines_path)))
    return valid(parsed).select("file", "line_no", "term", "doc_id", "tf")


def tf_rejects(spark: SparkSession, tf_lines_path: str) -> DataFrame:
    return rejects(parse_tf_lines(distinct_lines(read_score_lines(spark, tf_lines_path))))


def idf_scores(spark: SparkSession, idf_lines_path: str) -> DataFrame:
    """Valid saved IDF lines: ``file, line_no, term, idf``.

    IDF line tables store each ``(file, line_no)`` once, so no deduplication
    shuffle is spent on them.
    """
    parsed = parse_idf_lines(read_score_lines(spark, idf_lines_path))
    return valid(parsed).select("file", "line_no", "term", "idf")


def idf_rejects(spark: SparkSession, idf_lines_path: str) -> DataFrame:
    return rejects(parse_idf_lines(read_score_lines(spark, idf_lines_path)))


def word_lines(spark: SparkSession, text_lines_path: str) -> DataFrame:
    """Distinct word-count lines with one trailing CR dropped: ``file, line_no, value``."""
    return distinct_lines(read_text_lines(spark, text_lines_path)).select(
        "file", "line_no", strip_one_cr(F.col("value")).alias("value")
    )
