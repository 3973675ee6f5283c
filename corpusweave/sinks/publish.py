"""Atomic publication of a job's outputs.

A job run writes everything into a fresh staging folder next to the output
path and then renames that folder into place in one step:

* the output path must not exist beforehand (the job refuses to overwrite);
* a run stopped before the rename leaves no output, so a rerun simply starts
  again and ends with exactly one complete output;
* the staging folder of a stopped run is never read and never reused.

Layout of a published output folder::

    <output>/part-*        headerless, unquoted tab-separated lines
    <output>/_table/       the full result as Parquet
    <output>/_quarantine/  rejected input lines as Parquet (if any)

Text readers skip paths starting with ``_``, so reading ``<output>`` as text
yields exactly the tab-separated lines.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def stored(spark: SparkSession, path: str) -> tuple[int, int]:
    """The number of files at ``path`` and their bytes."""
    fs, hpath = _fs_and_path(spark, path)
    found = fs.getContentSummary(hpath)
    return found.getFileCount(), found.getLength()


def tsv_line(*cols: str) -> Column:
    """Fields joined by tabs, with no quoting or escaping. A line ends at a line
    feed only, so tabs and carriage returns in a field are written as they are;
    a NULL or a line feed fails the write, as no line could hold the row."""
    fields = [F.col(c).cast("string") for c in cols]
    broken = reduce(lambda a, b: a | b, [f.isNull() | f.contains("\n") for f in fields])
    failure = F.raise_error(F.lit("a row with a NULL or a line feed can't be written as a line of text"))
    return F.when(broken, failure.cast("string")).otherwise(F.concat_ws("\t", *fields))


def publish(
    spark: SparkSession,
    output_path: str,
    table: DataFrame,
    tsv_columns: list[str] | None = None,
    shards: int | None = None,
    shard_key: list[str] | None = None,
    sort_within: list[Column | str] | None = None,
    quarantine: DataFrame | None = None,
    extra_tables: dict[str, DataFrame] | None = None,
) -> str:
    """Write ``table`` (and optional text lines, quarantine and extra tables)
    and publish them at ``output_path`` atomically. Returns the path."""
    output_path = output_path.rstrip("/")
    if path_exists(spark, output_path):
        raise FileExistsError(f"output path already exists: {output_path}")
    parent, name = os.path.split(output_path)
    staging = os.path.join(parent, f".{name}.staging-{uuid.uuid4().hex}")

    table.write.mode("errorifexists").parquet(f"{staging}/_table")
    written = spark.read.parquet(f"{staging}/_table")
    if quarantine is not None:
        quarantine.write.mode("errorifexists").parquet(f"{staging}/_quarantine")
    for extra_name, df in (extra_tables or {}).items():
        df.write.mode("errorifexists").parquet(f"{staging}/_{extra_name}")
    if tsv_columns:
        rows = written
        if shards:
            key = shard_key or [tsv_columns[0]]
            rows = rows.repartition(shards, *key)
        if sort_within:
            rows = rows.sortWithinPartitions(*sort_within)
        rows.select(tsv_line(*tsv_columns).alias("value")).write.mode("append").text(staging)

    fs, src = _fs_and_path(spark, staging)
    _, dst = _fs_and_path(spark, output_path)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staging} as {output_path}")
    return output_path


def read_table(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(f"{output_path.rstrip('/')}/_table")


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(f"{output_path.rstrip('/')}/_quarantine")
