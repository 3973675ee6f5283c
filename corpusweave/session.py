"""Session helpers: a tuned local session for tools, and the shared work
folder that jobs write their run outputs and checkpoints into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "corpusweave") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Text stages are CPU-bound: keep shuffle partitions small enough in
        # bytes that every core gets work even on modest inputs.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for checkpoints and job runs, which all executors share.

    That is the folder named by ``spark.checkpoint.dir`` or set on the Spark
    context. Where there is none, it is ``_checkpoints`` in the warehouse,
    which executors share as well."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder, so what
    builds on it neither repeats the work nor depends on one executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work root for one job run."""
    return os.path.join(checkpoint_root(spark), "runs", name, uuid.uuid4().hex)
