"""Queries over long-form sets (``set_members``), the characteristic matrix
(``char_matrix``), the shared hash family and the banding settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusweave.functions.hashing import HashFamily
from corpusweave.operators import lsh
from corpusweave.operators import similarity as sim
from corpusweave.operators.joins import lookup
from corpusweave.operators.overlap import overlapping
from corpusweave.plans import tables

MATRIX_SETS = [f"s{j}" for j in range(1, 9)]
FULL_SIGNATURE = 256
SET_SIGNATURE = 30


def _family(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(tables.hash_family(base))


def members(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(tables.set_members(base)).select("set_id", "element")


def set_elements(spark: SparkSession, base: str) -> DataFrame:
    return sim.set_elements(members(spark, base))


def set_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULL rows, distinct elements and distinct popular elements (0 to
    999) per set. Two aggregation levels, first on ``(set_id, element)``, so a
    huge set is spread over many tasks."""
    per_element = members(spark, base).groupBy("set_id", "element").agg(F.count(F.lit(1)).alias("_n"))
    return per_element.groupBy("set_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("element").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("element").cast("bigint").alias("n_elements"),
        F.count(F.when(F.col("element").between(0, 999), 1)).cast("bigint").alias("n_popular"),
    )


def set_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Exact Jaccard of every pair of sets sharing an element."""
    pairs = sim.jaccard_pairs(set_elements(spark, base))
    return pairs.select(
        F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "n_common", "n_union", "jaccard"
    )


def set_signatures_of(spark: SparkSession, base: str, n_functions: int) -> DataFrame:
    """Signatures from the raw member rows: ``min`` ignores repeats and
    NULLs, so no distinct pass is needed."""
    family = HashFamily.from_table(_family(spark, base), n_functions)
    rows = members(spark, base).where(F.col("element").isNotNull())
    return sim.minhash_signatures(rows, family, "set_id", "element")


def set_signatures(spark: SparkSession, base: str) -> DataFrame:
    return set_signatures_of(spark, base, FULL_SIGNATURE)


def set_minhash_error(spark: SparkSession, base: str) -> DataFrame:
    """Signatures are compared where the shared elements of two sets are counted,
    so they travel with the sets and not with each pair. A task holds the shared
    elements of whole sets."""
    elements = set_elements(spark, base).where(F.col("set_id").isNotNull())
    holders = elements.groupBy("element").agg(F.count("*").alias("n_sets"))
    shared = F.collect_list(F.when(F.col("n_sets") > 1, F.col("element"))).alias("shared")
    sets = lookup(elements, holders, "element", "n_sets").groupBy("set_id").agg(F.count("*").alias("n"), shared)
    signed = sets.where(F.size("shared") > 0).join(set_signatures_of(spark, base, FULL_SIGNATURE), "set_id")
    pairs = overlapping(signed.select(
        F.col("set_id").alias("id"), F.array("set_id").alias("keys"), "n", "shared", F.col("signature").cast("array<int>").alias("signature")
    ))
    error = (F.col("estimate") - F.col("jaccard")).alias("error")
    return pairs.select(F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "jaccard", "estimate", error)


def set_lsh_similar_pairs(spark: SparkSession, base: str, r: int = 3, b: int = 10) -> DataFrame:
    """Banding of 30 signature values, candidates verified by exact Jaccard
    computed on the long form (no set is collected into an array)."""
    sigs = set_signatures_of(spark, base, r * b)
    cands = lsh.lsh_candidates(sigs, r, b, "set_id")
    scored = sim.jaccard_of_pairs(cands, set_elements(spark, base))
    return scored.where(F.col("jaccard") >= lsh.threshold(r, b)).select(
        F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "jaccard"
    )


# -- characteristic matrix ------------------------------------------------------


def matrix_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per element (repeated rows are copies)."""
    return spark.read.parquet(tables.char_matrix(base)).dropDuplicates(["element"])


def matrix_cells(spark: SparkSession, base: str) -> DataFrame:
    """``element, set_id, value`` for every cell, NULL cells included."""
    rows = matrix_rows(spark, base)
    return rows.unpivot("element", MATRIX_SETS, "set_id", "value")


def matrix_to_sets(spark: SparkSession, base: str) -> DataFrame:
    return matrix_cells(spark, base).where(F.col("value") == 1).select("set_id", "element")


def matrix_bad_cells(spark: SparkSession, base: str) -> DataFrame:
    cells = matrix_cells(spark, base)
    return cells.where(F.col("value").isNull() | ~F.col("value").isin(0, 1)).select(
        "element", "set_id", F.col("value").cast("int").alias("value")
    )


def _all_matrix_pairs(sizes: DataFrame) -> DataFrame:
    """Every unordered pair of non-empty matrix sets. The candidates come from
    the fixed list of set columns, so this is an equi-join, not a cross join."""
    later = F.array(*[F.lit(s) for s in MATRIX_SETS])
    a = sizes.select(F.col("set_id").alias("key_a"), F.explode(later).alias("key_b")).where(
        F.col("key_a") < F.col("key_b")
    )
    return a.join(sizes.select(F.col("set_id").alias("key_b")), "key_b").select("key_a", "key_b")


def matrix_set_jaccard(spark: SparkSession, base: str) -> DataFrame:
    elements = matrix_to_sets(spark, base)
    sizes = sim.set_sizes(elements, "set_id")
    common = sim.jaccard_pairs(elements).select("key_a", "key_b", "n_common")
    pairs = _all_matrix_pairs(sizes).join(common, ["key_a", "key_b"], "left").withColumn(
        "n_common", F.coalesce("n_common", F.lit(0)).cast("bigint")
    )
    scored = sim.with_union(pairs, sizes, "set_id")
    return scored.select(F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "n_common", "n_union", "jaccard")


def matrix_signatures(spark: SparkSession, base: str, n_functions: int = FULL_SIGNATURE) -> DataFrame:
    family = HashFamily.from_table(_family(spark, base), n_functions)
    return sim.minhash_signatures(matrix_to_sets(spark, base), family, "set_id", "element")


def matrix_minhash(spark: SparkSession, base: str) -> DataFrame:
    """True Jaccard against the 256-function estimate for every pair of
    non-empty matrix sets."""
    exact = matrix_set_jaccard(spark, base).select(
        F.col("id_a").alias("key_a"), F.col("id_b").alias("key_b"), "jaccard"
    )
    err = sim.minhash_error(exact, matrix_signatures(spark, base), "set_id")
    return err.select(F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "jaccard", "estimate", "error")


def matrix_signature_rows(spark: SparkSession, base: str) -> DataFrame:
    """The signature matrix in long form: ``set_id, hash_id, min_hash``."""
    sigs = matrix_signatures(spark, base)
    return sigs.select("set_id", F.posexplode("signature").alias("hash_id", "min_hash")).withColumn(
        "hash_id", F.col("hash_id").cast("bigint")
    )


def hash_elements(spark: SparkSession, base: str) -> DataFrame:
    family = HashFamily.from_table(_family(spark, base))
    elements = spark.read.parquet(tables.char_matrix(base)).select("element").distinct()
    return sim.hash_elements(elements, family)


def hash_permutation_check(spark: SparkSession, base: str) -> DataFrame:
    n = spark.read.parquet(tables.char_matrix(base)).select("element").distinct().agg(F.count(F.lit(1))).scalar()
    return sim.permutation_check(_family(spark, base), n)


# -- banding settings ------------------------------------------------------------


def lsh_config_rejects(spark: SparkSession, base: str) -> DataFrame:
    n_functions = _family(spark, base).agg(F.count(F.lit(1))).scalar()
    configs = spark.read.parquet(tables.lsh_configs(base))
    return (
        configs.withColumn("reason", lsh.config_reason("r", "b", n_functions))
        .where(F.col("reason").isNotNull())
        .select("config_id", "r", "b", "reason")
    )


def lsh_thresholds(spark: SparkSession, base: str) -> DataFrame:
    n_functions = _family(spark, base).agg(F.count(F.lit(1))).scalar()
    configs = spark.read.parquet(tables.lsh_configs(base))
    return configs.where(lsh.usable("r", "b", n_functions)).select(
        "config_id", "r", "b", (F.col("r") * F.col("b")).alias("n_functions"), lsh.threshold("r", "b").alias("threshold")
    )
