"""Set similarity: long-form sets, exact Jaccard, MinHash signatures and
estimates.

Sets are in long form, one row per ``(key, element)``. ``key`` may be any
orderable column, including a struct such as ``struct(file, line_no, doc_id)``
for document lines; pairs are always written with ``key_a < key_b``.

Scale notes:

* Exact Jaccard over every pair that shares an element is a self-join on the
  element, in blocks of a fixed number of rows (see
  :mod:`corpusweave.operators.joins`), so a popular element is spread over many
  tasks. Elements of one set only are left out before that join.
* MinHash signatures of long-form sets are reduced in each batch of rows first,
  so a huge set sends one partial signature per batch and is never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusweave.functions.hashing import HashFamily, affine_hash, merge_signatures, partial_signatures
from corpusweave.operators.joins import BLOCK, lookup, pairs_sharing


def set_elements(members: DataFrame, key: str = "set_id", element: str = "element") -> DataFrame:
    """Distinct non-NULL ``(key, element)`` rows."""
    return members.where(F.col(element).isNotNull()).select(key, element).distinct()


def set_sizes(elements: DataFrame, key: str = "set_id") -> DataFrame:
    """``key, n``: the number of elements of each set (partial aggregation)."""
    return elements.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def with_union(common: DataFrame, sizes: DataFrame, key: str = "set_id") -> DataFrame:
    """Adds ``n_union = n_a + n_b - n_common`` and ``jaccard``."""
    a = sizes.select(F.col(key).alias("key_a"), F.col("n").alias("n_a"))
    b = sizes.select(F.col(key).alias("key_b"), F.col("n").alias("n_b"))
    joined = common.join(a, "key_a").join(b, "key_b")
    n_union = F.col("n_a") + F.col("n_b") - F.col("n_common")
    return joined.select(
        "key_a", "key_b", "n_common", n_union.alias("n_union"), (F.col("n_common") / n_union).alias("jaccard")
    )


def jaccard_pairs(elements: DataFrame, key: str = "set_id", element: str = "element", block: int = BLOCK) -> DataFrame:
    """Exact Jaccard of every pair of sets that share at least one element:
    ``key_a, key_b, n_common, n_union, jaccard``. Disjoint pairs have no row.

    ``elements`` must be distinct. Its column ``n``, if any, is the size of the
    row's set; without one the sizes are counted."""
    if "n" not in elements.columns:
        elements = lookup(elements, set_sizes(elements, key), key, "n")
    pairs = pairs_sharing(elements.select(key, element, "n"), key, element, block)
    common = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))
    n_union = F.col("a.n") + F.col("b.n") - F.col("n_common")
    return common.select(
        F.col("a")[key].alias("key_a"), F.col("b")[key].alias("key_b"), "n_common", n_union.alias("n_union"),
        (F.col("n_common") / n_union).alias("jaccard"),
    )


def jaccard_of_pairs(pairs: DataFrame, elements: DataFrame, key: str = "set_id", element: str = "element") -> DataFrame:
    """Exact Jaccard for the given pairs ``key_a, key_b`` only, 0.0 for
    disjoint ones. The common count joins each pair to the elements of its
    first set and keeps those the second set also holds, so no set is ever
    gathered into one row."""
    pairs = pairs.select("key_a", "key_b").distinct()
    ea = elements.select(F.col(key).alias("key_a"), element)
    eb = elements.select(F.col(key).alias("key_b"), element)
    common = (
        pairs.join(ea, "key_a")
        .join(eb, ["key_b", element], "left_semi")
        .groupBy("key_a", "key_b")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    counted = pairs.join(common, ["key_a", "key_b"], "left").withColumn(
        "n_common", F.coalesce("n_common", F.lit(0)).cast("bigint")
    )
    return with_union(counted, set_sizes(elements, key), key)


def array_jaccard(a: Column | str, b: Column | str) -> Column:
    """Exact Jaccard of two arrays of distinct values."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def hash_elements(elements: DataFrame, family: HashFamily, element: str = "element") -> DataFrame:
    """Every element under every hash function:
    ``element, hash_id, hash_value = (a * element + b) mod m``."""
    return elements.select(element, F.explode(family.as_array()).alias("p")).select(
        element,
        F.col("p.hash_id").alias("hash_id"),
        affine_hash(F.col(element), F.col("p.a"), F.col("p.b"), F.col("p.m")).alias("hash_value"),
    )


def minhash_signatures(elements: DataFrame, family: HashFamily, key: str = "set_id",
                       code: str = "element") -> DataFrame:
    """``key, signature``: position i is the least ``(a_i * x + b_i) mod m_i``
    over the set's codes ``x``.

    Each batch of rows is reduced to one partial signature per set before
    anything is shuffled, and partial signatures are merged one after another,
    so a set of any size needs the memory of one batch.
    """
    kind = elements.schema[key].dataType.simpleString()
    rows = elements.select(F.col(key).alias("key"), F.col(code).alias("code"))
    partial = rows.mapInPandas(partial_signatures(family), f"key {kind}, signature array<bigint>")
    merged = partial.repartition("key").sortWithinPartitions("key").mapInPandas(merge_signatures, partial.schema)
    return merged.withColumnRenamed("key", key)


def signature_agreement(sig_a: Column | str, sig_b: Column | str) -> Column:
    """The share of positions where two signatures are equal (by position,
    never as sets)."""
    sig_a = F.col(sig_a) if isinstance(sig_a, str) else sig_a
    sig_b = F.col(sig_b) if isinstance(sig_b, str) else sig_b
    same = F.aggregate(
        F.zip_with(sig_a, sig_b, lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda acc, v: acc + v
    )
    return same / F.size(sig_a)


def minhash_similarity(pairs: DataFrame, signatures: DataFrame, key: str = "set_id") -> DataFrame:
    """Adds ``estimate`` to ``key_a, key_b`` pairs from the two signatures."""
    sa = signatures.select(F.col(key).alias("key_a"), F.col("signature").alias("sig_a"))
    sb = signatures.select(F.col(key).alias("key_b"), F.col("signature").alias("sig_b"))
    return (
        pairs.join(sa, "key_a")
        .join(sb, "key_b")
        .withColumn("estimate", signature_agreement("sig_a", "sig_b"))
        .drop("sig_a", "sig_b")
    )


def minhash_error(scored_pairs: DataFrame, signatures: DataFrame, key: str = "set_id") -> DataFrame:
    """``estimate`` and signed ``error = estimate - jaccard`` for pairs that
    already carry their exact ``jaccard``."""
    est = minhash_similarity(scored_pairs, signatures, key)
    return est.withColumn("error", F.col("estimate") - F.col("jaccard"))


def permutation_check(hash_family: DataFrame, n_elements: Column) -> DataFrame:
    """Whether ``x -> (a * x + b) mod n`` permutes ``0..n-1``, per function.

    Over a full residue system the map takes exactly ``n / gcd(a, n)``
    distinct values, so this needs no per-element work; the gcd is a bounded
    Euclid loop (at most 92 steps for 64-bit values).
    """
    def step(acc, _):
        return F.when(acc["y"] == 0, acc).otherwise(
            F.struct(acc["y"].alias("x"), F.pmod(acc["x"], acc["y"]).alias("y"))
        )

    # The count is projected as a column first: subqueries may not sit inside
    # higher-order functions.
    with_n = hash_family.select("hash_id", "a", n_elements.cast("bigint").alias("n"))
    n = F.col("n")
    start = F.struct(F.pmod(F.col("a"), n).alias("x"), n.alias("y"))
    gcd = F.aggregate(F.sequence(F.lit(1), F.lit(92)), start, step, lambda acc: acc["x"] + acc["y"])
    n_images = F.when(n > 0, F.floor(n / gcd)).otherwise(F.lit(0)).cast("bigint")
    return with_n.select(
        "hash_id",
        n.alias("n_elements"),
        n_images.alias("n_images"),
        (n_images == n).alias("is_permutation"),
    )
