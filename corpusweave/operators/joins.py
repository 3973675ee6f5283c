"""Joins on keys of which one may hold a large share of all rows, and pairs of
rows that have something in common.

A plain join sends all rows of a key to one task. Here no task gets more than a
thousandth of the rows because of one key, and none gets more than ``block``
squared pairs from one group, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys with more than this part of all rows are frequent; there are fewer than 1000.
FREQUENT = 1 / 1000
#: Rows of one group that are paired in one go.
BLOCK = 256


def lookup(rows: DataFrame, values: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``values``, NULL where it lacks the key.

    ``values`` has one row per key; its column ``count`` says how many of
    ``rows`` have that key. The values of frequent keys are broadcast, and their
    rows are dealt out by a hash of the whole row."""
    added = [c for c in values.columns if c != key]
    held = F.struct(*added)
    frequent = values.where(F.col(count) > values.agg(F.sum(count)).scalar() * FREQUENT)
    by_key = F.xxhash64(key)
    dealt = rows.join(F.broadcast(frequent.select(key, held.alias("_frequent"))), key, "left").withColumn(
        "_deal", F.when(F.col("_frequent").isNull(), by_key).otherwise(F.xxhash64(*rows.columns))
    )
    found = dealt.join(values.select(key, by_key.alias("_deal"), held.alias("_held")), [key, "_deal"], "left")
    value = F.coalesce("_frequent", "_held")
    return found.select(*rows.columns, *[value[c].alias(c) for c in added])


def _block(key: str, size: Column, block: int) -> Column:
    """The block of its group that a row belongs to, for groups of ``size`` rows."""
    return F.pmod(F.xxhash64(key), F.ceil(size / F.lit(block)))


def pairs_sharing(rows: DataFrame, key: str, element: str, block: int = BLOCK) -> DataFrame:
    """``element, a, b`` for every two of ``rows`` with one element; ``a`` and
    ``b`` are structs of the key and the other columns, and ``a.key < b.key``.

    ``rows`` hold each key and element once. An element's rows are cut into
    blocks, and every two blocks meet in a group of their own."""
    side = F.struct(key, *[c for c in rows.columns if c not in (key, element)])
    counts = rows.groupBy(element).agg(F.count("*").alias("_rows")).where("_rows > 1")
    shared = lookup(rows, counts, element, "_rows").where("_rows > 1")
    own = shared.select(
        element, side.alias("side"), _block(key, F.col("_rows"), block).alias("own"), F.ceil(F.col("_rows") / block).alias("blocks")
    )
    left = own.select(element, F.col("side").alias("x"), F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = own.select(element, F.col("side").alias("y"), F.explode(F.sequence(F.lit(0).cast("bigint"), "own")).alias("i"), F.col("own").alias("j"))
    met = left.join(right, [element, "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return met.select(element, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def find_copies(rows: DataFrame, key: str, content: Column) -> DataFrame:
    """``key, first, n_copies`` for every row: the least key of the rows with
    equal ``content``, and how many they are."""
    marked = rows.select(key, content.alias("_content"))
    groups = marked.groupBy("_content").agg(F.min(key).alias("first"), F.count("*").alias("n_copies"))
    return lookup(marked, groups, "_content", "n_copies").select(key, "first", "n_copies")


def bundles(copies: DataFrame, key: str, block: int = BLOCK) -> DataFrame:
    """``first, block, keys``: the copies of each first key, about ``block`` in a row.
    ``copies`` is what :func:`find_copies` returns."""
    return copies.groupBy("first", _block(key, F.col("n_copies"), block).alias("block")).agg(F.collect_list(key).alias("keys"))


def pairs_of_copies(pairs: DataFrame, copies: DataFrame, key: str, block: int = BLOCK) -> DataFrame:
    """Pairs ``key_a, key_b, ...`` of first copies made into pairs of all copies.

    A pair of a key with itself gives every pair among that key's copies.
    ``copies`` is what :func:`find_copies` returns. Copies are joined as blocks
    of keys, and each two blocks are dealt out before they are unfolded."""
    others = [c for c in pairs.columns if c not in ("key_a", "key_b")]
    blocks = bundles(copies, key, block)
    a = blocks.select(F.col("first").alias("key_a"), F.col("block").alias("i"), F.col("keys").alias("keys_a"))
    b = blocks.select(F.col("first").alias("key_b"), F.col("block").alias("j"), F.col("keys").alias("keys_b"))
    within = F.col("key_a") == F.col("key_b")
    met = pairs.join(a, "key_a").join(b, "key_b").where(~within | (F.col("i") <= F.col("j")))
    one_block = (within & (F.col("i") == F.col("j"))).alias("one_block")
    dealt = met.repartition("key_a", "i", "key_b", "j").select(*others, one_block, "keys_a", "keys_b")
    unfolded = dealt.select(*others, "one_block", "keys_b", F.explode("keys_a").alias("x")).select(
        *others, "one_block", "x", F.explode("keys_b").alias("y")
    )
    each = unfolded.where(~F.col("one_block") | (F.col("x") < F.col("y")))
    return each.select(F.least("x", "y").alias("key_a"), F.greatest("x", "y").alias("key_b"), *others)
