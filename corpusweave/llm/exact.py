"""Exact duplicates by sorting the corpus on its content.

Texts are equal when they are identical after lower-casing A-Z. Splitters
sampled from the sort keys cut the corpus into ranges of about equal size, one
per shuffle partition. Within a range an external sort puts equal texts next
to each other, and the window over whole texts compares neighbours in full.

The sort key ends in a hash of the row's id, so a text with very many copies
is cut into several ranges like any other stretch of the order. Only texts
that a splitter cuts through can reach into another range: there are at most
as many as splitters, and their totals are counted apart with map-side
aggregation. Each row's text crosses the network once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Leading characters of a text in its sort key, before its hash.
LEAD = 24
SAMPLES_PER_RANGE = 20
RESULT = ("keep_id", "group_size", "kept", "text_sha256")
_OWN = "__exact_"


def normalised(text: str) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _hash_text(*columns: Column | str) -> Column:
    return F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")


def _splitters(docs: DataFrame, key: Column, ranges: int) -> list[str]:
    """Keys that cut the corpus into about equal ranges: fewer than ``ranges``,
    from a sample whose size depends on ``ranges`` alone."""
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(docs.count(), 1))
    sample = sorted((r[0] for r in docs.sample(share, seed=7).select(key).collect()), key=str.encode)
    return list(dict.fromkeys(sample[len(sample) * i // ranges] for i in range(1, ranges))) if sample else []


def _range_of(key: Column, splitters: Column, count: int) -> Column:
    """How many splitters are at or below the key, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(max(count, 1).bit_length()))])

    def step(low: Column, width: Column) -> Column:
        return F.when((low + width <= count) & (F.get(splitters, low + width - 1) <= key), low + width).otherwise(low)

    return F.aggregate(steps, F.lit(0), step)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """The rows of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).

    Of equal texts, one row with the ``smallest`` or ``largest`` id stays, also
    where several rows have that id; ``keep_id`` is its id. A row without an id
    stays only if no row of its text has one. A null text counts as empty.
    Input columns named like a result column are replaced."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    norm, lead, place, rank, best_id, size = (_OWN + n for n in ("text", "lead", "range", "rank", "id", "size"))

    # Fixed width, and without control characters, which separate splitters.
    start = F.regexp_replace(F.left(normalised(text_col), F.lit(LEAD)), r"\p{Cntrl}", " ")
    lead_key = F.concat(F.rpad(start, LEAD, " "), _hash_text(normalised(text_col)))
    found = _splitters(docs, F.concat(lead_key, _hash_text(id_col)), ranges)
    splitters = F.split(F.lit("\n".join(found)), "\n")
    placed = (
        docs.withColumn(norm, normalised(text_col))
        .withColumn(lead, F.concat(F.rpad(start, LEAD, " "), _hash_text(norm)))
        .withColumn(place, _range_of(F.concat(lead, _hash_text(id_col)), splitters, len(found)))
    )

    # A splitter cuts through a text if it begins like the text's own keys.
    cut = spark.createDataFrame([(k,) for k in {s[:-16] for s in found}], f"{lead} string")
    across = (
        docs.select(id_col, normalised(text_col).alias(norm), lead_key.alias(lead))
        .join(F.broadcast(cut), lead)
        .groupBy(norm)
        .agg((F.min if keep == "smallest" else F.max)(id_col).alias(best_id), F.count("*").alias(size))
        .select(F.sha2(norm, 256).alias("text_sha256"), F.struct(best_id, size).alias(_OWN + "all"))
    )

    order = F.col(id_col).asc_nulls_last() if keep == "smallest" else F.col(id_col).desc_nulls_last()
    copies = Window.partitionBy(place, lead, norm)
    ranked = placed.repartitionById(ranges, place).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in RESULT],
        F.col(id_col).alias(_OWN + "own"),
        F.row_number().over(copies.orderBy(order)).alias(rank),
        F.first(id_col).over(copies.orderBy(order)).alias(best_id),
        F.count("*").over(copies).alias(size),
        F.sha2(norm, 256).alias("text_sha256"),
    )
    # Fewer rows than splitters, a hash, an id and a count each.
    merged = ranked.join(F.broadcast(across), "text_sha256", "left")
    whole = F.col(_OWN + "all")
    keep_id = F.when(whole.isNull(), F.col(best_id)).otherwise(whole[best_id])
    # Rows with one text and one id have one sort key, so only one range can
    # hold the row that stays.
    return merged.select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in RESULT],
        keep_id.alias("keep_id"),
        F.coalesce(whole[size], F.col(size)).alias("group_size"),
        ((F.col(rank) == 1) & F.col(_OWN + "own").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )
