"""Shards of bounded size by extendible hashing.

Every row has a 64-bit hash. A shard is a prefix of those bits, and only a
shard that is over the byte limit is split on its next bit, so small and large
corpora alike end with shards between about half the limit and the limit, and
a shard keeps its name until it has to split.

The directory has an entry for each value of a longer prefix (a cell) that
names the shard the cell lies in. It is built from the cells' byte totals, a
few hundred rows for each shard, and rows look their shard up in it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from corpusweave.session import saved

#: Bits by which one pass over the cells can split a shard further.
BITS_AHEAD = 7
#: Directories up to this many entries (about 50 bytes each) are broadcast.
BROADCAST_ENTRIES = 500_000
_COPIES_AT_ONCE = 100_000
_OWN = "__shard_"
HASH, BYTES, CELL, DEPTH, OPEN, ALIKE, COUNT, FROM, COPY, PAGES, BEFORE = (
    _OWN + n for n in ("hash", "bytes", "cell", "depth", "open", "alike", "count", "from", "copy", "pages", "before")
)


def _first_bits(hashed: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.col(hashed), 64 - bits) if bits else F.lit(0).cast("bigint")


def _directory(rows: DataFrame, depth: int, limit: int) -> DataFrame:
    """For every cell below ``depth`` bits its shard's prefix and depth.
    ``OPEN`` marks cells that are over the limit and can be split further;
    ``ALIKE`` those that can't, as all of their rows have one hash."""
    last = depth + BITS_AHEAD
    cells = rows.groupBy(_first_bits(HASH, last).alias(CELL)).agg(
        F.sum(BYTES).alias(BYTES), F.min(HASH).alias("low"), F.max(HASH).alias("high"), F.count("*").alias("n")
    )
    cells = cells.withColumn("top", F.shiftrightunsigned(CELL, BITS_AHEAD)).repartition("top")
    for bits in range(depth, last + 1):
        prefix = F.shiftrightunsigned(F.col(CELL), last - bits)
        cells = cells.withColumn(f"in_{bits}", F.sum(BYTES).over(Window.partitionBy("top", prefix)))
    fits = F.coalesce(*[F.when(F.col(f"in_{bits}") <= limit, F.lit(bits)) for bits in range(depth, last + 1)])
    return cells.select(
        CELL,
        F.coalesce(fits, F.lit(last)).alias(DEPTH),
        (fits.isNull() & (F.col("low") != F.col("high"))).alias(OPEN),
        (fits.isNull() & (F.col("low") == F.col("high")) & (F.col("n") > 1)).alias(ALIKE),
    )


def _row_hash(docs: DataFrame) -> Column:
    """A hash of all values of a row and of which of them are null."""
    columns = []
    for field in docs.schema:
        value = F.col(f"`{field.name}`")
        # Maps and variants have no hash, alone or inside other values.
        hashable = not any(t in field.dataType.simpleString() for t in ("map<", "variant"))
        columns += [value if hashable else F.to_json(F.struct(value)), value.isNull()]
    return F.xxhash64(*columns)


def _numbered_copies(rows: DataFrame, limit: int) -> DataFrame:
    """Rows of shards that no bit can split, dealt out to as many pages as the
    limit asks for: ``shard_id`` gets the page's number. Equal rows are counted
    and then written out again, so no task gathers them. Unequal rows of one
    hash have pages of their own."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    per_page = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(F.col(BYTES), F.lit(1))))
    counted = rows.groupBy(*columns).agg(F.count("*").alias(COUNT)).withColumn(PAGES, F.ceil(F.col(COUNT) / per_page))
    earlier = Window.partitionBy("shard_id").orderBy(F.to_json(F.struct(*columns))).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn(BEFORE, F.coalesce(F.sum(PAGES).over(earlier), F.lit(0)))
    step = F.lit(_COPIES_AT_ONCE).cast("bigint")
    starts = placed.withColumn(FROM, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(COUNT) - 1, step)))
    each = starts.withColumn(COPY, F.explode(F.sequence(F.col(FROM), F.least(F.col(COUNT), F.col(FROM) + step) - 1)))
    page = F.col(BEFORE) + F.floor(F.col(COPY) / per_page)
    return each.withColumn("shard_id", F.concat_ws("-", "shard_id", page)).select(*columns).drop(BYTES)


def assign_shards(docs: DataFrame, text_col: str = "text", limit: int = 128 << 20) -> DataFrame:
    """The rows of ``docs`` with ``shard_id`` and ``n_bytes``.

    ``n_bytes`` is the text's length in UTF-8 (0 for null) and the texts of a
    shard have at most ``limit`` bytes in total; a single text above the limit
    has a shard of its own. ``shard_id`` is ``s`` and the shard's hash bits. Rows
    that are equal in every column can't be told apart by any bit: when they
    exceed the limit together they go to numbered pages, ``s<bits>-<page>``.
    Input columns named like a result column are replaced."""
    if limit < 1:
        raise ValueError("limit must be positive")
    docs = docs.drop("shard_id", "n_bytes")
    own = [F.col(f"`{c}`") for c in docs.columns]
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    total = docs.agg(F.sum(size)).first()[0] or 0
    rows = docs.withColumn(HASH, _row_hash(docs)).withColumn(BYTES, size)

    # With fewer shards than total / limit at least one would be over it.
    depth, done = max(0, math.floor(math.log2(max(total, 1) / limit))), []
    while True:
        bits = depth + BITS_AHEAD
        directory = saved(_directory(rows, depth, limit))
        entries, deeper, alike = directory.agg(F.count("*"), F.max(OPEN), F.max(ALIKE)).first()
        small = F.broadcast(directory) if entries <= BROADCAST_ENTRIES else directory
        found = rows.withColumn(CELL, _first_bits(HASH, bits)).join(small, CELL)
        name = F.concat(F.lit("s"), F.left(F.lpad(F.bin(HASH), 64, "0"), F.col(DEPTH)))
        named = found.withColumn("shard_id", name).withColumn("n_bytes", F.col(BYTES))
        result = [*own, F.col("shard_id"), F.col("n_bytes")]
        done.append(named.where(~F.col(OPEN) & ~F.col(ALIKE)).select(*result))
        if alike:
            done.append(_numbered_copies(named.where(ALIKE).select(*result, BYTES), limit))
        if not deeper:
            break
        rows, depth = found.where(OPEN).select(*own, HASH, BYTES), bits
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def write_shards(docs: DataFrame, path: str, text_col: str = "text", limit: int = 128 << 20) -> None:
    """Writes one Parquet folder ``shard_id=<id>`` with one file per shard."""
    sharded = assign_shards(docs, text_col, limit)
    sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
