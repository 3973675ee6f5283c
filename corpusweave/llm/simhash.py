"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint holds, for each of 64 bits, whether more than half of
its word shingles have that bit set in their 64-bit hash. Documents whose
fingerprints differ in few bits are near copies.

Close fingerprints are found with an inverted index over byte positions. Two
fingerprints that differ in at most ``d`` bits differ in at most ``d`` of
their eight bytes, so they share at least ``8 - d`` bytes in place. Posting
lists of single bytes would each hold 1/256 of the corpus; a list here is
keyed by half of the byte positions, chosen so that any pair with enough
shared bytes meets in at least one list. Pairs that meet are counted by their
shared positional bytes, those that reach the guaranteed minimum are verified
by their differing bits.

Only distinct fingerprints enter the index, so copies cost nothing. A posting
list that is still long (one family of near copies) is not paired up at all:
its members are linked through the codes they reach by flipping one bit, which
takes a fixed number of rows per member and finds exactly the same links.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from corpusweave.operators.graph import connected_components
from corpusweave.session import saved

HASH_SEED = 42
BYTES = 8
RESULT = ("fingerprint", "component", "component_id")
#: Posting lists longer than this are linked through one-bit codes.
LONG_LIST = 256
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space and compared without the case of
    A-Z. A text with fewer words than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at : at + _BLOCK].view("u1").reshape(-1, BYTES)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: str, shingle: int = 3) -> Column:
    """The fingerprints of a text column."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(F.col(text))


def _byte(code: str, position: int) -> Column:
    return F.shiftrightunsigned(F.col(code), 8 * position).bitwiseAND(F.lit(255))


def _list_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Few sets of four byte positions such that two codes with at most
    ``max_bits`` different bytes agree on all positions of at least one."""
    left, chosen = set(combinations(range(BYTES), max_bits)), []
    while left:
        best = max(combinations(range(BYTES), BYTES // 2), key=lambda s: sum(not set(s) & set(d) for d in left))
        left = {d for d in left if set(best) & set(d)}
        chosen.append(best)
    return chosen


def _signed(bits: int) -> Column:
    """64 bits as a signed literal."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("bigint")


def _meeting_codes(max_bits: int) -> Column:
    """Values that two codes have in common only if they differ in at most
    ``max_bits`` bits: for one bit, the code without each of its bits (and
    which bit that is); for two, the code and its 64 one-bit neighbours."""
    code = F.col("code")
    if max_bits == 1:
        options = [(b, code.bitwiseAND(_signed((1 << 64) - 1 - (1 << b)))) for b in range(64)]
    else:
        options = [(0, code)] + [(0, code.bitwiseXOR(_signed(1 << b))) for b in range(64)]
    return F.array(*[F.struct(F.lit(b).alias("bit"), c.alias("via")) for b, c in options])


def close_codes(codes: DataFrame, max_bits: int = 2, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``src, dst`` that connect all of the distinct ``code`` values
    which differ in at most ``max_bits`` bits (1 or 2).

    Every link joins codes that are that close. Short posting lists give every
    such pair; members of long lists are linked through the least member with
    a common neighbour instead, which connects the same codes."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    lists = F.array(*[
        F.struct(F.lit(n).alias("list"), sum((F.shiftleft(_byte("code", p), 8 * i) for i, p in enumerate(s)), F.lit(0)).alias("bytes"))
        for n, s in enumerate(_list_positions(max_bits))
    ])
    postings = codes.select("code", F.explode(lists).alias("key")).select("code", "key.*")
    lengths = postings.groupBy("list", "bytes").agg(F.count("*").alias("length")).where("length > 1")
    shared = saved(postings.join(lengths, ["list", "bytes"]))

    short = shared.where(F.col("length") <= long_list)
    left = short.select("list", "bytes", F.col("code").alias("src"))
    right = short.select("list", "bytes", F.col("code").alias("dst"))
    shared_bytes = sum((F.when(_byte("src", p) == _byte("dst", p), 1).otherwise(0) for p in range(BYTES)), F.lit(0))
    pairs = (
        left.join(right, ["list", "bytes"])
        .where(F.col("src") < F.col("dst"))
        .where(shared_bytes >= BYTES - max_bits)
        .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
        .select("src", "dst")
    )
    crowded = shared.where(F.col("length") > long_list).select("code").distinct()
    near = crowded.select(F.col("code").alias("src"), F.explode(_meeting_codes(max_bits)).alias("at")).select("src", "at.*")
    centres = near.groupBy("bit", "via").agg(F.min("src").alias("dst"), F.count("*").alias("n")).where("n > 1")
    through = near.join(centres, ["bit", "via"]).where("src != dst").select("src", "dst")
    return pairs.unionByName(through).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """The rows of ``docs``, without their text, and ``fingerprint``,
    ``component`` and ``component_id``.

    ``fingerprint`` is a signed 64-bit number and ``component`` one of the
    fingerprints that are linked to it, directly or not, by at most ``max_bits``
    differing bits; it names the group. ``component_id`` is the least id in the
    group. Rows without text or words share fingerprint 0 and are linked like
    any other; rows without an id get the least id of the rest of their group,
    or null. Input columns named like a result column are replaced."""
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (*RESULT, text_col.lower())]
    marked = saved(docs.select(*others, fingerprint_column(text_col, shingle).alias("fingerprint")))
    least = saved(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    parts = connected_components(close_codes(least.select(F.col("fingerprint").alias("code")), max_bits))
    grouped = least.join(parts.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    group_least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = saved(grouped.join(group_least, "component").select("fingerprint", "component", "component_id"))
    return marked.join(named, "fingerprint").select(*others, *RESULT)
