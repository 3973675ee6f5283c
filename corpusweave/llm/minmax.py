"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct word shingles. Under a random permutation
of all shingles, two sets agree on their first member as often as they are
similar, and on their last member as often again. Keeping both gives two values
of a signature for each permutation (Ji et al., "Min-Max Hash for Jaccard
Similarity", 2013).

Signatures are cut into bands, and sets that agree on a whole band meet in a
bucket. A bucket's sets are not paired up: each is compared with the most
central one, which connects a family of copies however large it is. Of the sets
that this leaves in different groups, those are compared with each other whose
longer signatures, of one bit a value, are close. Every link
is confirmed on the full sets, and equal sets are compared once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusweave.operators.graph import connected_components
from corpusweave.session import saved

#: Two sets of similarity 0.85 agree on no band once in 100 million pairs.
ROWS, BANDS = 5, 32
#: Bits of a sketch.
SKETCH = 2048
RESULT = ("n_shingles", "component", "component_id")
#: Places computed at once, which fit a processor's cache.
_AT_ONCE = 1 << 17
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)

_draw = np.random.default_rng(11)
_odd = lambda size: (_draw.integers(0, 1 << 63, size, dtype="u8") << np.uint64(1)) | np.uint64(1)
_MIX = _odd(ROWS)
# Permutations for the bands and for sketches. Each gives a first and a last member.
_BANDED = _odd(ROWS * BANDS // 2), _odd(ROWS * BANDS // 2)
_SKETCHED = _odd(SKETCH // 2), _odd(SKETCH // 2)


def shingle_codes(text: str | None, shingle: int = 5) -> np.ndarray:
    """The text's distinct shingles as 64-bit codes in order.

    Words are separated by ASCII white space and compared without the case of
    A-Z. A text with fewer words than a shingle is one shingle; one without
    words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    size = min(shingle, len(words))
    codes = np.full(len(words) - size + 1, size, "u8")
    for at in range(size):
        codes = codes * _WORD_STEP + hashes[at : at + len(codes)]
    return np.unique(codes)


def extremes(codes: np.ndarray, permutations: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first members of a set under each permutation, then the last ones."""
    times, plus = permutations
    least, most = np.full(len(times), np.iinfo("u8").max, "u8"), np.zeros(len(times), "u8")
    step = max(1, _AT_ONCE // len(times))
    for at in range(0, len(codes), step):
        placed = codes[at : at + step] * times[:, None] + plus[:, None]
        np.minimum(least, placed.min(axis=1), out=least)
        np.maximum(most, placed.max(axis=1), out=most)
    return np.concatenate((least, most))


def band_codes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit code for each band of the signature of a set."""
    rows = extremes(codes, _BANDED).reshape(BANDS, ROWS)
    rows ^= rows >> np.uint64(29)
    return ((rows * _MIX).sum(axis=1, dtype="u8") + np.arange(BANDS, dtype="u8") * _WORD_STEP).view("i8")


def _short_bands(sets: pd.Series) -> pd.Series:
    """The upper halves of the codes of each set's bands."""
    return pd.Series([(band_codes(np.asarray(codes).view("u8")) >> 32).astype("i4") for codes in sets], dtype=object)


def _sketches(sets: pd.Series) -> pd.Series:
    """One bit of each value of a longer signature. Of two sets' bits as many
    agree as the sets are similar, and half of the rest."""
    bits = (extremes(np.asarray(codes).view("u8"), _SKETCHED) >> np.uint64(20) & np.uint64(1) for codes in sets)
    return pd.Series([np.packbits(b.astype(bool)).view("i8") for b in bits], dtype=object)


def _most_bits(percent: int) -> int:
    """Sketches of similar sets differ in more bits once in a billion pairs."""
    share = (1 - percent / 100) / 2
    return int(SKETCH * share + 6 * (SKETCH * share * (1 - share)) ** 0.5)


def _signed_sets(text: str, shingle: int) -> Column:
    """``n_shingles``, ``set`` (a digest that names the set) and ``bands``."""

    @F.pandas_udf("n_shingles long, set binary, bands array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for codes in (shingle_codes(t, shingle) for t in texts):
            name = hashlib.blake2b(codes.tobytes(), digest_size=16).digest()
            rows.append((len(codes), name, band_codes(codes) if len(codes) else []))
        return pd.DataFrame(rows, columns=["n_shingles", "set", "bands"])

    return of(F.col(text))


def _full_sets(text: str, shingle: int) -> Column:
    return F.pandas_udf(lambda texts: pd.Series([shingle_codes(t, shingle).view("i8") for t in texts], dtype=object), "array<long>")(F.col(text))


def _met(distinct: DataFrame) -> DataFrame:
    """``bucket, set, n_shingles, centre`` for the sets that share a bucket.

    The centre is the bucket's set that meets most others in all of its
    buckets. In a family of copies that is the one they were made from, or
    nearly so: the likeliest to be similar to all of them."""
    postings = distinct.select("set", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = postings.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(postings.join(sizes, "bucket"))
    company = shared.groupBy("set").agg(F.sum("n").alias("company"))
    centres = shared.join(company, "set").groupBy("bucket").agg(F.max(F.struct("company", "set"))["set"].alias("centre"))
    return saved(shared.drop("n").join(centres, "bucket"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``src, dst`` that are similar enough."""
    of = lambda end: sets.select(F.col("set").alias(end), F.col("codes").alias(f"{end}_codes"))
    common = F.size(F.array_intersect("src_codes", "dst_codes")).cast("bigint")
    either = F.size("src_codes") + F.size("dst_codes") - common
    return pairs.join(of("src"), "src").join(of("dst"), "dst").where(100 * common >= percent * either).select("src", "dst")


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the ``component`` that the links put their set in."""
    parts = connected_components(links).withColumnRenamed("vertex", "set")
    return members.join(parts, "set", "left").withColumn("component", F.coalesce("component", "set"))


def _between_groups(met: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a bucket but no group and whose ``sketch`` says
    that they may be similar enough. Sets of a bucket's largest group aren't
    compared with each other."""
    of = lambda end: met.select("bucket", "main", *[F.col(c).alias(f"{end}_{c}") for c in ("set", "n_shingles", "component", "sketch", "bands")])
    near = 100 * F.least("src_n_shingles", "dst_n_shingles") >= percent * F.greatest("src_n_shingles", "dst_n_shingles")
    once = (F.col("dst_component") == F.col("main")) | (F.col("src_set") < F.col("dst_set"))
    bits = sum((F.bit_count(F.col("src_sketch")[n].bitwiseXOR(F.col("dst_sketch")[n])) for n in range(SKETCH // 64)), F.lit(0))
    # Of all buckets that two sets share, the first one yields the pair. Half a
    # code names a wrong bucket once in 100 million pairs.
    first = F.coalesce(*[F.when(F.col("src_bands")[n] == F.col("dst_bands")[n], F.col("src_bands")[n]) for n in range(BANDS)])
    once &= F.shiftright("bucket", 32).cast("int") == first
    other = of("src").where("src_component != main").join(of("dst").drop("main"), "bucket")
    apart = other.where((F.col("src_component") != F.col("dst_component")) & once & near & (bits <= _most_bits(percent)))
    return apart.select(F.col("src_set").alias("src"), F.col("dst_set").alias("dst"))


def _largest_groups(met: DataFrame) -> DataFrame:
    """``bucket`` and its largest group, ``main``, where there are several."""
    sizes = met.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups"))
    return largest.where("groups > 1").drop("groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 85) -> DataFrame:
    """The rows of ``docs``, without their text, and ``n_shingles``,
    ``component`` and ``component_id``.

    Two documents are linked if the shingles that both have are at least
    ``percent`` in a hundred of those that either has. ``component`` names the
    group of documents linked directly or through others, and ``component_id``
    is its least id. Documents without words (null, empty or white space) have
    no shingles and are linked with nothing: each is its own ``component_id``,
    and ``component`` is null. Rows without an id get the least id of the rest
    of their group, or null. Input columns named like a result column are
    replaced."""
    others = [c for c in docs.columns if c.lower() not in (*RESULT, text_col.lower())]
    own = [F.col(f"`{c}`").alias(f"in_{n}") for n, c in enumerate(others)]
    row = F.xxhash64(id_col, text_col).alias("row")
    signed = docs.select(*own, F.col(id_col).alias("id"), row, _signed_sets(text_col, shingle).alias("is"))
    marked = saved(signed.select("*", "is.*").drop("is"))

    # One row for each set, whatever number of documents have it.
    distinct = marked.where("n_shingles > 0").groupBy("set").agg(
        F.min("row").alias("row"), F.min("id").alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    met = _met(distinct)
    chosen = distinct.select("set", "row").join(met.select("set").distinct(), "set")
    texts = docs.select(row, F.col(text_col).alias("text")).join(chosen, "row")
    sets = saved(texts.dropDuplicates(["set"]).select("set", _full_sets("text", shingle).alias("codes")))

    first = met.where("set != centre").select(F.least("set", "centre").alias("src"), F.greatest("set", "centre").alias("dst")).distinct()
    links = saved(_links(first, sets, percent))
    # What is left: sets of one bucket whose groups nothing has linked yet.
    apart = _grouped(met.select("bucket", "set", "n_shingles"), links)
    apart = saved(apart.join(_largest_groups(apart), "bucket"))
    sketches = sets.join(apart.select("set").distinct(), "set").select(
        "set", F.pandas_udf(_sketches, "array<long>")("codes").alias("sketch"), F.pandas_udf(_short_bands, "array<int>")("codes").alias("bands")
    )
    links = links.unionByName(_links(_between_groups(apart.join(sketches, "set"), percent), sets, percent))

    named = _grouped(distinct.select("set", "least"), links)
    least = saved(named.groupBy("component").agg(F.min("least").alias("component_id")))
    groups = named.join(least, "component").select("set", "component", "component_id")
    found = marked.join(groups, "set", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    result = [F.col(f"in_{n}").alias(c) for n, c in enumerate(others)]
    return found.select(*result, "n_shingles", "component", component_id.alias("component_id"))
