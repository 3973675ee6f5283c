"""Hash expressions for MinHash: element codes and affine hash families.

A hash family is a small parameter table (``hash_id, a, b, m``; a few hundred
rows at most). It is read once on the driver, checked, and used as constants:
as literals in JVM expressions, or as numpy arrays in the vectorized
signature kernel. The data itself never passes through the driver.

All arithmetic is exact in 64 bits: codes are reduced modulo ``m`` first, so
with ``a, b, m < 2^31`` the value ``a * x + b`` stays below 2^63.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Modulus of the element codes: the Mersenne prime 2^31 - 1.
ELEMENT_MODULUS = 2147483647
_LIMIT = 2**31
# Functions that a batch of rows is hashed with in one go, and partial signatures
# that are merged in one go: both bound the memory of a Python worker.
AT_ONCE = 16
MERGED = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_prefix_int(s: Column | str) -> Column:
    """The first 8 hex digits of MD5 of the UTF-8 bytes of ``s``, as an integer."""
    return F.conv(F.substr(F.md5(_col(s)), F.lit(1), F.lit(8)), 16, 10).cast("bigint")


def element_code(s: Column | str) -> Column:
    """The integer a shingle stands for: its MD5 prefix modulo 2^31 - 1."""
    return md5_prefix_int(s) % F.lit(ELEMENT_MODULUS)


def affine_hash(x: Column | str, a: Column | str | int, b: Column | str | int, m: Column | str | int) -> Column:
    """``(a * x + b) mod m`` for non-negative operands."""

    def c(v):
        return F.lit(v).cast("bigint") if isinstance(v, int) else _col(v)

    # Reducing x first keeps the product below 2^62 for any x >= 0.
    return F.pmod(c(a) * F.pmod(_col(x), c(m)) + c(b), c(m))


@dataclass(frozen=True)
class HashFamily:
    """Functions ``h_i(x) = (a_i * x + b_i) mod m_i`` in ``hash_id`` order."""

    a: tuple[int, ...]
    b: tuple[int, ...]
    m: tuple[int, ...]

    def __len__(self) -> int:
        return len(self.a)

    def __post_init__(self):
        for a, b, m in zip(self.a, self.b, self.m):
            if not (0 < m <= _LIMIT and 0 <= a < _LIMIT and 0 <= b < _LIMIT):
                raise ValueError("hash parameters must satisfy 0 < m <= 2^31 and 0 <= a, b < 2^31")

    def prefix(self, n: int) -> "HashFamily":
        if n > len(self):
            raise ValueError(f"hash family has {len(self)} functions, {n} requested")
        return HashFamily(self.a[:n], self.b[:n], self.m[:n])

    @staticmethod
    def from_table(family: DataFrame, n_functions: int | None = None) -> "HashFamily":
        """The first ``n_functions`` functions (ids ``0..n-1``) of a family
        table; all of them when ``n_functions`` is None. Raises if an id is
        missing."""
        rows = family.select("hash_id", "a", "b", "m")
        if n_functions is not None:
            rows = rows.where(F.col("hash_id") < n_functions)
        got = sorted((r.hash_id, r.a, r.b, r.m) for r in rows.where(F.col("hash_id") >= 0).collect())
        n = len(got) if n_functions is None else n_functions
        if [g[0] for g in got] != list(range(n)):
            raise ValueError(f"hash family lacks some of the ids 0..{n - 1}")
        return HashFamily(tuple(g[1] for g in got), tuple(g[2] for g in got), tuple(g[3] for g in got))

    @staticmethod
    def generated(n_functions: int, seed: str) -> "HashFamily":
        """A family made from a rule: ``a_i = 1 + H(seed:a:i) mod (P - 1)`` and
        ``b_i = H(seed:b:i) mod P`` with ``P = 2^31 - 1`` and ``H`` the MD5
        prefix used for element codes."""

        def h(text: str) -> int:
            return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)

        p = ELEMENT_MODULUS
        a = tuple(1 + h(f"{seed}:a:{i}") % (p - 1) for i in range(n_functions))
        b = tuple(h(f"{seed}:b:{i}") % p for i in range(n_functions))
        return HashFamily(a, b, (p,) * n_functions)

    def as_array(self) -> Column:
        """The family as a literal ``array<struct<hash_id, a, b, m>>`` column."""
        return F.array(
            *[
                F.struct(
                    F.lit(i).cast("bigint").alias("hash_id"),
                    F.lit(a).cast("bigint").alias("a"),
                    F.lit(b).cast("bigint").alias("b"),
                    F.lit(m).cast("bigint").alias("m"),
                )
                for i, (a, b, m) in enumerate(zip(self.a, self.b, self.m))
            ]
        )


def minhash_kernel(codes: pd.Series, a: np.ndarray, b: np.ndarray, m: np.ndarray) -> pd.Series:
    """Signatures of a batch of code arrays: position i of row r is the least
    ``(a_i * x + b_i) mod m_i`` over the codes of row r.

    All codes of the batch are hashed in one vectorized step and reduced per
    row with ``minimum.reduceat``. Empty rows give None.
    """
    lengths = np.fromiter((0 if c is None else len(c) for c in codes), dtype=np.int64, count=len(codes))
    out = [None] * len(codes)
    nonempty = np.flatnonzero(lengths > 0)
    if len(nonempty) == 0:
        return pd.Series(out, dtype=object)
    flat = np.concatenate([np.asarray(codes.iloc[i], dtype=np.int64) for i in nonempty])
    starts = np.concatenate(([0], np.cumsum(lengths[nonempty])[:-1]))
    result = np.empty((len(nonempty), len(a)), dtype=np.int64)
    # Process functions in chunks to bound the temporary matrix.
    chunk = max(1, (1 << 22) // max(1, len(flat)))
    for lo in range(0, len(a), chunk):
        hi = min(len(a), lo + chunk)
        mm = m[lo:hi, None]
        x = np.mod(flat[None, :], mm)
        h = np.mod(a[lo:hi, None] * x + b[lo:hi, None], mm)
        result[:, lo:hi] = np.minimum.reduceat(h, starts, axis=1).T
    for j, i in enumerate(nonempty):
        out[i] = result[j]
    return pd.Series(out, dtype=object)


def minhash_of(codes: Column | str, family: HashFamily) -> Column:
    """MinHash signature column of an array-of-codes column (vectorized
    pandas UDF over Arrow batches). Empty or NULL arrays give NULL."""
    a = np.array(family.a, dtype=np.int64)
    b = np.array(family.b, dtype=np.int64)
    m = np.array(family.m, dtype=np.int64)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(c: pd.Series) -> pd.Series:
        return minhash_kernel(c, a, b, m)

    return signature(_col(codes))


def _least_of_keys(keys: pd.Series, values: Iterable[np.ndarray]) -> pd.DataFrame:
    """``key, signature``: each key once, with the least of its rows in every
    column of ``values``, which come a few columns at a time."""
    numbers, names = pd.factorize(keys)
    order = np.argsort(numbers, kind="stable")
    starts = np.searchsorted(numbers[order], np.arange(len(names)))
    least = np.hstack([np.minimum.reduceat(some[order], starts, axis=0) for some in values])
    return pd.DataFrame({"key": names, "signature": list(least)})


def partial_signatures(family: HashFamily) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """What makes batches of ``key, code`` into ``key, signature``, each key
    once for a batch."""
    a, b, m = (np.array(v, dtype=np.int64) for v in (family.a, family.b, family.m))
    some = [slice(i, i + AT_ONCE) for i in range(0, len(family), AT_ONCE)]

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                codes = rows["code"].to_numpy(dtype=np.int64)[:, None]
                yield _least_of_keys(rows["key"], (np.mod(a[s] * np.mod(codes, m[s]) + b[s], m[s]) for s in some))

    return reduce


def merge_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One signature per key from partial ones, whose keys stand together."""
    last = None
    for rows in (batch.iloc[i : i + MERGED] for batch in batches for i in range(0, len(batch), MERGED)):
        if last is not None:
            rows = pd.concat([last, rows], ignore_index=True)
        found = _least_of_keys(rows["key"], [np.stack(rows["signature"].to_list())])
        # The last key may go on in the next rows.
        last = found.iloc[-1:].copy()
        yield found.iloc[:-1]
    if last is not None:
        yield last


# Ship this module's code with the tasks that run the signature kernel, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
