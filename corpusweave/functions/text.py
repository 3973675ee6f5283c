"""Column expressions for line cleanup, tokenizing and word shingles.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation (array lambdas are interpreted, but stay in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_value(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with the column ``name``, which is worked out once for each row.

    Spark copies the expression of a plain column into every filter on it and
    what builds on it, so a text would be split many times. It does not do so with
    what comes out of an ``explode``."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def strip_one_cr(line: Column | str) -> Column:
    """Drop one trailing carriage return, as left by files with CRLF endings."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.char_length(line) - 1)).otherwise(line)


def strip_trailing_tabs(line: Column | str) -> Column:
    """Drop every tab at the end of a line (so trailing empty fields vanish)."""
    return F.regexp_replace(_col(line), r"\t+\z", "")


def tab_fields(line: Column | str) -> Column:
    """Split a cleaned line at every tab, keeping empty inner fields."""
    return F.split(_col(line), "\t", -1)


def tokens(text: Column | str) -> Column:
    """Split text into tokens at each single space (U+0020).

    Trailing spaces are dropped first; leading and doubled spaces give empty
    tokens; an empty text is one empty token and a text of only spaces has
    none. No case folding or Unicode normalisation. NULL text gives NULL,
    which callers treat as no tokens.
    """
    text = _col(text)
    trimmed = F.rtrim(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def shingle_array(words: Column | str, k: int) -> Column:
    """All runs of ``k`` consecutive words joined by one space, in text order.

    Arrays shorter than ``k`` give an empty array; the guard matters because
    ``sequence(0, -1)`` would count down instead of being empty.
    """
    if k < 1:
        raise ValueError("shingle size k must be at least 1")
    words = _col(words)
    n = F.size(words)
    return F.when(
        n >= k,
        F.transform(
            F.sequence(F.lit(1), n - k + 1),
            lambda i: F.array_join(F.slice(words, i, k), " "),
        ),
    ).otherwise(F.array().cast("array<string>"))
