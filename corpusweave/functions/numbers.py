"""Strict parsing of the integer and decimal fields of landed text lines.

Spark's casts are lenient (they trim blanks and accept forms such as ``1d``),
so every field is first checked against an explicit pattern. Patterns end in
``\\z`` rather than ``$``: in Java regular expressions ``$`` also matches just
before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal integer: optional sign, then digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional surrounding spaces, optional sign, digits with an
# optional fraction or a fraction alone, and an optional exponent.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int64(field: Column | str) -> Column:
    """The field as a BIGINT, or NULL unless it is a plain signed integer
    that fits in 64 bits ('+17' and '0017' give 17; ' 9' and '9.0' give NULL)."""
    field = _col(field)
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_number(field: Column | str) -> Column:
    """The field as a DOUBLE, or NULL unless it matches ``NUMBER_PATTERN``.
    Huge exponents give infinity, as Java's double parsing does."""
    field = _col(field)
    return F.when(field.rlike(NUMBER_PATTERN), F.trim(field).try_cast("double"))
