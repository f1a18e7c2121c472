"""Strict text-to-integer casts for raw dump attributes.

A value counts as an integer only if it is an optional minus sign followed by
decimal digits and fits the target type; spaces, line breaks, ``+``, exponents or fractions
give NULL.  Spark's own cast is more lenient (it trims and accepts ``+``), so
the shape is checked first and ``try_cast`` enforces the range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(text) -> Column:
    """BIGINT from integer text, NULL when malformed or outside 64-bit range."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def strict_int(text) -> Column:
    """INT from integer text, NULL when malformed or outside 32-bit range."""
    text = _col(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))
