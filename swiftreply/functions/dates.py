"""Strict parsing of the forum's date text.

Dates are zoneless UTC text ``yyyy-MM-dd'T'HH:mm:ss.SSS``.  Anything else --
month 13, a space for ``T``, no or a short fraction, a trailing ``Z``, a bare
date, empty text -- reads as NULL; nothing is rolled over or guessed.

Two guards make the parse exact and independent of the session time zone and
time-parser policy:

* the text must have the exact shape with fields in range (the Spark parser
  alone accepts a one- or two-digit fraction for ``SSS``), and
* a ``Z`` is appended and parsed with ``X``, so the result is an absolute UTC
  instant whatever ``spark.sql.session.timeZone`` says.

All of it is built-in, codegen'd expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DATE_PATTERN

_SHAPE = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text) -> Column:
    """UTC timestamp for well-formed date text, else NULL."""
    text = _col(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(DATE_PATTERN + "X"))
    return F.when(text.rlike(_SHAPE), parsed)


def epoch_ms(text) -> Column:
    """Milliseconds since 1970-01-01 UTC for well-formed date text, else NULL."""
    return F.unix_millis(parse_date(text))


def epoch_seconds(text) -> Column:
    """Whole seconds since 1970-01-01 UTC (fraction dropped) for well-formed date text, else NULL."""
    return F.unix_seconds(parse_date(text))


def is_valid_date(text) -> Column:
    """True when the text is a readable date; never NULL."""
    return parse_date(text).isNotNull()


_MS_PER_DAY = 86400000


def utc_day(ms) -> Column:
    """UTC calendar date of an epoch-millisecond instant.

    Computed from whole days since 1970-01-01, so no session time zone enters.
    """
    ms = _col(ms)
    days = ((ms - F.pmod(ms, F.lit(_MS_PER_DAY))) / F.lit(_MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ms) -> Column:
    """``yyyy-MM`` of an epoch-millisecond instant in UTC."""
    return F.date_format(utc_day(ms), "yyyy-MM")
