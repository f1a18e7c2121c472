"""Column expressions shared by every job; all are built-in Spark functions."""

from .dates import epoch_ms, epoch_seconds, is_valid_date, parse_date, utc_day, utc_month
from .numbers import strict_int, strict_long

__all__ = [
    "epoch_ms",
    "epoch_seconds",
    "is_valid_date",
    "parse_date",
    "utc_day",
    "utc_month",
    "strict_int",
    "strict_long",
]
