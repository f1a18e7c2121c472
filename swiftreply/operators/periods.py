"""Distinct answerers in any period, from small stored summaries of single days.

A day's summary is a mergeable sketch of who answered.  Merging the days of a period
gives its number of distinct answerers without reading posts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_day
from .response import MIN_DELAY_SECONDS, SECOND, kept_pairs

# 2^14 registers: a relative standard error of 0.8%.
SKETCH_BITS = 14


def daily_answerers(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """One row per UTC day with a kept accepted answer: ``day, answerers`` (a sketch of their owners)."""
    pairs = kept_pairs(posts, SECOND, min_delay_seconds)
    return pairs.groupBy(utc_day("a_ms").alias("day")).agg(F.hll_sketch_agg("owneruserid", F.lit(SKETCH_BITS)).alias("answerers"))


def answerers_between(daily: DataFrame, first_day: str, last_day: str) -> int:
    """About how many distinct users answered from ``first_day`` to ``last_day`` (both included)."""
    period = daily.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return period.agg(F.hll_sketch_estimate(F.hll_union_agg("answerers"))).first()[0] or 0


def answerers_by_months(daily: DataFrame) -> DataFrame:
    """All periods of whole months that begin and end with an answer: ``from_month, to_month, answerers``."""
    months = daily.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(F.hll_union_agg("answerers").alias("answerers"))
    # The months' names are as many as the calendar has, and each later month of a period adds one small sketch.
    names = [r["month"] for r in months.select("month").orderBy("month").collect()]
    calendar = F.array(*[F.lit(name) for name in names]) if names else F.array().cast("array<string>")
    periods = months.select("month", "answerers", F.explode(F.filter(calendar, lambda m: m <= F.col("month"))).alias("from_month")).select(
        "answerers", "from_month", F.explode(F.filter(calendar, lambda m: m >= F.col("month"))).alias("to_month"))
    return periods.groupBy("from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("answerers")).alias("answerers"))
