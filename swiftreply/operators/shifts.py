"""Days on which the answer speed of a tag changed for good.

A tag's delays are cut into stretches of steady speed.  As cuts lie between days, a tag is
described by three sums per day, however many pairs it has, and the best cuts are found from
these by dynamic programming, one tag at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import tag_list, utc_day
from .response import MIN_DELAY_SECONDS, SECOND, kept_pairs

MIN_PAIRS = 10
PENALTY = 2.0


def stretches(n: np.ndarray, total: np.ndarray, squares: np.ndarray, min_pairs: int = MIN_PAIRS,
              penalty: float = PENALTY) -> list[int]:
    """Where the stretches of a series begin that cost least together.

    Each day has ``n`` values with their ``total`` and sum of ``squares``.  A stretch costs the squared distances from
    its mean, plus ``penalty`` times the variance of all values times the logarithm of their number.
    """
    counts, sums, powers = (np.concatenate(([0], np.cumsum(x))) for x in (n, total, squares))
    everything = counts[-1]
    if everything < min_pairs:
        return [0]
    price = penalty * max(powers[-1] / everything - (sums[-1] / everything) ** 2, 0) * math.log(everything)
    days = len(n)
    cost, used, begin = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[0] = 0
    for end in range(1, days + 1):
        start = np.flatnonzero((counts[end] - counts[:end] >= min_pairs) & np.isfinite(cost[:end]))
        if not len(start):
            continue
        size = counts[end] - counts[start]
        spread = powers[end] - powers[start] - (sums[end] - sums[start]) ** 2 / size
        whole = cost[start] + np.maximum(spread, 0) + price
        ties = start[whole <= whole.min() + 1e-9 * max(1.0, whole.min())]
        best = ties[np.argmin(used[ties])]
        cost[end], used[end], begin[end] = whole[np.searchsorted(start, best)], used[best] + 1, best
    found, end = [], days
    while end:
        end = int(begin[end])
        found.append(end)
    return found[::-1]


def _of_tag(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    n, total = days["n"].to_numpy(), days["total"].to_numpy()
    starts = stretches(n, total, days["squares"].to_numpy())
    pairs = np.add.reduceat(n, starts)
    return pd.DataFrame({
        "tag": days["tag"].iloc[0], "from_day": days["day"].iloc[starts].to_numpy(), "pairs": pairs,
        "typical_minutes": np.exp(np.add.reduceat(total, starts) / pairs) / 60})


def delay_shifts(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """Per tag and stretch of steady answer speed: ``tag, from_day, pairs, typical_minutes`` (geometric mean).

    ``posts`` has one row per post.  Delays count on the day of the answer.
    """
    pairs = kept_pairs(posts, SECOND, min_delay_seconds, question_columns=("tags",))
    delay = F.log(F.col("delay_seconds"))
    days = pairs.select(F.explode(tag_list("tags")).alias("tag"), utc_day("a_ms").alias("day"), delay.alias("x")).groupBy(
        "tag", "day").agg(F.count("*").alias("n"), F.sum("x").alias("total"), F.sum(F.col("x") * F.col("x")).alias("squares"))
    return days.groupBy("tag").applyInPandas(_of_tag, "tag string, from_day date, pairs bigint, typical_minutes double")
