"""How accepted-answer delays are distributed: buckets, quantiles, months.

All statistics here aggregate map-side first (counts, sums, quantile and
distinct-count sketches merge across tasks), so a hot owner, month or bucket
never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import utc_month
from .response import MIN_DELAY_SECONDS, SECOND, MIN_ANSWERS, aggregate_delays, kept_pairs

# Delay histogram bucket edges in seconds: 18 s, 1 min, 5 min, 15 min, 1 h, 1 day, 1 week.
# A bucket holds delays in (lower, upper]; the last one has no upper edge.
HISTOGRAM_EDGES = [18, 60, 300, 900, 3600, 86400, 604800]

# Relative rank error of the quantile sketches, as Spark's ``accuracy`` (1 / error).
GLOBAL_QUANTILE_ACCURACY = 10000
OWNER_QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _delays(posts: DataFrame, min_delay_seconds: int) -> DataFrame:
    return kept_pairs(posts, SECOND, min_delay_seconds)


def histogram_buckets(spark: SparkSession, edges=HISTOGRAM_EDGES) -> DataFrame:
    """The fixed bucket table ``lower_seconds, upper_seconds`` (last upper is NULL)."""
    uppers = list(edges[1:]) + [None]
    schema = T.StructType(
        [T.StructField("lower_seconds", T.LongType()), T.StructField("upper_seconds", T.LongType())]
    )
    return spark.createDataFrame(list(zip(edges, uppers)), schema)


def delay_histogram(posts: DataFrame, edges=HISTOGRAM_EDGES, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """Kept pairs and distinct owners per delay bucket, every bucket present.

    Output: ``lower_seconds, upper_seconds, pairs, owners``.  Delays are
    assigned to a bucket by a CASE expression on the scan side; the fixed bucket
    table is then left-joined to the per-bucket result (at most one row per
    bucket, broadcast) so empty buckets appear with zeros.
    """
    spark = posts.sparkSession
    d = F.col("delay_seconds")
    lower = F.lit(None).cast("bigint")
    for edge in sorted(edges):
        # Larger edges wrap the smaller ones, so the largest edge below the delay wins.
        lower = F.when(d > edge, F.lit(edge).cast("bigint")).otherwise(lower)
    bucketed = _delays(posts, min_delay_seconds).select(lower.alias("lower_seconds"), "owneruserid").where(
        F.col("lower_seconds").isNotNull()
    )
    per_owner = bucketed.groupBy("lower_seconds", "owneruserid").agg(F.count("*").alias("_n"))
    stats = per_owner.groupBy("lower_seconds").agg(F.sum("_n").alias("pairs"), F.count("*").alias("owners"))
    # The statistics hold at most one row per bucket, so they are the side to broadcast.
    out = histogram_buckets(spark, edges).join(F.broadcast(stats), "lower_seconds", "left")
    return out.select(
        "lower_seconds",
        "upper_seconds",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("owners", F.lit(0)).cast("bigint").alias("owners"),
    ).orderBy("lower_seconds")


def delay_quantiles(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS,
                    accuracy: int = GLOBAL_QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay in seconds over all kept pairs.

    Output: one row ``pairs, p50, p90, p99``; ``pairs`` is exact.  Each quantile
    is a delay whose rank is within ``pairs / accuracy`` of the exact rank (exact
    for fewer than ``accuracy`` pairs).  NULL quantiles when there is no pair.
    """
    q = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = _delays(posts, min_delay_seconds).agg(F.count("*").alias("pairs"), q.alias("_q"))
    return agg.select(
        "pairs",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def owner_median_delay(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS,
                       min_answers: int = MIN_ANSWERS, accuracy: int = OWNER_QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median delay per owner with at least ``min_answers`` kept pairs.

    Output: ``owneruserid, answers_count`` (exact), ``median_seconds`` (rank
    within ``answers_count / accuracy`` of the exact median rank).
    """
    agg = _delays(posts, min_delay_seconds).groupBy("owneruserid").agg(
        F.count("*").alias("answers_count"),
        F.percentile_approx("delay_seconds", 0.5, accuracy).cast("bigint").alias("median_seconds"),
    )
    return agg.where(F.col("answers_count") >= min_answers)


def distinct_answerers_by_month(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS,
                                rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct owners with kept pairs per answer month (``yyyy-MM``, UTC).

    Uses a HyperLogLog++ sketch per month; its standard error is ``rsd``.
    """
    pairs = _delays(posts, min_delay_seconds).select(utc_month("a_ms").alias("month"), "owneruserid")
    return pairs.groupBy("month").agg(F.approx_count_distinct("owneruserid", rsd).alias("answerers"))


def monthly_owner_stats(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """Per answer month and owner: ``month, owneruserid, answers_count, mean_time_delta``."""
    pairs = _delays(posts, min_delay_seconds).withColumn("month", utc_month("a_ms"))
    return aggregate_delays(pairs, SECOND, by=("month", "owneruserid")).select(
        "month", "owneruserid", "answers_count", "mean_time_delta"
    )


MONTHLY_TOP = 10


def monthly_leaderboard(posts: DataFrame, top_n: int = MONTHLY_TOP, min_delay_seconds: int = MIN_DELAY_SECONDS,
                        min_answers: int = MIN_ANSWERS) -> DataFrame:
    """The ``top_n`` fastest answerers of each answer month, second precision.

    Output: ``month, rank, owneruserid, answers_count, mean_time_delta``; an owner
    needs ``min_answers`` kept pairs within the month; ties on the mean go to
    the lower owner id.  The rank filter lets Spark keep only the best
    ``top_n`` rows per month in every task before the shuffle (window group
    limit), so a month with many answerers never sorts all of them in one task.
    """
    stats = monthly_owner_stats(posts, min_delay_seconds).where(F.col("answers_count") >= min_answers)
    order = Window.partitionBy("month").orderBy("mean_time_delta", "owneruserid")
    ranked = stats.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    return ranked.select("month", "rank", "owneruserid", "answers_count", "mean_time_delta")


def delay_by_question_hour(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """Kept pairs, answerers and mean delay (minutes) by the UTC hour of day the question was asked.

    Output: ``hour`` (0-23), ``pairs``, ``owners`` (distinct), ``mean_time_delta``; hours without a
    kept pair are absent.  Shows when questions get answered fastest.
    """
    ms_per_hour, hours_per_day = 3600000, 24
    hour = F.pmod(((F.col("q_ms") - F.pmod(F.col("q_ms"), F.lit(ms_per_hour))) / F.lit(ms_per_hour)).cast("bigint"),
                  F.lit(hours_per_day)).cast("int")
    per_owner = aggregate_delays(_delays(posts, min_delay_seconds).withColumn("hour", hour), SECOND,
                                 by=("hour", "owneruserid"))
    stats = per_owner.groupBy("hour").agg(
        F.sum("answers_count").alias("pairs"), F.count("*").alias("owners"), F.sum("delay_sum").alias("_sum")
    )
    return stats.select(
        "hour", "pairs", "owners",
        (F.col("_sum").cast("double") / (F.col("pairs") * F.lit(60)).cast("double")).alias("mean_time_delta"),
    )
