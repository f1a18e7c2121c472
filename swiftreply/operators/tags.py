"""Answer speed by question tag.

A question's tags are the ``<...>`` items of its ``tags`` text, each counted
once per question.  Each kept pair is exploded into one row per tag of its
question; a tag carried by a large share of questions is still aggregated
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import epoch_seconds, tag_list
from ..schemas import ANSWER, QUESTION
from .response import MIN_ANSWERS, MIN_DELAY_SECONDS, SECOND, aggregate_delays, kept_pairs

# Column of the waits report: the share still waiting after so many seconds.
WAITING_AFTER = {"waiting_1h": 3_600, "waiting_1d": 86_400, "waiting_7d": 604_800}


def tagged_delays(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """Kept pairs at second precision, one row per tag of the pair's question row.

    Output: ``tag, owneruserid, delay_seconds``.  The question's tag text rides
    along the pair join, so no second join is needed.
    """
    pairs = kept_pairs(posts, SECOND, min_delay_seconds, question_columns=("tags",))
    return pairs.select(F.explode(tag_list("tags")).alias("tag"), "owneruserid", "delay_seconds")


def leaderboard_by_tag(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS,
                       min_answers: int = MIN_ANSWERS) -> DataFrame:
    """Per tag and owner with at least ``min_answers`` kept pairs: ``tag, owneruserid, answers_count, mean_time_delta``."""
    stats = aggregate_delays(tagged_delays(posts, min_delay_seconds), SECOND, by=("tag", "owneruserid"))
    return stats.where(F.col("answers_count") >= min_answers).select(
        "tag", "owneruserid", "answers_count", "mean_time_delta"
    )


def tag_delay_stats(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """Per tag: ``tag, pairs, owners`` (distinct), ``mean_time_delta`` in minutes."""
    per_owner = aggregate_delays(tagged_delays(posts, min_delay_seconds), SECOND, by=("tag", "owneruserid"))
    stats = per_owner.groupBy("tag").agg(
        F.sum("answers_count").alias("pairs"),
        F.count("*").alias("owners"),
        F.sum("delay_sum").alias("delay_sum"),
    )
    return stats.select(
        "tag",
        "pairs",
        "owners",
        (F.col("delay_sum").cast("double") / (F.col("pairs") * F.lit(60)).cast("double")).alias("mean_time_delta"),
    )


def accept_waits(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """Questions with how long they waited for the accepted answer: ``tags, answered, wait`` (seconds).

    A question without an accepted answer still waits, up to the latest creation time of
    any post.  Accepted answers that are missing or came too soon drop their question.
    """
    created = epoch_seconds("creationdate")
    asked = posts.where((F.col("posttypeid") == QUESTION) & created.isNotNull()).select(
        "acceptedanswerid", "tags", created.alias("asked"))
    written = posts.where((F.col("posttypeid") == ANSWER) & F.col("id").isNotNull()).groupBy(
        F.col("id").alias("acceptedanswerid")).agg(F.min(created).alias("written"))
    answered = asked.join(written, "acceptedanswerid").select(
        "tags", F.lit(1).alias("answered"), (F.col("written") - F.col("asked")).alias("wait")
    ).where(F.col("wait") > min_delay_seconds)
    latest = posts.agg(F.max(created)).first()[0]
    waiting = asked.where(F.col("acceptedanswerid").isNull()).select(
        "tags", F.lit(0).alias("answered"), (F.lit(latest) - F.col("asked")).alias("wait"))
    return answered.union(waiting)


def accept_wait_by_tag(posts: DataFrame, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """Per tag: ``tag, questions, answered`` and the shares still waiting after an hour, a day and a week.

    The shares are Kaplan-Meier estimates, so questions that still wait count for as long
    as they have waited.  Questions are first counted per tag and second waited; longer
    waits than the last column asks for are one count, so a tag has a bounded number of
    rows however many questions carry it.
    """
    capped = F.least(F.col("wait"), F.lit(max(WAITING_AFTER.values()) + 1))
    per_wait = accept_waits(posts, min_delay_seconds).select(
        F.explode(tag_list("tags")).alias("tag"), "answered", capped.alias("wait")
    ).groupBy("tag", "wait").agg(F.count("*").alias("questions"), F.sum("answered").alias("answered"))
    as_long = Window.partitionBy("tag").orderBy(F.desc("wait")).rowsBetween(Window.unboundedPreceding, 0)
    stay = per_wait.withColumn("stay", 1 - F.col("answered") / F.sum("questions").over(as_long))
    return stay.groupBy("tag").agg(
        F.sum("questions").alias("questions"), F.sum("answered").alias("answered"),
        *[F.coalesce(F.product(F.when(F.col("wait") <= seconds, F.col("stay"))), F.lit(1.0)).alias(name)
          for name, seconds in WAITING_AFTER.items()])
