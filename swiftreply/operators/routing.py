"""Routing of open questions to users who were fast on questions with the same tags.

Few users can be among the fastest for a set of tags, and bounds of a user's mean tell which.  A
set's mean covers all pairs of the user with one of its tags, and maybe more of the user's pairs:
at best the fastest ones, at worst the slowest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import spread, tag_list
from ..schemas import QUESTION
from ..session import work_path
from ..sinks import stage
from .response import MIN_ANSWERS, MIN_DELAY_SECONDS, SECOND, kept_pairs

SUGGESTIONS = 5


def speed_bounds(delays: DataFrame, solved: DataFrame, min_answers: int) -> DataFrame:
    """Bounds in whole seconds of each user's mean for any set with a tag: ``tag, owneruserid, low, high``.

    ``high`` is null where the tag alone doesn't make the user a candidate.
    """
    fastest = Window.partitionBy("owneruserid").orderBy("delay_seconds")
    least = delays.withColumn("place", F.row_number().over(fastest)).where(F.col("place") <= min_answers).groupBy(
        "owneruserid").agg(F.count("*").alias("n"), F.avg("delay_seconds").alias("least")).where(F.col("n") >= min_answers)
    users = solved.groupBy("owneruserid").agg(
        F.sum("answers").alias("all"), F.min("shortest").alias("shortest"), F.max("longest").alias("longest")).join(least, "owneruserid")
    tagged = solved.select("owneruserid", "answers", "delay", F.explode("solved").alias("tag")).groupBy("tag", "owneruserid").agg(
        F.sum("answers").alias("answers"), F.sum("delay").alias("delay"))

    def mean_with(others: str):
        return (F.col("delay") + (F.col("all") - F.col("answers")) * F.col(others)) / F.col("all")

    return tagged.join(users, "owneruserid").select(
        "tag", "owneruserid", F.floor(F.greatest("least", mean_with("shortest"))).alias("low"),
        F.when(F.col("answers") >= min_answers, F.ceil(mean_with("longest"))).alias("high"))


def possible_answerers(sets: DataFrame, bounds: DataFrame, wanted: int) -> DataFrame:
    """Users who can be among the ``wanted`` fastest of each set of tags: ``tags, owneruserid``."""
    by_high = Window.partitionBy("tag").orderBy("high")
    limits = bounds.where("high is not null").withColumn("place", F.row_number().over(by_high)).where(
        F.col("place") <= wanted).groupBy("tag").agg(F.count("*").alias("n"), F.max("high").alias("limit")).where(
        F.col("n") == wanted).select("tag", "limit")
    able = bounds.join(limits, "tag", "left").where("limit is null or low <= limit").select("tag", "owneruserid", "low")
    tagged = sets.select("tags", F.explode("tags").alias("tag"))
    within = tagged.join(limits, "tag", "left").groupBy("tags").agg(F.min("limit").alias("limit"))
    by_one = spread(within.select("*", F.explode("tags").alias("tag")), "tags", "tag").join(able, "tag").where(
        "limit is null or low <= limit").select("tags", "owneruserid", "limit")
    # Each tag they share bounds the same mean, so all have to allow it.
    return spread(by_one, "tags", "owneruserid").distinct().select("*", F.explode("tags").alias("tag")).join(bounds, ["tag", "owneruserid"]).groupBy(
        "tags", "owneruserid").agg(F.max("low").alias("low"), F.max("limit").alias("limit")).where(
        "limit is null or low <= limit").select("tags", "owneruserid")


def suggested_answerers(posts: DataFrame, users: DataFrame, suggestions: int = SUGGESTIONS,
                        min_answers: int = MIN_ANSWERS, min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """The fastest users for each question without an accepted answer.

    ``posts`` has one row per post.  A user is a candidate with ``min_answers`` kept pairs whose
    questions share a tag with the open one.  Output: ``question_id, rank, userid, answers_count,
    mean_time_delta``; the asker is never suggested, and repeated ``users`` rows change nothing.

    Candidates depend on the tags only, so they are ranked once per distinct set of tags, from
    pairs summed per user and set.
    """
    folder = work_path(posts.sparkSession, "suggested", uuid.uuid4().hex)
    tags = F.array_sort(tag_list("tags")).alias("tags")
    known = users.select(F.col("id").alias("owneruserid"))
    delays = stage(kept_pairs(posts, SECOND, min_delay_seconds, question_columns=("tags",)).select(
        "owneruserid", "delay_seconds", tags).where(F.size("tags") > 0).join(known, "owneruserid", "left_semi"), f"{folder}/delays")
    waiting = stage(posts.where((F.col("posttypeid") == QUESTION) & F.col("acceptedanswerid").isNull()).select(
        F.col("id").alias("question_id"), F.col("owneruserid").alias("asker"), tags), f"{folder}/waiting")
    solved = stage(delays.groupBy(F.col("tags").alias("solved"), "owneruserid").agg(
        F.count("*").alias("answers"), F.sum("delay_seconds").alias("delay"),
        F.min("delay_seconds").alias("shortest"), F.max("delay_seconds").alias("longest")), f"{folder}/solved")

    # One more than asked for, since the asker may be among them.
    bounds = stage(speed_bounds(delays, solved, min_answers), f"{folder}/bounds")
    possible = stage(possible_answerers(waiting.select("tags").distinct(), bounds, suggestions + 1), f"{folder}/possible")
    speed = spread(possible, "tags", "owneruserid").join(solved, "owneruserid").where(F.arrays_overlap("tags", "solved")).groupBy(
        "tags", F.col("owneruserid").alias("userid")).agg(
        F.sum("answers").alias("answers_count"), F.sum("delay").alias("delay")
    ).where(F.col("answers_count") >= min_answers).select("tags", F.struct(
        (F.col("delay").cast("double") / (60 * F.col("answers_count")).cast("double")).alias("mean_time_delta"),
        "userid", "answers_count").alias("user"))
    fastest = Window.partitionBy("tags").orderBy("user")
    best = speed.withColumn("place", F.row_number().over(fastest)).where(F.col("place") <= suggestions + 1).groupBy("tags").agg(
        F.array_sort(F.collect_list("user")).alias("users"))
    others = F.slice(F.filter("users", lambda user: ~user["userid"].eqNullSafe(F.col("asker"))), 1, suggestions)
    return waiting.join(best, "tags").select("question_id", F.posexplode(others).alias("place", "user")).select(
        "question_id", (F.col("place") + 1).alias("rank"), "user.userid", "user.answers_count", "user.mean_time_delta")
