"""When users are active, and when questions are open.

Both reports follow events in the order of time.  A user or a tag may own a large share of
all events, so each day is worked through on its own first; only what crosses midnight is
put together afterwards, from a few rows per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import epoch_ms, tag_list, utc_day
from ..schemas import ANSWER, QUESTION

IDLE_MINUTES = 30


def user_sessions(posts: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Each user's posts in sessions, which end where ``idle_minutes`` or more pass without a post.

    ``posts`` has one row per post.  Output: ``owneruserid, session_start, session_end`` (times of the first and the
    last post)``, posts, questions, answers``.  Posts without an owner or a readable time drop out.
    """
    idle = F.lit(idle_minutes * 60_000)
    made = posts.select("owneruserid", "posttypeid", epoch_ms("creationdate").alias("ms")).where(
        "owneruserid is not null and ms is not null").withColumn("day", utc_day("ms"))
    in_day = Window.partitionBy("owneruserid", "day").orderBy("ms")
    opens = F.coalesce(F.col("ms") - F.lag("ms").over(in_day) >= idle, F.lit(True))
    per_day = made.withColumn("opens", opens.cast("int")).withColumn("n", F.sum("opens").over(in_day)).groupBy(
        "owneruserid", "day", "n").agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.count("*").alias("posts"),
        F.count_if(F.col("posttypeid") == QUESTION).alias("questions"),
        F.count_if(F.col("posttypeid") == ANSWER).alias("answers"))
    numbered = per_day.withColumn("n_last", F.max("n").over(Window.partitionBy("owneruserid", "day")))

    # Only a day's first and last session can go on in another day.
    at_edge = (F.col("n") == 1) | (F.col("n") == F.col("n_last"))
    in_order = Window.partitionBy("owneruserid").orderBy("first")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= idle, F.lit(True))
    joined = numbered.where(at_edge).withColumn("apart", apart.cast("int")).withColumn(
        "session", F.sum("apart").over(in_order)).groupBy("owneruserid", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("posts", "questions", "answers")])
    columns = ["owneruserid", F.timestamp_millis("first").alias("session_start"),
               F.timestamp_millis("last").alias("session_end"), "posts", "questions", "answers"]
    return joined.select(*columns).union(numbered.where(~at_edge).select(*columns))


def open_spans(posts: DataFrame) -> DataFrame:
    """Questions and how long they were open: ``tags, opened, closed`` (epoch milliseconds; null while still open).

    ``posts`` has one row per post.  An accepted answer closes its question; one that is missing, has no readable
    time or is not later than the question drops it.
    """
    ms = epoch_ms("creationdate")
    asked = posts.where((F.col("posttypeid") == QUESTION) & ms.isNotNull()).select("acceptedanswerid", "tags", ms.alias("opened"))
    written = posts.where((F.col("posttypeid") == ANSWER) & ms.isNotNull()).select(
        F.col("id").alias("acceptedanswerid"), ms.alias("closed"))
    closed = asked.join(written, "acceptedanswerid").where("closed > opened").select("tags", "opened", "closed")
    still_open = asked.where("acceptedanswerid is null").select("tags", "opened", F.lit(None).cast("bigint").alias("closed"))
    return closed.union(still_open)


def open_questions_peak(posts: DataFrame) -> DataFrame:
    """Per tag, the most questions open at one moment and the first such moment: ``tag, peak, peak_at``."""
    tagged = open_spans(posts).select(F.explode(tag_list("tags")).alias("tag"), "opened", "closed")
    events = tagged.select("tag", F.explode(F.array(
        F.struct(F.col("opened").alias("ms"), F.lit(1).alias("change")),
        F.struct(F.col("closed").alias("ms"), F.lit(-1).alias("change")))).alias("event")).where("event.ms is not null")
    # A question that closes when another opens is gone by then: one moment, one change.
    moments = events.groupBy("tag", "event.ms").agg(F.sum("event.change").alias("change")).withColumn("day", utc_day("ms"))
    so_far = Window.partitionBy("tag", "day").orderBy("ms")
    in_day = moments.withColumn("open", F.sum("change").over(so_far)).groupBy("tag", "day").agg(
        F.sum("change").alias("change"), F.max(F.struct(F.col("open"), (-F.col("ms")).alias("before"))).alias("most"))
    earlier = Window.partitionBy("tag").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = in_day.withColumn("open", F.coalesce(F.sum("change").over(earlier), F.lit(0)) + F.col("most.open"))
    best = days.groupBy("tag").agg(F.max(F.struct("open", "most.before")).alias("best"))
    return best.select("tag", F.col("best.open").alias("peak"), F.timestamp_millis(-F.col("best.before")).alias("peak_at"))
