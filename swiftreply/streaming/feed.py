"""Jobs over the post change feed, read with Structured Streaming.

The feed delivers post versions: ``version`` 1 on creation, +1 per change,
the higher version wins.  Messages may arrive late (after a later version of
the same post) or twice.  Every job here converges to the same answer whatever
the arrival order, and survives a stop: progress lives in a checkpoint folder
and every micro-batch is applied idempotently, so a replayed batch changes
nothing.

* :func:`upsert_posts` merges the feed into a posts table keyed by post id.
* :func:`rank_from_feed` additionally republishes the ranking after each batch.
* :func:`hourly_arrivals` keeps exact per-hour delivery and post counts.
* :func:`watch_answers` keeps what is needed to tell which questions stay unanswered.

The ``(spark, data_dir)`` jobs at the bottom run a stream to completion
(``availableNow``) over a data folder's ``post_feed`` table and return the
final result.  Their tables and checkpoints live under the shared folder, keyed
by the input path, so running a job again resumes its stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import parse_date, utc_day
from ..operators import response
from ..schemas import ANSWER, FEED_SCHEMA, QUESTION
from ..session import file_versions, input_key, is_directory, path_exists, shuffle_partitions, work_path
from ..sinks import CompactedTable, newest_per_key, read_upserted, upsert_latest
from ..sources.tables import read_table, read_users, table_path

KEY = "post_id"
VERSION = "version"
HOURLY_KEY = ("window_start", KEY)
ANSWER_WITHIN = "24 hours"
FEED_COLUMNS = [
    "post_id", "version", "arrived_at", "posttypeid", "parentid", "acceptedanswerid",
    "creationdate", "owneruserid", "score", "title", "tags",
]


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path`` as a streaming DataFrame with the declared feed schema.

    ``path`` is a folder of Parquet files, or a single Parquet file (then its
    folder is watched for that file name).
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def feed_as_posts(latest: DataFrame) -> DataFrame:
    """Newest feed versions shaped as catalog posts (``id`` = ``post_id``) for the ranking operators."""
    return latest.select(
        F.col("post_id").alias("id"), "posttypeid", "acceptedanswerid", "creationdate", "owneruserid", "tags"
    )


def _run(stream: DataFrame, batch_fn, checkpoint: str, output_mode: str = "append", partitions: int | None = None) -> None:
    with shuffle_partitions(stream.sparkSession, partitions):
        query = (
            stream.writeStream.foreachBatch(batch_fn)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def upsert_posts(spark: SparkSession, feed: DataFrame, target: str, checkpoint: str) -> None:
    """Merge the feed stream into the posts table at ``target``; newest version per post wins."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.select(*FEED_COLUMNS), target, KEY, VERSION)

    _run(feed, apply, checkpoint)


def upsert_and_clean_up(spark: SparkSession, feed: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Merge the feed stream into the posts table below ``folder`` and clean it up after each batch; return the table.

    A long-running stream would clean up less often: each time costs as much as the table is large.
    """
    table = CompactedTable(spark, folder, KEY, VERSION)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*FEED_COLUMNS))
        table.clean_up()

    _run(feed, apply, checkpoint)
    return table.read()


def rank_from_feed(spark: SparkSession, feed: DataFrame, users: DataFrame, folder: str) -> None:
    """Keep ``folder/posts`` current from the feed and republish ``folder/ranking`` after each batch.

    The ranking (second precision, default thresholds) is computed from the merged
    posts with built-in joins and aggregates and replaces the published one, so a
    replayed batch republishes the same ranking.  A run without new messages
    publishes once too, as the users may have changed.  Publishing reads five columns of
    all posts: a long-running stream sets how often by its trigger, not by its messages.
    """
    posts_path, ranking_path = f"{folder}/posts", f"{folder}/ranking"
    published = []

    def publish() -> None:
        posts = feed_as_posts(read_upserted(spark, posts_path, KEY, VERSION))
        response.ranking(posts, users).write.mode("overwrite").parquet(ranking_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.select(*FEED_COLUMNS), posts_path, KEY, VERSION)
        publish()
        published.append(batch_id)

    _run(feed, apply, f"{folder}/_checkpoint")
    if not published and path_exists(spark, posts_path):
        publish()


def published_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking last published under ``folder`` (empty before the first publication)."""
    if path_exists(spark, f"{folder}/ranking"):
        return spark.read.parquet(f"{folder}/ranking").orderBy("mean_time_delta", "owneruserid")
    return spark.createDataFrame(
        [], "owneruserid bigint, mean_time_delta double, answers_count bigint, displayname string, reputation int"
    )


def hourly_arrivals(spark: SparkSession, feed: DataFrame, target: str, checkpoint: str,
                    lateness: str | None = None, partitions: int | None = None) -> None:
    """Maintain exact deliveries per (arrival hour, post) at ``target``.

    A streaming aggregation keeps the running count per hour and post in its
    state store and emits changed counts each batch (update mode); the counts
    only grow, so the merge keeps the larger one and a replay is harmless.

    With ``lateness`` (e.g. ``"6 hours"``), a watermark on ``arrived_at`` lets
    Spark drop the state of hours older than that, bounding state size; a
    message delivered later than the bound would then be ignored.  Without it
    (the default) nothing is ever dropped.  ``partitions`` sets the number of
    state partitions on the first start (default: ``spark.sql.shuffle.partitions``).
    """
    if lateness:
        feed = feed.withWatermark("arrived_at", lateness)
    # Grouping by the window itself (not its start) keeps the event-time marker that lets a
    # watermark evict finished hours.
    counts = (
        feed.groupBy(F.window("arrived_at", "1 hour").alias("_window"), KEY)
        .agg(F.count("*").alias("deliveries"))
        .select(F.col("_window.start").alias("window_start"), KEY, "deliveries")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, target, HOURLY_KEY, "deliveries")

    _run(counts, apply, checkpoint, output_mode="update", partitions=partitions)


def watch_answers(spark: SparkSession, feed: DataFrame, folder: str) -> None:
    """Note each question's arrival, the first arrival of an answer to it, and how far the feed has come.

    Only first versions count.  Of a question's answers one time is kept per batch, so
    many answers cost one row, and a batch that is applied again changes nothing.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        created = batch.where(F.col(VERSION) == 1)
        upsert_latest(created.where(F.col("posttypeid") == QUESTION).select(KEY, VERSION, "arrived_at", "title", "tags"),
                      f"{folder}/questions", KEY, VERSION)
        answers = created.where((F.col("posttypeid") == ANSWER) & F.col("parentid").isNotNull())
        answers.groupBy("parentid").agg(F.min("arrived_at").alias("answered_at")).write.mode("append").parquet(f"{folder}/answers")
        batch.agg(F.max("arrived_at").alias("latest")).write.mode("append").parquet(f"{folder}/clock")

    _run(feed, apply, f"{folder}/_checkpoint")


def unanswered(spark: SparkSession, folder: str, within: str = ANSWER_WITHIN) -> DataFrame:
    """Questions noted in ``folder`` that got no answer ``within`` that time, once it has passed: one alert for each.

    Output: ``question_id, title, tags, alert_at``.  An answer that comes after the alert does not withdraw it.
    """
    asked = read_upserted(spark, f"{folder}/questions", KEY, VERSION).withColumn("alert_at", F.col("arrived_at") + F.expr(f"interval {within}"))
    latest = spark.read.parquet(f"{folder}/clock").agg(F.max("latest")).first()[0]
    answers = spark.read.parquet(f"{folder}/answers").groupBy("parentid").agg(F.min("answered_at").alias("answered_at"))
    in_time = (F.col(KEY) == F.col("parentid")) & (F.col("answered_at") <= F.col("alert_at"))
    return asked.where(F.col("alert_at") <= F.lit(latest)).join(answers, in_time, "left_anti").select(
        F.col(KEY).alias("question_id"), "title", "tags", "alert_at")


def question_versions(feed: DataFrame) -> DataFrame:
    """When each version of a post was the newest one that had arrived: ``seen_from``, ``seen_until`` (null: still is).

    A version that arrives after a higher one never shows.
    """
    versions = feed.dropDuplicates([KEY, VERSION])
    arrived = Window.partitionBy(KEY).orderBy("arrived_at", VERSION)
    highest = F.max(VERSION).over(arrived.rowsBetween(Window.unboundedPreceding, -1))
    newer = versions.withColumn("highest", highest).where(F.col("highest").isNull() | (F.col(VERSION) > F.col("highest")))
    return newer.drop("highest").withColumns(
        {"seen_from": F.col("arrived_at"), "seen_until": F.lead("arrived_at").over(arrived)})


def questions_as_answered(feed: DataFrame) -> DataFrame:
    """Each answer beside the version of its question that was the newest when the answer was written.

    Output: ``answer_id, question_id, answered_at`` and the question's ``version, score, title, tags,
    acceptedanswerid``, null if none had arrived by then.  At any time one version at most is the newest, so the join
    gives one row per answer, also where very many answers share a question.
    """
    latest = newest_per_key(feed.select(KEY, VERSION, "posttypeid", "parentid", "creationdate"), KEY, VERSION)
    answers = latest.where((F.col("posttypeid") == ANSWER) & F.col("parentid").isNotNull()).select(
        F.col(KEY).alias("answer_id"), F.col("parentid").alias("question_id"), parse_date("creationdate").alias("answered_at"),
    ).where("answered_at is not null")
    shown = ["version", "score", "title", "tags", "acceptedanswerid"]
    then = question_versions(feed).select(KEY, "seen_from", "seen_until", *shown)
    newest_then = ((F.col("question_id") == F.col(KEY)) & (F.col("seen_from") <= F.col("answered_at"))
                   & (F.col("seen_until").isNull() | (F.col("answered_at") < F.col("seen_until"))))
    return answers.join(then, newest_then, "left").select("answer_id", "question_id", "answered_at", *shown)


# --- jobs over a data folder ------------------------------------------------------------


# Layout of the state and tables a job keeps between runs; a change to it gets new folders,
# so a stream never resumes from a checkpoint written with another layout.
STATE_LAYOUT = "layout5"


def _folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its state for this feed.

    The files that a job has seen are noted.  New files go on with the same state; once a
    noted file has changed or is gone, the feed was replaced and is read from the start.
    """
    base = work_path(spark, "feed", STATE_LAYOUT, job, input_key(data_dir))
    notes = f"{base}/files"
    now, seen, start = file_versions(spark, table_path(data_dir, "post_feed")), {}, 0
    if path_exists(spark, notes):
        noted = spark.read.parquet(notes)
        start = noted.agg(F.max("start")).first()[0]
        seen = {r["name"]: r["version"] for r in noted.where(F.col("start") == start).collect()}
    if any(now.get(name) != version for name, version in seen.items()):
        start, seen = start + 1, {}
    new = [(start, name, version) for name, version in now.items() if name not in seen]
    if new:
        spark.createDataFrame(new, "start int, name string, version string").coalesce(1).write.mode("append").parquet(notes)
    return f"{base}/{start}"


def _latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _folder(spark, "posts", data_dir)
    feed = read_feed(spark, table_path(data_dir, "post_feed"))
    upsert_posts(spark, feed, f"{folder}/table", f"{folder}/_checkpoint")
    return read_upserted(spark, f"{folder}/table", KEY, VERSION).select(*FEED_COLUMNS)


def feed_upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table merged from the feed stream: one row per post id, its newest version."""
    return _latest_posts(spark, data_dir)


def feed_response_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept accepted-answer delays (seconds) over the newest version of each feed post."""
    posts = feed_as_posts(_latest_posts(spark, data_dir))
    return response.response_delays(posts).select("question_id", "answer_id", "owneruserid", "delay_seconds")


def feed_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs and mean delay (minutes) per UTC day the answer was written, from the feed."""
    posts = feed_as_posts(_latest_posts(spark, data_dir))
    pairs = response.kept_pairs(posts).withColumn("day", utc_day(F.col("a_ms")))
    stats = response.aggregate_delays(pairs, by=("day",))
    return stats.select("day", F.col("answers_count").alias("pairs"), "mean_time_delta")


def leaderboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking kept current from the feed stream; returns the last published ranking.  A rerun resumes the stream."""
    folder = _folder(spark, "leaderboard", data_dir)
    rank_from_feed(spark, read_feed(spark, table_path(data_dir, "post_feed")), read_users(spark, data_dir), folder)
    return published_ranking(spark, folder)


def feed_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and distinct posts per UTC hour of arrival, from the streaming counts."""
    folder = _folder(spark, "hourly", data_dir)
    path = table_path(data_dir, "post_feed")
    hourly_arrivals(spark, read_feed(spark, path), f"{folder}/table", f"{folder}/_checkpoint")
    per_post = read_upserted(spark, f"{folder}/table", HOURLY_KEY, "deliveries")
    return per_post.groupBy("window_start").agg(
        F.sum("deliveries").alias("deliveries"), F.count("*").alias("posts")
    )


def feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages (post id and version) delivered more than once."""
    feed = read_table(spark, data_dir, "post_feed")
    return (
        feed.groupBy(KEY, VERSION).agg(F.count("*").alias("deliveries")).where(F.col("deliveries") >= 2)
    )


def feed_late_rows(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """First versions that reached the feed more than ``lateness_seconds`` after the post was created."""
    feed = read_table(spark, data_dir, "post_feed").where(F.col(VERSION) == 1)
    created = parse_date("creationdate")
    late = F.unix_micros("arrived_at") - F.unix_micros(created)
    rows = feed.select(KEY, "arrived_at", created.alias("created_at"), late.alias("_late_us"))
    return rows.where(F.col("_late_us") > lateness_seconds * 1_000_000).select(
        KEY,
        "arrived_at",
        "created_at",
        F.floor(F.col("_late_us") / F.lit(1_000_000)).cast("bigint").alias("late_seconds"),
    )


def unanswered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for each question of the feed without an answer within 24 hours.  A rerun resumes the stream."""
    folder = _folder(spark, "alerts", data_dir)
    watch_answers(spark, read_feed(spark, table_path(data_dir, "post_feed")), folder)
    return unanswered(spark, folder)


def question_at_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer of the feed beside its question as it read when the answer was written."""
    return questions_as_answered(read_table(spark, data_dir, "post_feed"))
