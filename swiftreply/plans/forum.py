"""Runnable jobs over a data folder holding the forum's ``posts`` and ``users`` tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from the folder
(declared schemas, column pruning and filter push-down into Parquet) and
returns a lazy DataFrame.  Jobs that write (the named-table and TSV exports)
put their output under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (activity, authority, distribution, factors, periods, quality, response, rings, routing, shifts,
                         similar, tag_sets, tags)
from ..session import input_key, work_path
from ..sinks import save_table, stage, write_tsv
from ..sources.tables import read_post_types, read_posts, read_users, register_catalog, users_projection
from ..sources.text import numbered_lines
from .sql import leaderboard_sql as _leaderboard_statement

MS = response.MILLISECOND


# --- scans -----------------------------------------------------------------


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog ``posts`` table, whole: every row and column as stored."""
    register_catalog(spark, data_dir, ("posts",))
    return spark.table("posts")


def users_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users projected to the ranking's fields ``id, displayname, reputation``; repeats kept."""
    return users_projection(read_users(spark, data_dir))


# --- the ranking, step by step ----------------------------------------------


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions with accepted answer id and creation time in whole epoch seconds."""
    return response.questions(read_posts(spark, data_dir))


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers with owner and creation time in whole epoch seconds."""
    return response.answers(read_posts(spark, data_dir))


def post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's creation text parsed into a UTC timestamp, epoch seconds and milliseconds."""
    return response.post_times(read_posts(spark, data_dir))


def accepted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question joined to its accepted answer, with both creation times in epoch ms."""
    return response.accepted_pairs(read_posts(spark, data_dir))


def response_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay of each accepted answer in seconds, pairs over 18 s with a known owner."""
    return response.response_delays(read_posts(spark, data_dir))


def response_delays_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay of each accepted answer in milliseconds, pairs over 18000 ms with a known owner."""
    return response.response_delays(read_posts(spark, data_dir), MS)


def owner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: kept pairs, delay sum (s) and mean delay (min), second precision."""
    return response.owner_stats(read_posts(spark, data_dir))


def owner_stats_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: kept pairs, delay sum (ms) and mean delay (min), millisecond precision."""
    return response.owner_stats(read_posts(spark, data_dir), MS)


def repeat_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners with at least two kept pairs, second precision; users not read."""
    return response.repeat_answerers(read_posts(spark, data_dir))


def ranking(spark: SparkSession, data_dir: str, precision: str = response.SECOND,
            min_delay_seconds: int = response.MIN_DELAY_SECONDS,
            min_answers: int = response.MIN_ANSWERS) -> DataFrame:
    """The fastest accepted answerers over the folder's posts and users."""
    return response.ranking(
        read_posts(spark, data_dir), read_users(spark, data_dir), precision, min_delay_seconds, min_answers
    )


def first_answer_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per answered question: answer count, delay to the first answer and to the accepted answer."""
    return response.first_answer_delays(read_posts(spark, data_dir))


def leaderboard_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking at millisecond precision (pairs over 18000 ms)."""
    return ranking(spark, data_dir, MS)


def leaderboard_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 rows of the second-precision ranking (a top-k, no full sort)."""
    return response.top(ranking(spark, data_dir), response.PREVIEW_ROWS)


def leaderboard_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking with a 60-second minimum delay and at least 5 answers."""
    return ranking(spark, data_dir, response.SECOND, min_delay_seconds=60, min_answers=5)


def leaderboard_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking as one SQL statement over the catalog tables ``posts`` and ``users``."""
    register_catalog(spark, data_dir)
    return _leaderboard_statement(spark, "posts", "users")


def publish_ranking(
    spark: SparkSession,
    table_name: str,
    posts_table: str = "posts",
    users_table: str = "users",
    preview_rows: int = response.PREVIEW_ROWS,
    mode: str = "errorifexists",
    path: str | None = None,
) -> DataFrame:
    """Rank from catalog tables, save the ranking as ``table_name``, preview it, return it.

    The ranking is computed once: it is written first, and both the preview
    (``show``) and the returned DataFrame read the saved table.  ``mode`` is the
    table writer's; by default an existing table is an error.
    """
    board = response.ranking(spark.table(posts_table), spark.table(users_table))
    saved = save_table(board, table_name, mode=mode, path=path)
    ordered = saved.orderBy("mean_time_delta", "owneruserid")
    ordered.show(preview_rows, truncate=False)
    return ordered


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog job: rank, show the first 20 rows, save as a new named table, return the ranking.

    Each run saves a table of its own name (``fast_answerers_<run id>``) under
    the shared folder, so the fail-if-exists default of the table sink holds.
    """
    register_catalog(spark, data_dir)
    name = f"fast_answerers_{uuid.uuid4().hex[:12]}"
    return publish_ranking(spark, name, path=work_path(spark, "tables", name))


def table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the second-precision ranking as a named table, replacing an earlier save, and read it back."""
    register_catalog(spark, data_dir)
    name = f"fast_answerers_{input_key(data_dir)}"
    board = response.ranking(spark.table("posts"), spark.table("users"))
    return save_table(board, name, mode="overwrite", path=work_path(spark, "tables", name))


def tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the millisecond ranking as one sorted TSV file (replacing earlier output); return its lines."""
    path = work_path(spark, "tsv_export", input_key(data_dir))
    write_tsv(ranking(spark, data_dir, MS), path)
    return numbered_lines(spark, path).select(F.col("line_no").alias("line_number"), "line")


# --- data quality -------------------------------------------------------------


def bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose creation date text cannot be read."""
    return quality.bad_dates(read_posts(spark, data_dir))


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids held by two or more rows, with the number of distinct variants."""
    return quality.duplicate_ids(read_posts(spark, data_dir))


def duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids held by two or more rows, with the number of distinct variants."""
    return quality.duplicate_ids(read_users(spark, data_dir))


def dangling_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions whose accepted answer id matches no answer."""
    return quality.dangling_accepted(read_posts(spark, data_dir))


def accepted_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers accepted by two or more distinct questions."""
    return quality.accepted_twice(read_posts(spark, data_dir))


def negative_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted answers stamped before their question."""
    return quality.negative_delays(read_posts(spark, data_dir))


def unknown_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners with kept pairs but no users row."""
    return quality.unknown_owners(read_posts(spark, data_dir), read_users(spark, data_dir))


def post_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per post type, named from the type lookup."""
    return quality.post_type_counts(read_posts(spark, data_dir), read_post_types(spark, data_dir))


def posts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a posts table with one row per post id, for the ranking jobs to read in place of ``posts``."""
    name = f"posts_latest_{input_key(data_dir)}"
    latest = quality.latest_rows(read_posts(spark, data_dir), "lastactivitydate")
    return save_table(latest, name, mode="overwrite", path=work_path(spark, "tables", name))


# --- distributions --------------------------------------------------------------


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs and distinct owners per fixed delay bucket."""
    return distribution.delay_histogram(read_posts(spark, data_dir))


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 delay in seconds over all kept pairs."""
    return distribution.delay_quantiles(read_posts(spark, data_dir))


def owner_median_delay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median delay per owner with at least two kept pairs."""
    return distribution.owner_median_delay(read_posts(spark, data_dir))


def distinct_answerers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct answerers with kept pairs per month."""
    return distribution.distinct_answerers_by_month(read_posts(spark, data_dir))


def monthly_owner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer speed per owner and month of the answer."""
    return distribution.monthly_owner_stats(read_posts(spark, data_dir))


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest accepted answerers of each month (at least two kept answers that month)."""
    return distribution.monthly_leaderboard(read_posts(spark, data_dir))


def delay_by_question_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs, answerers and mean delay by UTC hour of day the question was asked."""
    return distribution.delay_by_question_hour(read_posts(spark, data_dir))


def leaderboard_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastest accepted answerers within each question tag."""
    return tags.leaderboard_by_tag(read_posts(spark, data_dir))


def tag_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs, answerers and mean delay per question tag."""
    return tags.tag_delay_stats(read_posts(spark, data_dir))


def accept_wait_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question tag, how long questions wait for an accepted answer, those that still wait included."""
    return tags.accept_wait_by_tag(read_posts(spark, data_dir))


# --- the network of askers and answerers ------------------------------------------


def answerer_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authority of each user in the network of who accepts whose answers."""
    return authority.answerer_authority(read_posts(spark, data_dir), work_path(spark, "authority", uuid.uuid4().hex))


def accept_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of three users who accept each other's answers."""
    return rings.accept_rings(_latest(spark, data_dir, "posttypeid", "acceptedanswerid", "owneruserid"))


# --- activity and tags over time, each post once ---------------------------------------


def _latest(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``id`` and ``columns`` of one row per post id."""
    return quality.latest_values(read_posts(spark, data_dir), "lastactivitydate", columns)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's posts in sessions, parted by half an hour without a post."""
    return activity.user_sessions(_latest(spark, data_dir, "posttypeid", "creationdate", "owneruserid"))


def open_questions_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most questions open at one moment, per tag."""
    return activity.open_questions_peak(_latest(spark, data_dir, "posttypeid", "acceptedanswerid", "creationdate", "tags"))


def tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of tags that at least one in a hundred questions carry together."""
    return tag_sets.tag_rules(_latest(spark, data_dir, "posttypeid", "tags"))


def delay_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of steady answer speed of each tag."""
    return shifts.delay_shifts(_latest(spark, data_dir, "posttypeid", "acceptedanswerid", "creationdate", "owneruserid", "tags"))


def answerers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct answerers of every period of whole months, read from stored summaries of single days."""
    posts = _latest(spark, data_dir, "posttypeid", "acceptedanswerid", "creationdate", "owneruserid")
    daily = stage(periods.daily_answerers(posts), work_path(spark, "daily_answerers", input_key(data_dir)))
    return periods.answerers_by_months(daily)


# --- help for open questions, each post once ------------------------------------------


def related_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earlier questions with the most similar titles, for each question."""
    return similar.related_questions(_latest(spark, data_dir, "posttypeid", "creationdate", "title"),
                                     work_path(spark, "related", uuid.uuid4().hex))


def suggested_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users who were fastest on questions with the tags of each question that has no accepted answer."""
    posts = _latest(spark, data_dir, "posttypeid", "acceptedanswerid", "creationdate", "owneruserid", "tags")
    return routing.suggested_answerers(posts, read_users(spark, data_dir))


def fast_answer_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each tag and title word changes the odds of an accepted answer within a day."""
    return factors.fast_answer_factors(_latest(spark, data_dir, "posttypeid", "acceptedanswerid", "creationdate", "tags", "title"))
