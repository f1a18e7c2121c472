"""The dump job: raw XML post and user dumps to a ranking in one sorted TSV file.

Steps, each written to files under the job's output folder so a restarted or
repeated run replaces, rather than trips over, what an earlier run left:

``output/staging/posts``    one narrow parsed row per post line (and ``users``), read once
``output/rejects``          unreadable lines with their reason (the run goes on)
``output/staging/delays``   per-pair delays in ms, Snappy Parquet (first stage)
``output/staging/ranking``  the ranked rows, Snappy Parquet (second stage, unordered)
``output/ranking``          exactly one header-less TSV file: mean, id, name, count

Every write replaces its folder, so a half-written earlier run (including
leftover staging files) never leaks rows into the result.  The function
returns only after the TSV file is committed.

Besides the job, this module holds the ``(spark, data_dir)`` reports over the
dump tables of a data folder (attributes, typed rows, rejects, duplicates,
stage outputs and the load into typed tables).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality, response
from .. import schemas
from ..schemas import TSV_COLUMNS
from ..session import input_key, work_path
from ..sinks import stage, withdraw, write_tsv
from ..sources import dump
from ..sources.tables import read_table

log = logging.getLogger(__name__)

MS = response.MILLISECOND


# --- the job -------------------------------------------------------------------


def delays_from_posts(posts: DataFrame, min_delay_seconds: int = response.MIN_DELAY_SECONDS) -> DataFrame:
    """First stage: ``owneruserid, delay_ms`` per kept pair (over the minimum, known owner)."""
    return response.kept_pairs(posts, MS, min_delay_seconds).select("owneruserid", "delay_ms")


def ranking_from_delays(delays: DataFrame, users: DataFrame, min_answers: int = response.MIN_ANSWERS) -> DataFrame:
    """Second stage: aggregate the delays per owner, keep repeat answerers, attach users (unordered)."""
    stats = response.aggregate_delays(delays, MS).where(F.col("answers_count") >= min_answers)
    return response.attach_users(stats, users).select(*TSV_COLUMNS)


def rank_from_dumps(
    spark: SparkSession,
    post_lines: DataFrame,
    user_lines: DataFrame,
    output: str,
    min_delay_seconds: int = response.MIN_DELAY_SECONDS,
    min_answers: int = response.MIN_ANSWERS,
) -> DataFrame:
    """Run the whole dump job into ``output`` and return the ranking as written.

    ``post_lines`` and ``user_lines`` are ``file, line_no, line`` DataFrames
    (see :func:`swiftreply.sources.dump.read_dump_files` for raw text files).
    Precision is milliseconds.  Returns ``mean_time_delta, owneruserid,
    displayname, answers_count`` ordered by mean then owner id, read from the
    staged second-stage files.
    """
    withdraw(spark, f"{output}/ranking")
    # One parse per dump, staged narrow; rejects and ranking inputs both read it.
    posts = stage(dump.compact(dump.parse_lines(post_lines, dump.POSTS), dump.POSTS), f"{output}/staging/posts")
    users = stage(dump.compact(dump.parse_lines(user_lines, dump.USERS), dump.USERS), f"{output}/staging/users")

    rejected = dump.rejects(posts).unionByName(dump.rejects(users))
    rejected.write.mode("overwrite").parquet(f"{output}/rejects")
    for row in spark.read.parquet(f"{output}/rejects").groupBy("source", "reason").count().collect():
        log.warning("skipped %d %s lines: %s", row["count"], row["source"], row["reason"])

    kept_posts = dump.accepted(posts).select(*dump.POST_FIELDS)
    kept_users = dump.accepted(users).select(*dump.USER_FIELDS)
    delays = stage(delays_from_posts(kept_posts, min_delay_seconds), f"{output}/staging/delays")
    board = stage(ranking_from_delays(delays, kept_users, min_answers), f"{output}/staging/ranking")
    write_tsv(board, f"{output}/ranking")
    return board.orderBy("mean_time_delta", "owneruserid")


def rank_from_dump_files(spark: SparkSession, posts_path, users_path, output: str, **params) -> DataFrame:
    """The dump job over raw XML dump text files (a file, folder or list of paths for each dump)."""
    return rank_from_dumps(spark, dump.read_dump_files(spark, posts_path), dump.read_dump_files(spark, users_path),
                           output, **params)


# --- reports over a data folder's dump tables ----------------------------------------


def _parsed(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return dump.parse_lines(read_table(spark, data_dir, source), source)


def _both(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir, dump.POSTS).unionByName(_parsed(spark, data_dir, dump.USERS))


def dump_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row line of both dumps as a map from attribute name to raw value."""
    return dump.attributes_of(read_table(spark, data_dir, dump.POSTS), read_table(spark, data_dir, dump.USERS))


def dump_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five ranking fields of every readable post line."""
    return dump.posts_from_dump(_parsed(spark, data_dir, dump.POSTS))


def dump_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, display name and reputation of every readable user line."""
    return dump.users_from_dump(_parsed(spark, data_dir, dump.USERS))


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable row lines of both dumps, with a reason, written aside and returned.

    The rejects are saved under the shared folder (replacing an earlier run);
    reading goes on past them.
    """
    path = work_path(spark, "dump_rejects", input_key(data_dir))
    dump.rejects(_both(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dump_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected line counts per dump and reason."""
    return quality.reject_summary(dump.rejects(_both(spark, data_dir)))


def dump_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more readable row lines of the same dump."""
    return quality.dump_duplicate_ids(_both(spark, data_dir))


def delays_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stage of the dump job: ``owneruserid, delay_ms`` per kept pair."""
    return delays_from_posts(dump_posts(spark, data_dir))


def delays_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept delays joined to the owner's user lines before any aggregation.

    An owner with two user lines gets each delay twice; owners without one drop out.
    """
    delays = delays_from_dump(spark, data_dir)
    users = dump_users(spark, data_dir).select(F.col("id").alias("_uid"), "displayname")
    return delays.join(users, delays["owneruserid"] == users["_uid"]).select(
        "owneruserid", "delay_ms", "displayname"
    )


def staged_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-stage delays written as Snappy Parquet and read back from the staging folder."""
    path = work_path(spark, "staged_delays", input_key(data_dir))
    return stage(delays_from_dump(spark, data_dir), path)


def leaderboard_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dump job over the folder's dump tables, output under the shared folder."""
    output = work_path(spark, "leaderboard_from_dump", input_key(data_dir))
    return rank_from_dumps(
        spark, read_table(spark, data_dir, dump.POSTS), read_table(spark, data_dir, dump.USERS), output
    )


def load_dumps(spark: SparkSession, post_lines: DataFrame, user_lines: DataFrame, output: str) -> DataFrame:
    """Load both dumps into typed ``posts`` and ``users`` tables, rejected lines set aside.

    Writes ``output/posts``, ``output/users`` (catalog column names and types,
    absent attributes NULL, text kept raw) and ``output/rejects``, each
    replacing an earlier load; each dump is parsed once, through
    ``output/_staging``.  Returns ``table_name, rows_written,
    lines_rejected``, counted from the written files.
    """
    parts = {"posts": (post_lines, dump.POSTS, schemas.POSTS_SCHEMA), "users": (user_lines, dump.USERS, schemas.USERS_SCHEMA)}
    rejected = None
    for table, (lines, source, schema) in parts.items():
        # Parse once into a staged narrow form; the typed table and the rejects both read it.
        staged = stage(dump.compact(dump.parse_lines(lines, source), source, schema.fieldNames()),
                       f"{output}/_staging/{table}")
        dump.accepted(staged).select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{output}/{table}")
        r = dump.rejects(staged)
        rejected = r if rejected is None else rejected.unionByName(r)
    rejected.write.mode("overwrite").parquet(f"{output}/rejects")

    written = None
    for table in parts:
        n = spark.read.parquet(f"{output}/{table}").agg(F.count("*").alias("rows_written")).select(
            F.lit(table).alias("table_name"), "rows_written"
        )
        written = n if written is None else written.unionByName(n)
    table_of = F.when(F.col("source") == dump.POSTS, F.lit("posts")).otherwise(F.lit("users"))
    lost = spark.read.parquet(f"{output}/rejects").groupBy(table_of.alias("table_name")).agg(
        F.count("*").alias("lines_rejected")
    )
    return written.join(lost, "table_name", "left").select(
        "table_name", "rows_written", F.coalesce("lines_rejected", F.lit(0)).alias("lines_rejected")
    )


def dump_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder's dump tables into typed tables under the shared folder; return the load summary."""
    output = work_path(spark, "dump_to_tables", input_key(data_dir))
    return load_dumps(spark, read_table(spark, data_dir, dump.POSTS), read_table(spark, data_dir, dump.USERS), output)
