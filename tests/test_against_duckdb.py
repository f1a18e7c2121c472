"""Every job with a DuckDB statement returns the statement's rows, on clean and on dirty tables."""

import pytest

from helpers import assert_same_rows, duckdb_result, spark_rows
from conftest import data_root
from swiftreply.plans import dump_job, expected_sql, forum
from swiftreply.streaming import feed

# job, statement, the columns whose sequence is part of the result
CASES = {
    "questions": (forum.questions, expected_sql.QUESTIONS, None),
    "answers": (forum.answers, expected_sql.ANSWERS, None),
    "post_times": (forum.post_times, expected_sql.POST_TIMES, None),
    "accepted_pairs": (forum.accepted_pairs, expected_sql.ACCEPTED_PAIRS, None),
    "response_delays": (forum.response_delays, expected_sql.RESPONSE_DELAYS, None),
    "response_delays_ms": (forum.response_delays_ms, expected_sql.RESPONSE_DELAYS_MS, None),
    "owner_stats": (forum.owner_stats, expected_sql.OWNER_STATS, None),
    "owner_stats_ms": (forum.owner_stats_ms, expected_sql.OWNER_STATS_MS, None),
    "repeat_answerers": (forum.repeat_answerers, expected_sql.REPEAT_ANSWERERS, None),
    "ranking": (forum.ranking, expected_sql.LEADERBOARD, ("mean_time_delta", "owneruserid")),
    "leaderboard": (forum.leaderboard, expected_sql.LEADERBOARD, ("mean_time_delta", "owneruserid")),
    "leaderboard_sql": (forum.leaderboard_sql, expected_sql.LEADERBOARD, ("mean_time_delta", "owneruserid")),
    "table_export": (forum.table_export, expected_sql.LEADERBOARD, None),
    "leaderboard_ms": (forum.leaderboard_ms, expected_sql.LEADERBOARD_MS, ("mean_time_delta", "owneruserid")),
    "leaderboard_top20": (forum.leaderboard_top20, expected_sql.LEADERBOARD_TOP20, ("mean_time_delta", "owneruserid")),
    "leaderboard_thresholds": (forum.leaderboard_thresholds, expected_sql.LEADERBOARD_THRESHOLDS, ("mean_time_delta", "owneruserid")),
    "tsv_export": (forum.tsv_export, expected_sql.TSV_EXPORT, ("line_number",)),
    "first_answer_delays": (forum.first_answer_delays, expected_sql.FIRST_ANSWER_DELAYS, None),
    "catalog_scan": (forum.catalog_scan, expected_sql.CATALOG_SCAN, None),
    "users_scan": (forum.users_scan, expected_sql.USERS_SCAN, None),
    "bad_dates": (forum.bad_dates, expected_sql.BAD_DATES, None),
    "duplicate_posts": (forum.duplicate_posts, expected_sql.DUPLICATE_POSTS, None),
    "duplicate_user_ids": (forum.duplicate_user_ids, expected_sql.DUPLICATE_USER_IDS, None),
    "dangling_accepted": (forum.dangling_accepted, expected_sql.DANGLING_ACCEPTED, None),
    "accepted_twice": (forum.accepted_twice, expected_sql.ACCEPTED_TWICE, None),
    "negative_delays": (forum.negative_delays, expected_sql.NEGATIVE_DELAYS, None),
    "unknown_owners": (forum.unknown_owners, expected_sql.UNKNOWN_OWNERS, None),
    "post_type_counts": (forum.post_type_counts, expected_sql.POST_TYPE_COUNTS, None),
    "monthly_owner_stats": (forum.monthly_owner_stats, expected_sql.MONTHLY_OWNER_STATS, None),
    "monthly_leaderboard": (forum.monthly_leaderboard, expected_sql.MONTHLY_LEADERBOARD, None),
    "delay_by_question_hour": (forum.delay_by_question_hour, expected_sql.DELAY_BY_QUESTION_HOUR, None),
    "delay_histogram": (forum.delay_histogram, expected_sql.DELAY_HISTOGRAM, ("lower_seconds",)),
    "leaderboard_by_tag": (forum.leaderboard_by_tag, expected_sql.LEADERBOARD_BY_TAG, None),
    "posts_latest": (forum.posts_latest, expected_sql.POSTS_LATEST, None),
    "accept_wait_by_tag": (forum.accept_wait_by_tag, expected_sql.ACCEPT_WAIT_BY_TAG, None),
    "tag_delay_stats": (forum.tag_delay_stats, expected_sql.TAG_DELAY_STATS, None),
    "dump_attributes": (dump_job.dump_attributes, expected_sql.DUMP_ATTRIBUTES, None),
    "dump_posts": (dump_job.dump_posts, expected_sql.DUMP_POSTS, None),
    "dump_users": (dump_job.dump_users, expected_sql.DUMP_USERS, None),
    "dump_rejects": (dump_job.dump_rejects, expected_sql.DUMP_REJECTS, None),
    "dump_reject_summary": (dump_job.dump_reject_summary, expected_sql.DUMP_REJECT_SUMMARY, None),
    "dump_duplicate_ids": (dump_job.dump_duplicate_ids, expected_sql.DUMP_DUPLICATE_IDS, None),
    "delays_from_dump": (dump_job.delays_from_dump, expected_sql.DELAYS_FROM_DUMP, None),
    "staged_delays": (dump_job.staged_delays, expected_sql.DELAYS_FROM_DUMP, None),
    "delays_with_users": (dump_job.delays_with_users, expected_sql.DELAYS_WITH_USERS, None),
    "leaderboard_from_dump": (dump_job.leaderboard_from_dump, expected_sql.LEADERBOARD_FROM_DUMP,
                              ("mean_time_delta", "owneruserid")),
    "dump_to_tables": (dump_job.dump_to_tables, expected_sql.DUMP_TO_TABLES, None),
    "feed_upsert_posts": (feed.feed_upsert_posts, expected_sql.FEED_UPSERT_POSTS, None),
    "feed_response_delays": (feed.feed_response_delays, expected_sql.FEED_RESPONSE_DELAYS, None),
    "feed_daily_delays": (feed.feed_daily_delays, expected_sql.FEED_DAILY_DELAYS, None),
    "leaderboard_feed": (feed.leaderboard_feed, expected_sql.LEADERBOARD_FEED, ("mean_time_delta", "owneruserid")),
    "feed_arrivals_hourly": (feed.feed_arrivals_hourly, expected_sql.FEED_ARRIVALS_HOURLY, None),
    "feed_duplicates": (feed.feed_duplicates, expected_sql.FEED_DUPLICATES, None),
    "user_sessions": (forum.user_sessions, expected_sql.USER_SESSIONS, None),
    "open_questions_peak": (forum.open_questions_peak, expected_sql.OPEN_QUESTIONS_PEAK, None),
    "suggested_answerers": (forum.suggested_answerers, expected_sql.SUGGESTED_ANSWERERS, None),
    "related_questions": (forum.related_questions, expected_sql.RELATED_QUESTIONS, None),
    "accept_rings": (forum.accept_rings, expected_sql.ACCEPT_RINGS, None),
    "unanswered_alerts": (feed.unanswered_alerts, expected_sql.UNANSWERED_ALERTS, None),
    "question_at_answer": (feed.question_at_answer, expected_sql.QUESTION_AT_ANSWER, None),
    "feed_late_rows": (feed.feed_late_rows, expected_sql.FEED_LATE_ROWS, None),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    job, sql, order = CASES[name]
    path = data_root() / folder
    columns, actual = spark_rows(job(spark, str(path)))
    expected_columns, expected = duckdb_result(path, sql)
    assert expected_columns == columns
    if name == "tsv_export":
        # Lines tied on mean and owner id (an owner with two users rows) may come in either order:
        # the numbered (mean, id) sequence must match, the lines as a multiset.
        assert [(n, line.split("\t")[:2]) for n, line in actual] == [
            (n, line.split("\t")[:2]) for n, line in expected
        ]
        actual, expected, order = [(r[1],) for r in actual], [(r[1],) for r in expected], None
    order_by = [columns.index(c) for c in order] if order else None
    assert_same_rows(actual, expected, order_by=order_by)
