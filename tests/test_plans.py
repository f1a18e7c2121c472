"""Plan checks: pushdown into the Parquet scan, pruned columns, no Python in the hot path."""

import pytest

from conftest import data_root
from swiftreply.plans import dump_job, forum


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["ranking", "leaderboard_sql", "owner_stats", "delay_histogram", "tag_delay_stats"])
def test_no_python_and_pushed_filters(spark, name):
    df = getattr(forum, name)(spark, str(data_root() / "sf0.01"))
    plan = plan_of(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(posttypeid), EqualTo(posttypeid,1)" in plan
    # The wide text columns are never read for the ranking.
    assert "body:string" not in plan and "title:string" not in plan


def test_dump_parse_runs_in_the_jvm(spark):
    plan = plan_of(dump_job.dump_posts(spark, str(data_root() / "sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Generate" in plan


def test_partial_aggregation_before_shuffle(spark):
    plan = plan_of(forum.owner_stats(spark, str(data_root() / "sf0.01")))
    assert "partial_count" in plan and "partial_sum" in plan


def test_monthly_top_is_limited_before_the_shuffle(spark):
    plan = plan_of(forum.monthly_leaderboard(spark, str(data_root() / "sf0.01")))
    assert "WindowGroupLimit" in plan


def _exchanges(spark, df) -> list[str]:
    import re

    return re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)\(?([^)]*)", plan_of(df))


@pytest.fixture()
def no_auto_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffle_counts_with_large_sides(spark, no_auto_broadcast):
    d = str(data_root() / "sf0.01")
    # Pairs (two sides), owner aggregate, users side (the stats side reuses the owner partitioning), sort.
    assert len(_exchanges(spark, forum.ranking(spark, d))) == 5
    # Distinct (answer, question) first, so that a hot answer id is split; then one row per answer id, and the answers.
    exchanges = _exchanges(spark, forum.accepted_twice(spark, d))
    assert len(exchanges) == 3 and any("answer_id" in keys and "question_id" in keys for _, keys in exchanges)
    # (id, fingerprint) then id.
    assert len(_exchanges(spark, forum.duplicate_posts(spark, d))) == 2


def test_histogram_broadcasts_only_its_bounded_side(spark, no_auto_broadcast):
    plan = plan_of(forum.delay_histogram(spark, str(data_root() / "sf0.01")))
    assert plan.count("BroadcastExchange") == 1 and "BroadcastHashJoin" in plan


def test_only_repeated_posts_move_whole(spark, no_auto_broadcast):
    """The rows that share an id are picked before the first shuffle that carries whole rows."""
    plan = plan_of(forum._latest(spark, str(data_root() / "sf0.01"), "posttypeid", "tags"))
    assert "LeftSemi, BuildRight" in plan and "BroadcastHashJoin" in plan


def test_posts_of_their_own_id_stay_in_place(spark, no_auto_broadcast):
    """No task gathers the ids of all posts again to tell which rows share one, and only whole rows are regrouped."""
    plan = plan_of(forum._latest(spark, str(data_root() / "sf0.01"), "posttypeid", "tags"))
    assert "LeftAnti, BuildRight" in plan and "SortMergeJoin" not in plan
