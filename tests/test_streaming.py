"""Change-feed streams: order-independent, restart-safe, exact."""

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import assert_same_rows, duckdb_result, spark_rows
from swiftreply.plans import expected_sql
from swiftreply.sinks import CompactedTable, read_upserted, upsert_latest
from swiftreply.sources.tables import read_table, read_users
from swiftreply.streaming import feed


def _split_feed(spark, folder, out, parts=3):
    """Write the feed as several files in reverse arrival order, so old versions arrive last."""
    rows = read_table(spark, str(data_root() / folder), "post_feed")
    bucket = F.pmod(F.xxhash64("post_id", "version", "arrived_at"), F.lit(parts))
    for i in range(parts):
        rows.where(bucket == i).orderBy(F.col("arrived_at").desc()).coalesce(1).write.mode("overwrite").parquet(
            f"{out}/part{i}"
        )
    return [f"{out}/part{i}" for i in range(parts)]


def test_upsert_any_order_and_restart(spark, scratch_dir):
    folder = "odd"
    parts = _split_feed(spark, folder, f"{scratch_dir}/feed_parts")
    incoming = f"{scratch_dir}/feed_incoming"
    target, checkpoint = f"{scratch_dir}/feed_table", f"{scratch_dir}/feed_ckpt"
    # New files land in the watched folder between runs, newest part first; each run is a
    # restart of the same stream and picks up only what it has not seen.
    for part in reversed(parts):
        spark.read.parquet(part).write.mode("append").parquet(incoming)
        feed.upsert_posts(spark, feed.read_feed(spark, incoming), target, checkpoint)
    feed.upsert_posts(spark, feed.read_feed(spark, incoming), target, checkpoint)  # nothing new
    got = read_upserted(spark, target, "post_id", "version").select(*feed.FEED_COLUMNS)
    _, expected = duckdb_result(data_root() / folder, expected_sql.FEED_UPSERT_POSTS)
    assert_same_rows(spark_rows(got)[1], expected)


def test_upsert_is_idempotent(spark, scratch_dir):
    rows = read_table(spark, str(data_root() / "sf0.01"), "post_feed").select(*feed.FEED_COLUMNS)
    target = f"{scratch_dir}/idempotent"
    upsert_latest(rows, target, "post_id", "version")
    first = sorted(spark_rows(read_upserted(spark, target, "post_id", "version"))[1])
    upsert_latest(rows, target, "post_id", "version")
    assert sorted(spark_rows(read_upserted(spark, target, "post_id", "version"))[1]) == first


@pytest.mark.parametrize("name", ["feed_upsert_posts", "leaderboard_feed", "feed_arrivals_hourly"])
def test_rerun_resumes_without_double_counting(spark, name):
    job = getattr(feed, name)
    path = str(data_root() / "sf0.01")
    first = sorted(spark_rows(job(spark, path))[1], key=str)
    second = sorted(spark_rows(job(spark, path))[1], key=str)
    assert first == second


def test_ranking_published_per_batch(spark, scratch_dir):
    folder = "odd"
    parts = _split_feed(spark, folder, f"{scratch_dir}/rank_parts", parts=2)
    incoming, out = f"{scratch_dir}/rank_incoming", f"{scratch_dir}/rank_out"
    users = read_users(spark, str(data_root() / folder))
    for part in parts:
        spark.read.parquet(part).write.mode("append").parquet(incoming)
        feed.rank_from_feed(spark, feed.read_feed(spark, incoming, max_files_per_trigger=1), users, out)
    got = spark.read.parquet(f"{out}/ranking").orderBy("mean_time_delta", "owneruserid")
    _, expected = duckdb_result(data_root() / folder, expected_sql.LEADERBOARD_FEED)
    assert_same_rows(spark_rows(got)[1], expected, order_by=[1, 0])


def test_ranking_any_order_and_restart(spark, scratch_dir):
    folder = "odd"
    parts = _split_feed(spark, folder, f"{scratch_dir}/inc_parts", parts=3)
    incoming, out = f"{scratch_dir}/inc_incoming", f"{scratch_dir}/inc_out"
    users = read_users(spark, str(data_root() / folder))
    for part in reversed(parts):
        spark.read.parquet(part).write.mode("append").parquet(incoming)
        feed.rank_from_feed(spark, feed.read_feed(spark, incoming), users, out)
    feed.rank_from_feed(spark, feed.read_feed(spark, incoming), users, out)  # nothing new
    got = feed.published_ranking(spark, out)
    _, expected = duckdb_result(data_root() / folder, expected_sql.LEADERBOARD_FEED)
    assert_same_rows(spark_rows(got)[1], expected, order_by=[1, 0])


def test_stop_between_write_and_commit_loses_nothing(spark, scratch_dir, monkeypatch):
    rows = read_table(spark, str(data_root() / "sf0.01"), "post_feed")
    incoming, target, checkpoint = (f"{scratch_dir}/stop_{x}" for x in ("in", "table", "ckpt"))
    rows.where("version = 1").write.parquet(incoming)
    feed.upsert_posts(spark, feed.read_feed(spark, incoming), target, checkpoint)
    rows.where("version > 1").write.mode("append").parquet(incoming)

    def write_then_stop(*args):
        upsert_latest(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(feed, "upsert_latest", write_then_stop)
        with pytest.raises(Exception, match="stopped"):
            feed.upsert_posts(spark, feed.read_feed(spark, incoming), target, checkpoint)
    feed.upsert_posts(spark, feed.read_feed(spark, incoming), target, checkpoint)
    got = read_upserted(spark, target, "post_id", "version").select(*feed.FEED_COLUMNS)
    _, expected = duckdb_result(data_root() / "sf0.01", expected_sql.FEED_UPSERT_POSTS)
    assert_same_rows(spark_rows(got)[1], expected)


def test_upsert_keeps_newest_rows(spark, scratch_dir):
    target = f"{scratch_dir}/newest"
    schema = "post_id bigint, version int, title string"
    # Made-up rows.
    first = spark.createDataFrame([(1, 1, "a"), (15, 1, "b"), (25, 1, "c"), (25, 2, "c2")], schema)
    upsert_latest(first, target, "post_id", "version")
    second = spark.createDataFrame([(15, 3, "b3"), (16, 1, "new"), (25, 1, "stale")], schema)
    upsert_latest(second, target, "post_id", "version")
    got = sorted(tuple(r) for r in read_upserted(spark, target, "post_id", "version").collect())
    assert got == [(1, 1, "a"), (15, 3, "b3"), (16, 1, "new"), (25, 2, "c2")]


def test_large_ids_and_changed_users(spark, scratch_dir):
    import datetime as dt

    # Made-up feed: owner and answer ids above 2^53, where doubles no longer tell neighbours apart.
    big = (1 << 53) + 1
    at = dt.datetime(2021, 3, 1)
    rows = [(at, q, 1, 1, None, big + q, "2021-03-01T12:00:00.000", None, 0, "t", None) for q in (1, 2)]
    rows += [(at, big + q, 1, 2, q, None, "2021-03-01T12:02:00.000", big, 0, None, None) for q in (1, 2)]
    schema = ("arrived_at timestamp, post_id bigint, version int, posttypeid int, parentid bigint, "
              "acceptedanswerid bigint, creationdate string, owneruserid bigint, score int, title string, tags string")
    incoming, out = f"{scratch_dir}/large_in", f"{scratch_dir}/large_out"
    spark.createDataFrame(rows, schema).write.parquet(incoming)
    for name in ("before", "after"):
        users = spark.createDataFrame([(big, name, 1), (big - 1, "other", 1)],
                                      "id bigint, displayname string, reputation int")
        feed.rank_from_feed(spark, feed.read_feed(spark, incoming), users, out)
        assert [tuple(r) for r in feed.published_ranking(spark, out).collect()] == [(big, 2.0, 2, name, 1)]


def test_ranking_hot_answer_id(spark, scratch_dir):
    import datetime as dt

    from swiftreply.operators import response
    from swiftreply.sinks import newest_per_key

    # Made-up feed: 300 questions all accepting answer 10000 (owner 7), some edited later, plus a
    # second answer by owner 8 that some questions switch to.
    base = dt.datetime(2021, 3, 1)
    rows = [(base, 10000, 1, 2, None, None, "2021-03-01T12:00:00.000", 7, 0, None, None),
            (base, 20000, 1, 2, None, None, "2021-03-01T13:00:00.000", 8, 0, None, None)]
    for q in range(1, 301):
        created = f"2021-03-01T{q % 12:02d}:{q % 60:02d}:00.000"
        rows.append((base, q, 1, 1, None, 10000, created, 1, 0, "t", "<x>"))
        if q % 3 == 0:
            rows.append((base + dt.timedelta(hours=1), q, 2, 1, None, 20000, created, 1, 0, "t", "<x>"))
    schema = ("arrived_at timestamp, post_id bigint, version int, posttypeid int, parentid bigint, "
              "acceptedanswerid bigint, creationdate string, owneruserid bigint, score int, title string, tags string")
    incoming = f"{scratch_dir}/hot_incoming"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(incoming)
    users = spark.createDataFrame([(7, "seven", 1), (8, "eight", 2)], "id bigint, displayname string, reputation int")
    out = f"{scratch_dir}/hot_out"
    feed.rank_from_feed(spark, feed.read_feed(spark, incoming), users, out)
    got = [tuple(r) for r in feed.published_ranking(spark, out).collect()]
    newest = newest_per_key(spark.read.parquet(incoming), "post_id", "version")
    expected = [tuple(r) for r in response.ranking(feed.feed_as_posts(newest), users).collect()]
    assert got == expected and len(got) == 2


def test_hourly_arrivals_with_lateness_bound(spark, scratch_dir):
    folder = "sf0.01"
    incoming, target, ckpt = f"{scratch_dir}/hourly_in", f"{scratch_dir}/hourly_table", f"{scratch_dir}/hourly_ckpt"
    read_table(spark, str(data_root() / folder), "post_feed").write.mode("overwrite").parquet(incoming)
    feed.hourly_arrivals(spark, feed.read_feed(spark, incoming), target, ckpt, lateness="48 hours")
    per_post = read_upserted(spark, target, feed.HOURLY_KEY, "deliveries")
    got = per_post.groupBy("window_start").agg(F.sum("deliveries").alias("deliveries"), F.count("*").alias("posts"))
    _, expected = duckdb_result(data_root() / folder, expected_sql.FEED_ARRIVALS_HOURLY)
    assert_same_rows(spark_rows(got)[1], expected)


def test_a_replaced_feed_folder_is_read_afresh(spark, scratch_dir):
    rows = read_table(spark, str(data_root() / "sf0.01"), "post_feed")
    data = f"{scratch_dir}/replaced"
    posts = [r["post_id"] for r in rows.select("post_id").distinct().orderBy("post_id").collect()]

    def found():
        return {r["post_id"] for r in feed.feed_upsert_posts(spark, data).collect()}

    def deliver(wanted, mode):
        rows.where(F.col("post_id").isin(wanted)).coalesce(1).write.mode(mode).parquet(f"{data}/post_feed.parquet")

    deliver(posts[:50], "append")
    assert found() == set(posts[:50])
    deliver(posts[50:80], "append")
    assert found() == set(posts[:80])
    deliver(posts[100:164], "overwrite")
    assert found() == found() == set(posts[100:164])


def test_alerts_do_not_depend_on_the_order_of_delivery(spark, scratch_dir):
    data = f"{scratch_dir}/alerts"
    for part in _split_feed(spark, "odd", f"{scratch_dir}/alert_parts"):
        spark.read.parquet(part).write.mode("append").parquet(f"{data}/post_feed.parquet")
        alerts = feed.unanswered_alerts(spark, data)
        assert alerts.count() == alerts.select("question_id").distinct().count()
    _, expected = duckdb_result(data_root() / "odd", expected_sql.UNANSWERED_ALERTS)
    assert_same_rows(spark_rows(alerts)[1], expected)


def test_clean_up_keeps_the_newest_rows_and_nothing_else(spark, scratch_dir, monkeypatch):
    table = CompactedTable(spark, f"{scratch_dir}/compacted", "k", "v")

    def upsert(*rows):
        table.upsert(spark.createDataFrame(rows, "k long, v int, t string"))

    def stored():
        return sorted(map(tuple, spark.read.parquet(table.path).collect()))

    upsert((1, 1, "a"), (2, 1, "b"))
    upsert((1, 2, "c"), (2, 1, "b"))
    table.clean_up()
    assert stored() == [(1, 2, "c"), (2, 1, "b")]
    table.clean_up()
    assert stored() == [(1, 2, "c"), (2, 1, "b")]
    assert spark.read.schema("k long").parquet(table._half(table._switches() + 1)).count() == 0
    upsert((1, 1, "late"), (3, 1, "d"))
    # A clean-up that stops before readers are switched over leaves them the old rows.
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.clean_up()
    assert sorted(map(tuple, table.read().collect())) == [(1, 2, "c"), (2, 1, "b"), (3, 1, "d")]
    table.clean_up()
    assert stored() == [(1, 2, "c"), (2, 1, "b"), (3, 1, "d")]
