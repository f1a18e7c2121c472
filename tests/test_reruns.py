"""Reruns: replaced inputs, failed runs, empty dumps, stable folders, and strict ids."""

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swiftreply import schemas
from swiftreply.functions.numbers import strict_long
from swiftreply.operators import quality, response
from swiftreply.plans import dump_job
from swiftreply.session import checkpoint_root
from swiftreply.sources import dump
from swiftreply.streaming import feed

LINES = "file string, line_no long, line string"


def test_working_folder_is_stable(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)


def test_integers_end_with_their_last_digit(spark):
    texts = ["12", "12\r", "12\n", " 12", "-7"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_long("t").alias("n")).collect()
    assert [r["n"] for r in rows] == [12, None, None, None, -7]


def test_replaced_feed_file_is_read_again(spark, tmp_path):
    def deliver(ids):
        rows = [(dt.datetime(2020, 1, 1), i, 1, 1, None, None, "2020-01-01T00:00:00.000", 5, 0, None, None) for i in ids]
        names = ["arrived_at", "post_id", "version", "posttypeid", "parentid", "acceptedanswerid", "creationdate",
                 "owneruserid", "score", "title", "tags"]
        kinds = {f.name: f for f in schemas.FEED_SCHEMA.fields}
        frame = spark.createDataFrame(rows, schemas.FEED_SCHEMA.__class__([kinds[n] for n in names]))
        written = tmp_path / f"written-{len(ids)}"
        frame.coalesce(1).write.parquet(str(written))
        shutil.copy(next(written.glob("part-*.parquet")), tmp_path / "post_feed.parquet")

    deliver([1, 2])
    assert feed.feed_upsert_posts(spark, str(tmp_path)).count() == 2
    deliver([3, 4, 5])
    assert {r["post_id"] for r in feed.feed_upsert_posts(spark, str(tmp_path)).collect()} == {3, 4, 5}


def test_failed_rerun_leaves_no_success_marker(spark, tmp_path, monkeypatch):
    empty = spark.createDataFrame([], LINES)
    output = str(tmp_path / "out")
    dump_job.rank_from_dumps(spark, empty, empty, output)
    marker = Path(output) / "ranking" / "_SUCCESS"
    assert marker.exists()
    monkeypatch.setattr(dump_job, "ranking_from_delays", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        dump_job.rank_from_dumps(spark, empty, empty, output)
    assert not marker.exists()


def test_empty_dumps_have_a_summary_row_each(spark, tmp_path):
    empty = spark.createDataFrame([], LINES)
    rows = dump_job.load_dumps(spark, empty, empty, str(tmp_path / "load")).orderBy("table_name").collect()
    assert [tuple(r) for r in rows] == [("posts", 0, 0), ("users", 0, 0)]


def test_one_compressed_dump_is_parsed_by_many_tasks(spark, tmp_path):
    lines = spark.range(40_000).select(F.concat(F.sha2(F.col("id").cast("string"), 256), F.sha2(F.hex("id"), 256)).alias("value"))
    lines.coalesce(1).write.option("compression", "gzip").text(str(tmp_path / "dump"))
    read = spark.read.text(str(tmp_path / "dump"))
    assert read.rdd.getNumPartitions() == 1 and dump.spread(read).rdd.getNumPartitions() >= 4


def posts(spark, rows):
    names = "id long, posttypeid int, parentid long, acceptedanswerid long, creationdate string"
    return spark.createDataFrame([(*r, f"2020-01-01T00:0{r[0] % 10}:00.000") for r in rows], names)


def test_accepted_answers_by_hand(spark):
    table = posts(spark, [(1, 1, None, 5), (2, 1, None, 5), (3, 1, None, None), (4, 1, None, 77), (6, 1, None, 1),
                          (5, 2, 1, None), (8, 2, 3, None), (9, 2, 1, None)])
    assert [tuple(r) for r in quality.accepted_twice(table).collect()] == [(5, 2)]
    dangling = quality.dangling_accepted(table).orderBy("question_id").collect()
    assert [tuple(r) for r in dangling] == [(4, 77, "missing"), (6, 1, "not_answer")]
    first = response.first_answer_delays(table).orderBy("question_id").collect()
    assert [tuple(r) for r in first] == [(1, 2, 240, 240), (3, 1, 300, None)]
