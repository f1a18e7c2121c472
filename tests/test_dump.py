"""The XML dump reader and the dump jobs, against a plain-Python model of the rules."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import dump_model as model
from conftest import data_root
from helpers import assert_same_rows, spark_rows
from swiftreply.plans import dump_job
from swiftreply.sources import dump
from swiftreply.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _lines(spark, folder, source):
    rows = read_table(spark, str(data_root() / folder), source).collect()
    return [(r["file"], r["line_no"], r["line"]) for r in rows]


def _made_up_lines(spark, lines, file="Users-test.xml"):
    """A dump table from hand-written lines (made up for the test)."""
    rows = [(file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


# Hand-written user dump lines covering each reading rule (made up for the test).
EDGE_LINES = [
    '﻿<?xml version="1.0" encoding="utf-8"?>',
    "<users>",
    '  <row Id="1" DisplayName="A &amp; B" Location="" Reputation="5" />',
    '  <row Id="2" DisplayName=" pad " Reputation="7"/>',
    '  <row Id="x" DisplayName="badid" Reputation="1" />',
    '  <row Id="4" DisplayName="cut',
    '  <row Id="5" DisplayName="a&#xA;b&quot;" Reputation="2" />',
    '  <row Id="6" Id="7" DisplayName="dup" />',
    '  <row Id="8" DisplayName="a & b" />',
    '  <row Id="9" DisplayName="" AccountId="3" />',
    '  <row Id="10" DisplayName="c&#x1;d" />',
    '  <row Id="11" DisplayName="my Id=" Reputation="4" />',
    '  <row Id="12" Reputation="99999999999" />',
    '  <row Id=" 13" Reputation="+1" />',
    "",
    "</users>",
    "<rows/>",
    "<row/>",
]


def test_edge_lines(spark):
    parsed = dump.parse_lines(_made_up_lines(spark, EDGE_LINES), dump.USERS)
    got = {r["line_no"]: (r["attrs"], r["reason"]) for r in parsed.collect()}
    # Declaration, root tags, blank lines and "<rows/>" are not row lines.
    assert sorted(got) == [3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 18]
    assert got[3][0] == {"Id": "1", "DisplayName": "A &amp; B", "Location": "", "Reputation": "5"}
    assert got[4][0]["DisplayName"] == " pad "
    assert got[5][1] == "bad_id"
    assert got[6] == ({"Id": "4"}, "unterminated")
    assert got[7][0]["DisplayName"] == "a&#xA;b&quot;"
    assert got[8][0] == {"Id": "7", "DisplayName": "dup"}
    assert got[9][0]["DisplayName"] == "a & b"
    assert got[10][0] == {"Id": "9", "DisplayName": "", "AccountId": "3"}
    assert got[11][0]["DisplayName"] == "c&#x1;d"
    assert got[12][0] == {"Id": "11", "DisplayName": "my Id=", "Reputation": "4"}
    assert got[14][1] == "bad_id"
    assert got[18] == ({}, "bad_id")
    users = {r["id"]: r for r in dump.users_from_dump(parsed).collect()}
    assert users[12]["reputation"] is None  # outside 32-bit range
    assert 13 not in users
    assert users[9]["displayname"] == ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_attributes_match_model(spark, folder):
    expected = []
    for source in (dump.POSTS, dump.USERS):
        for f, n, _, a, _ in model.parsed(_lines(spark, folder, source), source):
            expected.append((source, f, n, a))
    got = [(r["source"], r["file"], r["line_no"], dict(r["attrs"]))
           for r in dump_job.dump_attributes(spark, str(data_root() / folder)).collect()]
    def key(r):
        return r[0], r[1], r[2]

    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_posts_users_rejects_match_model(spark, folder):
    d = str(data_root() / folder)
    post_lines, user_lines = _lines(spark, folder, dump.POSTS), _lines(spark, folder, dump.USERS)
    assert_same_rows(spark_rows(dump_job.dump_posts(spark, d))[1], model.posts(post_lines))
    assert_same_rows(spark_rows(dump_job.dump_users(spark, d))[1], model.users(user_lines))
    expected = [
        (s, f, n, r, l)
        for s, lines in ((dump.POSTS, post_lines), (dump.USERS, user_lines))
        for f, n, l, _, r in model.parsed(lines, s)
        if r is not None
    ]
    assert_same_rows(spark_rows(dump_job.dump_rejects(spark, d))[1], expected)
    summary = Counter((s, r) for s, _, _, r, _ in expected)
    assert_same_rows(spark_rows(dump_job.dump_reject_summary(spark, d))[1],
                     [(s, r, n) for (s, r), n in summary.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_ids_match_model(spark, folder):
    expected = []
    for source in (dump.POSTS, dump.USERS):
        ids = Counter(model.as_int(a.get("Id")) for _, _, _, a, r in model.parsed(_lines(spark, folder, source), source)
                      if r is None)
        expected += [(source, i, n) for i, n in ids.items() if n >= 2]
    assert_same_rows(spark_rows(dump_job.dump_duplicate_ids(spark, str(data_root() / folder)))[1], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stages_and_job_match_model(spark, folder):
    d = str(data_root() / folder)
    post_rows = model.posts(_lines(spark, folder, dump.POSTS))
    user_rows = model.users(_lines(spark, folder, dump.USERS))
    delays = model.delays(post_rows)
    assert_same_rows(spark_rows(dump_job.delays_from_dump(spark, d))[1], delays)
    assert_same_rows(spark_rows(dump_job.staged_delays(spark, d))[1], delays)
    with_users = [(o, ms, name) for o, ms in delays for uid, name, _ in user_rows if uid == o]
    assert_same_rows(spark_rows(dump_job.delays_with_users(spark, d))[1], with_users)
    expected = model.ranking(delays, user_rows)
    got = spark_rows(dump_job.leaderboard_from_dump(spark, d))[1]
    assert_same_rows(got, expected, order_by=[0, 1])


def test_job_writes_one_sorted_tsv_and_stages_snappy(spark, scratch_dir):
    d = str(data_root() / "sf0.01")
    out = f"{scratch_dir}/dump_job"
    board = dump_job.rank_from_dumps(spark, read_table(spark, d, dump.POSTS), read_table(spark, d, dump.USERS), out)

    files = [f for f in glob.glob(f"{out}/ranking/*") if not os.path.basename(f).startswith(("_", "."))]
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read().splitlines()
    rows = board.collect()
    assert len(text) == len(rows)
    for line, r in zip(text, rows):
        mean, owner, _, count = line.split("\t")
        assert float(mean) == r["mean_time_delta"] and int(owner) == r["owneruserid"] and int(count) == r["answers_count"]
    staged = glob.glob(f"{out}/staging/delays/*.parquet")
    assert staged and all(".snappy." in f for f in staged)
    assert os.path.exists(f"{out}/ranking/_SUCCESS")


def test_load_dumps_summary(spark, scratch_dir):
    d = str(data_root() / "odd")
    out = f"{scratch_dir}/load"
    for _ in range(2):  # a second load replaces the first
        summary = {r["table_name"]: r for r in dump_job.load_dumps(
            spark, read_table(spark, d, dump.POSTS), read_table(spark, d, dump.USERS), out).collect()}
    post_lines, user_lines = _lines(spark, "odd", dump.POSTS), _lines(spark, "odd", dump.USERS)
    rej_p = sum(1 for *_, r in model.parsed(post_lines, dump.POSTS) if r is not None)
    rej_u = sum(1 for *_, r in model.parsed(user_lines, dump.USERS) if r is not None)
    assert (summary["posts"]["rows_written"], summary["posts"]["lines_rejected"]) == (len(model.posts(post_lines)), rej_p)
    assert (summary["users"]["rows_written"], summary["users"]["lines_rejected"]) == (len(model.users(user_lines)), rej_u)
    typed = spark.read.parquet(f"{out}/posts")
    assert typed.schema["id"].dataType.simpleString() == "bigint"
    assert typed.schema["score"].dataType.simpleString() == "int"
    assert typed.where(F.col("body").contains("&lt;")).count() > 0  # text kept raw


def test_loaded_tables_match_model_column_by_column(spark, scratch_dir):
    from swiftreply import schemas

    d = str(data_root() / "odd")
    out = f"{scratch_dir}/load_columns"
    dump_job.load_dumps(spark, read_table(spark, d, dump.POSTS), read_table(spark, d, dump.USERS), out).collect()
    for table, source, schema in (("posts", dump.POSTS, schemas.POSTS_SCHEMA), ("users", dump.USERS, schemas.USERS_SCHEMA)):
        expected = []
        for _, _, _, a, r in model.parsed(_lines(spark, "odd", source), source):
            if r is not None:
                continue
            row = []
            for field in schema.fields:
                raw = a.get(schemas.dump_attribute(field.name))
                kind = field.dataType.typeName()
                row.append(model.as_int(raw) if kind == "long" else model.as_int(raw, 32) if kind == "integer" else raw)
            expected.append(tuple(row))
        got = spark.read.parquet(f"{out}/{table}")
        assert got.schema == schema
        assert_same_rows(spark_rows(got)[1], expected)
