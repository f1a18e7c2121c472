"""The ranking on hand-computed inputs, at both precisions, through every form of the job."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from swiftreply import schemas
from swiftreply.operators import response
from swiftreply.plans import sql as sql_plan
from swiftreply.plans.forum import publish_ranking

# Made-up posts: (id, posttypeid, acceptedanswerid, creationdate, owneruserid) and what each case shows.
GOLDEN_POSTS = [
    (1, 1, 2, "2020-01-01T10:00:00.000", 106),
    (2, 2, None, "2020-01-01T10:01:00.000", 101),  # 60 s
    (3, 1, 4, "2020-01-01T10:00:00.000", 106),
    (4, 2, None, "2020-01-01T10:03:00.000", 101),  # 180 s
    (5, 1, 6, "2020-01-01T10:00:00.000", 106),
    (6, 2, None, "2020-01-01T10:00:18.000", 101),  # exactly 18 s: dropped at both precisions
    (7, 1, 8, "2020-01-01T10:00:00.900", 106),
    (8, 2, None, "2020-01-01T10:00:19.000", 102),  # 19 whole seconds but 18100 ms
    (9, 1, 10, "2020-01-01T10:00:00.000", 106),
    (10, 2, None, "2020-01-01T10:00:41.000", 102),  # 41 s
    (11, 1, 12, "2020-01-01T10:00:00.000", 106),
    (12, 2, None, "2020-01-01T10:00:18.500", 103),  # kept at millisecond precision only
    (13, 1, 14, "2020-01-01T10:00:00.000", 106),
    (14, 2, None, "2020-01-01T10:05:00.000", 103),  # 300 s
    (15, 1, 17, "2020-01-01T10:00:00.000", 106),
    (16, 1, 17, "2020-01-01T10:02:00.000", 106),
    (17, 2, None, "2020-01-01T10:03:00.000", 7),  # accepted by two questions: counts twice
    (18, 1, 19, "2020-01-01T10:00:00.000", 106),
    (19, 2, None, "2020-01-01T10:10:00.000", 105),  # owner without display name
    (20, 1, 21, "2020-01-01T10:00:00.000", 106),
    (21, 2, None, "2020-01-01T10:20:00.000", 105),
    (22, 1, 24, "2020-01-01T10:00:00.000", 106),
    (23, 1, 24, "2020-01-01T10:00:00.000", 106),
    (24, 2, None, "2020-01-01T10:01:00.000", None),  # NULL owner with two pairs
    (25, 1, 27, "2020-01-01T10:00:00.000", 106),
    (26, 1, 27, "2020-01-01T10:00:00.000", 106),
    (27, 2, None, "2020-01-01T10:01:00.000", 999),  # owner absent from users
    (28, 1, 29, "2020-01-01T10:00:00.000", 106),
    (29, 2, None, "2020-01-01T09:59:00.000", 101),  # answer precedes question
    (30, 1, None, "2020-01-01T10:00:00.000", 106),  # nothing accepted
    (31, 2, None, "2020-01-01T10:30:00.000", 101),  # never accepted
    (32, 1, 9999, "2020-01-01T10:00:00.000", 106),  # dangling key
    (33, 1, 34, "2020-01-01T10:00:00.000", 106),
    (34, 2, None, "not-a-date", 101),  # unreadable date
    (35, 1, 36, "2020-01-01T10:00:00.000", 106),
    (36, 5, None, "2020-01-01T10:30:00.000", 101),  # neither question nor answer
]
GOLDEN_USERS = [(7, "Dee", 75), (101, "Ada", 500), (102, "Bo & Co", 20), (103, "Cy", 1), (105, None, 9), (106, "Fay", 3)]

EXPECTED_SECONDS = [
    (102, 0.5, 2, "Bo & Co", 20),
    (7, 2.0, 2, "Dee", 75),
    (101, 2.0, 2, "Ada", 500),
    (105, 15.0, 2, None, 9),
]
EXPECTED_MS = [
    (102, 0.4925, 2, "Bo & Co", 20),
    (7, 2.0, 2, "Dee", 75),
    (101, 2.0, 2, "Ada", 500),
    (103, 2.654166666666667, 2, "Cy", 1),
    (105, 15.0, 2, None, 9),
]

POSTS_DDL = "id bigint, posttypeid int, acceptedanswerid bigint, creationdate string, owneruserid bigint"
USERS_DDL = "id bigint, displayname string, reputation int"


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN_POSTS, POSTS_DDL), spark.createDataFrame(GOLDEN_USERS, USERS_DDL)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_second_precision(golden):
    posts, users = golden
    assert rows(response.ranking(posts, users)) == EXPECTED_SECONDS


def test_golden_millisecond_precision(golden):
    posts, users = golden
    assert rows(response.ranking(posts, users, response.MILLISECOND)) == EXPECTED_MS


def test_sql_statement_equals_dataframes(spark, golden):
    posts, users = golden
    posts.createOrReplaceTempView("golden_posts")
    users.createOrReplaceTempView("golden_users")
    assert rows(sql_plan.leaderboard_sql(spark, "golden_posts", "golden_users")) == EXPECTED_SECONDS


def test_repartitioning_changes_nothing(golden):
    posts, users = golden
    assert rows(response.ranking(posts.repartition(7, "owneruserid"), users.repartition(3))) == EXPECTED_SECONDS


def test_session_time_zone_does_not_matter(spark, golden):
    posts, users = golden
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(response.ranking(posts, users, response.MILLISECOND)) == EXPECTED_MS
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_prolific_user_no_overflow(spark):
    # 40,000 made-up pairs of 60 s for one owner: a 32-bit count times 60000 would overflow.
    n = 40000
    q = spark.range(n).select((F.col("id") * 2).alias("id"), F.lit(1).alias("posttypeid"),
                              (F.col("id") * 2 + 1).alias("acceptedanswerid"),
                              F.lit("2021-05-05T00:00:00.000").alias("creationdate"), F.lit(None).cast("bigint").alias("owneruserid"))
    a = spark.range(n).select((F.col("id") * 2 + 1).alias("id"), F.lit(2).alias("posttypeid"),
                              F.lit(None).cast("bigint").alias("acceptedanswerid"),
                              F.lit("2021-05-05T00:01:00.000").alias("creationdate"), F.lit(42).cast("bigint").alias("owneruserid"))
    users = spark.createDataFrame([(42, "Many", 1)], USERS_DDL)
    for precision in (response.SECOND, response.MILLISECOND):
        assert rows(response.ranking(q.unionByName(a), users, precision)) == [(42, 1.0, n, "Many", 1)]


def test_duplicate_user_rows_repeat_the_owner(spark, golden):
    posts, users = golden
    twice = users.unionByName(users.where(F.col("id").isin(101, 103)))
    got = rows(response.ranking(posts, twice))
    assert [r for r in got if r[0] == 101] == [(101, 2.0, 2, "Ada", 500)] * 2
    assert not [r for r in got if r[0] == 103]


def test_empty_inputs_keep_the_schema(spark, golden):
    posts, users = golden
    for p, u in ((posts.limit(0), users), (posts, users.limit(0))):
        out = response.ranking(p, u)
        assert out.columns == schemas.RANKING_COLUMNS
        assert out.count() == 0


def test_top_is_a_top_k_plan(golden):
    posts, users = golden
    top = response.top(response.ranking(posts, users), 3)
    assert rows(top) == EXPECTED_SECONDS[:3]
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()


def test_named_table_fails_when_it_exists(spark, golden, scratch_dir):
    posts, users = golden
    posts.createOrReplaceTempView("golden_posts")
    users.createOrReplaceTempView("golden_users")
    path = f"{scratch_dir}/tables/golden_board"
    saved = publish_ranking(spark, "golden_board", "golden_posts", "golden_users", path=path)
    assert rows(saved) == EXPECTED_SECONDS
    with pytest.raises(Exception):
        publish_ranking(spark, "golden_board", "golden_posts", "golden_users", path=path)
    again = publish_ranking(spark, "golden_board", "golden_posts", "golden_users", mode="overwrite", path=path)
    assert rows(again) == EXPECTED_SECONDS
