"""Authority of answerers in the network of who accepts whose answers.

A user links to every other user whose answer they accepted, once however often.
Authority is PageRank over these links.  Users who link to nobody pass their score to
all users alike, which only scales every score; so the passes below leave that part
out, and the scores are divided by their sum at the end.

Each pass is one join and one aggregation of the distinct links.  Several passes are
planned together and then written, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ANSWER, QUESTION
from ..sinks import stage

DAMPING = 0.85
TOLERANCE = 5e-5
PASSES_AT_ONCE = 6


def accept_links(posts: DataFrame) -> DataFrame:
    """Distinct links ``asker, answerer``; unknown owners and own answers give none."""
    owned = posts.where(F.col("owneruserid").isNotNull())
    asked = owned.where((F.col("posttypeid") == QUESTION) & F.col("acceptedanswerid").isNotNull()).select(
        F.col("owneruserid").alias("asker"), "acceptedanswerid")
    written = owned.where((F.col("posttypeid") == ANSWER) & F.col("id").isNotNull()).select(
        F.col("id").alias("acceptedanswerid"), F.col("owneruserid").alias("answerer")).distinct()
    return asked.join(written, "acceptedanswerid").where("asker != answerer").select("asker", "answerer").distinct()


def _pass(links: DataFrame, scores: DataFrame) -> DataFrame:
    """New scores of all answerers; a user whose answers nobody accepted always has a score of 1."""
    given = links.join(scores.withColumnRenamed("userid", "asker"), "asker", "left")
    return given.groupBy(F.col("answerer").alias("userid")).agg(
        (1 + F.sum(F.col("weight") * F.coalesce("score", F.lit(1.0)))).alias("score"))


def answerer_authority(posts: DataFrame, folder: str, damping: float = DAMPING,
                       tolerance: float = TOLERANCE) -> DataFrame:
    """One row per linked user: ``userid, askers`` (users who link to them) and ``score``; scores sum to 1.

    Scores only grow from pass to pass.  Once none grows by more than ``tolerance`` (of
    the score that every user starts with), each is within that share of its limit.
    ``folder`` takes the intermediate tables and should be new for each run.
    """
    links = stage(accept_links(posts), f"{folder}/links")
    given = links.groupBy("asker").agg(F.count("*").alias("given"))
    weighted = stage(links.join(given, "asker").select(
        "asker", "answerer", (F.lit(damping) / F.col("given")).alias("weight")), f"{folder}/weighted")
    received = links.groupBy(F.col("answerer").alias("userid")).agg(F.count("*").alias("askers"))

    scores = stage(received.select("userid", F.lit(1.0).alias("score")), f"{folder}/scores_0")
    written, growth = 0, None
    while growth is None or growth > tolerance:
        newer = scores
        for _ in range(PASSES_AT_ONCE):
            newer = _pass(weighted, newer)
        written += 1
        newer = stage(newer, f"{folder}/scores_{written}")
        before = scores.withColumnRenamed("score", "before")
        growth = newer.join(before, "userid").agg(F.max(F.col("score") - F.col("before"))).first()[0] or 0.0
        scores = newer

    users = links.select(F.col("asker").alias("userid")).union(links.select("answerer")).distinct()
    ranked = stage(users.join(received, "userid", "left").join(scores, "userid", "left").select(
        "userid", F.coalesce("askers", F.lit(0)).cast("bigint").alias("askers"),
        F.coalesce("score", F.lit(1.0)).alias("score")), f"{folder}/ranked")
    total = ranked.agg(F.sum("score")).first()[0]
    return ranked.withColumn("score", F.col("score") / F.lit(total))
