"""Rings of three users who accept each other's answers.

A ring is a triangle of links, so users with very many links could make very many pairs of
links to try.  Each pair of linked users is therefore looked at from the one with fewer
partners: no user then has more than the square root of twice the number of links to pair up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ANSWER, QUESTION


def accepted_questions(posts: DataFrame) -> DataFrame:
    """``asker, answerer, questions``: how many questions of one user have an accepted answer of another.

    ``posts`` has one row per post.
    """
    owned = posts.where("owneruserid is not null")
    asked = owned.where((F.col("posttypeid") == QUESTION) & F.col("acceptedanswerid").isNotNull()).select(
        F.col("owneruserid").alias("asker"), "acceptedanswerid")
    written = owned.where(F.col("posttypeid") == ANSWER).select(
        F.col("id").alias("acceptedanswerid"), F.col("owneruserid").alias("answerer"))
    return asked.join(written, "acceptedanswerid").where("asker != answerer").groupBy("asker", "answerer").agg(
        F.count("*").alias("questions"))


def accept_rings(posts: DataFrame) -> DataFrame:
    """Rings ``user_a`` accepts ``user_b`` accepts ``user_c`` accepts ``user_a``, with the questions behind them.

    ``user_a`` is the smallest id, so a ring is one row; the same users the other way round are another ring.
    """
    links = accepted_questions(posts)
    ends = F.array(F.struct(F.col("asker").alias("a"), F.col("answerer").alias("b")), F.struct(F.col("answerer").alias("a"), F.col("asker").alias("b")))
    partners = links.select(F.explode(ends).alias("end")).distinct().groupBy("end.a").agg(F.count("*").alias("n"))
    of = {side: partners.select(F.col("a").alias(side), F.col("n").alias(f"{side}_n")) for side in ("asker", "answerer")}
    ranked = links.join(of["asker"], "asker").join(of["answerer"], "answerer")
    one, two = F.struct(F.col("asker_n").alias("n"), F.col("asker").alias("id")), F.struct(F.col("answerer_n").alias("n"), F.col("answerer").alias("id"))
    # One row per pair of users: the one with fewer partners, the other, and the questions either way.
    pairs = ranked.groupBy(F.least(one, two).alias("low"), F.greatest(one, two).alias("high")).agg(
        F.sum(F.when(one < two, F.col("questions"))).alias("up"), F.sum(F.when(one > two, F.col("questions"))).alias("down"))

    def side(low: str, high: str) -> DataFrame:
        return pairs.select(F.col("low").alias(low), F.col("high").alias(high), F.col("up").alias(f"{low}{high}"), F.col("down").alias(f"{high}{low}"))

    triangles = side("x", "y").join(side("x", "z"), "x").where("y < z").join(side("y", "z"), ["y", "z"])
    rings = triangles.select(F.explode(F.array(
        F.struct(F.array("x.id", "y.id", "z.id").alias("users"), (F.col("xy") + F.col("yz") + F.col("zx")).alias("questions")),
        F.struct(F.array("x.id", "z.id", "y.id").alias("users"), (F.col("xz") + F.col("zy") + F.col("yx")).alias("questions")),
    )).alias("ring")).select("ring.*").where("questions is not null")
    first = F.array_position("users", F.array_min("users")).cast("int") - 1
    return rings.withColumn("first", first).select(
        *[F.get("users", (F.col("first") + k) % 3).alias(name) for k, name in enumerate(("user_a", "user_b", "user_c"))],
        "questions")
