"""Sets of tags that questions often carry together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import tag_list
from ..schemas import QUESTION

MIN_PERCENT = 1


def tag_rules(posts: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Sets of two or more tags that at least ``min_percent`` of all tagged questions carry.

    ``posts`` has one row per post.  Output: ``tags`` (each as ``<tag>``, in order)``, size, questions, support``
    (their share of all tagged questions) and ``lift`` (the share, over what it would be if tags were independent).
    Sets are mined with FP-growth, which splits the questions by tag over the cluster.
    """
    tagged = posts.where(F.col("posttypeid") == QUESTION).select(tag_list("tags").alias("items")).where(F.size("items") > 0)
    total = tagged.count()
    if not total:
        return posts.sparkSession.createDataFrame([], "tags string, size int, questions bigint, support double, lift double")
    least = -(-total * min_percent // 100)
    # Half a question less, as the product of share and total may be rounded up past the next whole number.
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(tagged).freqItemsets
    several = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    single = sets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("tag"), (F.col("freq") / total).alias("share"))
    shares = several.select("items", "freq", F.explode("items").alias("tag")).join(single, "tag").groupBy("items", "freq").agg(
        F.product("share").alias("expected"))
    support = F.col("freq") / total
    return shares.select(
        F.array_join(F.transform("items", lambda tag: F.concat(F.lit("<"), tag, F.lit(">"))), "").alias("tags"),
        F.size("items").alias("size"), F.col("freq").alias("questions"), support.alias("support"),
        (support / F.col("expected")).alias("lift"))
