"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """``node, component`` (the smallest node reachable) of every node in ``links`` (two columns of node ids).

    Each pass first links all smaller neighbours of a node to the smallest one, then
    moves every link from a node to that node's own smaller neighbour, until nothing
    changes; the number of passes grows with the logarithm of the longest path.  Links
    always point from a larger to a smaller node, and a node's smallest neighbour is found by
    a grouped minimum, so the neighbours of a hub never lie in one task: a hub is only a join
    key, which can be split.  Self-links and nulls are ignored.
    """
    a, b = links.columns
    pairs = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    current, state = staging.save(pairs.distinct()), None
    while True:
        lowest = current.join(staging.save(current.groupBy("node").agg(F.min("root").alias("lowest"))), "node")
        near = lowest.select("node", F.col("lowest").alias("root")).union(
            lowest.filter("root != lowest").select("root", "lowest")).distinct()
        above = near.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("higher"))
        moved = staging.save(near.join(above, "root", "left").select(
            "node", F.coalesce("higher", "root").alias("root")).distinct())
        staging.drop(current)
        current, before = moved, state
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            roots = current.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
            return current.select("node", F.col("root").alias("component")).union(roots)
