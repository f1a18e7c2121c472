"""Rendezvous hashing of stable record keys over weighted shards.

Every shard draws a cost for a key from a hash of both; the key goes to the
shard with the smallest cost.  A shard's cost does not depend on the other
shards, so a further shard takes records only into itself, about its share of
them, and no record moves between the earlier ones.

Defined cases: a row with a null key is placed by its text instead, so such rows
still spread; a null text has no bytes; rows that repeat a key share its shard;
an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .staging import Staging

ROW_OVERHEAD_BYTES = 16
NUMBERING_GROUPS = 256


def _cheapest(key: Column, weights: Sequence[float], first: int = 0) -> Column:
    """The (cost, shard) of the shard with the smallest cost; costs are exponential with rate ``weight``."""
    shards = F.array(*[F.struct(F.lit(first + i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])

    def cost(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / shard["weight"]).alias("cost"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, cost))


def assign_shards(docs: DataFrame, weights: Sequence[float], added_weight: float = 1.0,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place each row: ``key, size, text_crc32, shard, grown_shard``.

    ``weights`` gives one positive weight per shard; a shard receives records in
    proportion to it.  ``grown_shard`` is the placement after one more shard of
    ``added_weight`` has joined.
    """
    if not weights or min(*weights, added_weight, 1.0) <= 0:
        raise ValueError("shard weights must be positive")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(ROW_OVERHEAD_BYTES)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.coalesce(F.xxhash64(F.when(F.col(key).isNotNull(), F.col(key).cast("string")).otherwise(body)),
                   F.lit(0)).alias("placed_by"),
    )
    placed = rows.select(
        key, "size", "text_crc32",
        _cheapest(F.col("placed_by"), weights).alias("best"),
        _cheapest(F.col("placed_by"), [added_weight], first=len(weights)).alias("added"),
    )
    return placed.select(
        key, "size", "text_crc32", F.col("best.shard").alias("shard"),
        F.least(F.col("best"), F.col("added"))["shard"].alias("grown_shard"),
    )


def number_slots(placed: DataFrame, staging: Staging, key: str = "doc_id") -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard.

    Each shard is numbered in up to ``NUMBERING_GROUPS`` groups at once, cut by the
    tasks that placed the rows, so neither a large shard nor a key held by many rows
    falls to one task.  The groups' offsets (shards x groups rows at most) are broadcast.
    """
    grouped = staging.save(placed.withColumn("slot_group", F.pmod(F.spark_partition_id(), F.lit(NUMBERING_GROUPS))))
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("shard", "slot_group").agg(F.count("*").alias("rows")).select(
        "shard", "slot_group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("shard", "slot_group").orderBy(key)
    numbered = grouped.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(offsets), ["shard", "slot_group"]).select(
        *placed.columns, (F.col("offset") + F.col("place")).cast("long").alias("slot")
    )


def write_shards(docs: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id",
                 text: str = "text", files_per_shard: int = 16) -> None:
    """Write whole rows to ``path/shard=<n>/``, each shard in several files of about equal size."""
    body = F.coalesce(F.col(text), F.lit(""))
    placed_by = F.xxhash64(F.when(F.col(key).isNotNull(), F.col(key).cast("string")).otherwise(body))
    part = F.pmod(F.spark_partition_id(), F.lit(files_per_shard))
    (docs.withColumn("shard", _cheapest(placed_by, weights)["shard"])
         .repartition(len(weights) * files_per_shard, F.col("shard"), part)
         .write.partitionBy("shard").parquet(path))
