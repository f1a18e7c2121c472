"""Keyed upserts into a Parquet table that are merged when read: the highest version wins.

An upsert only appends the newest row per key of its update; a read keeps the newest
row per key over all updates.  Nothing is rewritten, so a job that stops halfway
cannot damage rows written earlier, and an update that is applied again after a
restart adds copies that the next read drops.  The table never holds more rows
than were delivered, and an upsert costs as much as its update, not as the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the highest ``version``.

    Rows equal in key and version are copies, so which one is kept does not
    matter; comparing the whole row as a struct makes the choice deterministic.
    Aggregated map-side first, so a key delivered many times costs one row per task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys and c != version]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_best")
    newest = df.groupBy(*keys).agg(best)
    return newest.select(*keys, *[F.col("_best")[c].alias(c) for c in [version, *others]]).select(*df.columns)


def upsert_latest(updates: DataFrame, target: str, keys: str | Sequence[str], version: str) -> None:
    """Add ``updates`` to the table at ``target`` (created on first use)."""
    newest_per_key(updates, keys, version).write.mode("append").parquet(target)


def read_upserted(spark: SparkSession, target: str, keys: str | Sequence[str], version: str) -> DataFrame:
    """The merged table: one row per key."""
    return newest_per_key(spark.read.parquet(target), keys, version)
