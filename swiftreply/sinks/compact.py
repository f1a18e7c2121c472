"""Keyed tables that are cleaned up while they are in use.

Upserts only append, so old versions, repeated deliveries and small files pile up.  A
clean-up writes the merged rows to the table's other half, switches readers over with one
appended note, and then empties the half they came from.  If it stops before the switch,
readers still have the old half; if it stops after, the next clean-up takes what was left.
Upserts and clean-ups of one table must not run at the same time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from .upsert import read_upserted, upsert_latest

ROWS_PER_FILE = 5_000_000


class CompactedTable:
    """The newest row of each key, in files below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, keys: str | Sequence[str], version: str):
        self.spark, self.folder, self.keys, self.version = spark, folder, keys, version

    def _switches(self) -> int:
        notes = f"{self.folder}/switches"
        return self.spark.read.parquet(notes).agg(F.max("n")).first()[0] if path_exists(self.spark, notes) else 0

    def _half(self, switches: int) -> str:
        return f"{self.folder}/half_{switches % 2}"

    @property
    def path(self) -> str:
        """Where the rows lie now."""
        return self._half(self._switches())

    def upsert(self, updates: DataFrame) -> None:
        """Add rows; a later version of a key wins whenever it comes."""
        upsert_latest(updates, self.path, self.keys, self.version)

    def read(self) -> DataFrame:
        """One row per key."""
        return read_upserted(self.spark, self.path, self.keys, self.version)

    def clean_up(self) -> None:
        """Keep each key's newest row only, in few files."""
        switches = self._switches()
        old, new = self._half(switches), self._half(switches + 1)
        rows = self.read()
        files = -(-self.spark.read.parquet(old).count() // ROWS_PER_FILE) or 1
        rows.coalesce(files).write.mode("overwrite").parquet(new)
        self.spark.createDataFrame([(switches + 1,)], "n int").coalesce(1).write.mode("append").parquet(f"{self.folder}/switches")
        rows.limit(0).write.mode("overwrite").parquet(old)
