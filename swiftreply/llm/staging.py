"""Intermediate tables of one job, written to the cluster's shared folder.

A written table cuts the lineage: later steps reread it instead of recomputing
it, also after an executor is lost, and both sides of a following join are plain
shuffles that adaptive execution can split where a key is hot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path


class Staging:
    """Writes tables below a new folder of its own and drops those no longer needed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = work_path(spark, "llm", uuid.uuid4().hex)
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        path = f"{self.folder}/{len(self._saved)}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._saved.append((saved, path))
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object's ``save`` returned and that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        for saved, name in self._saved:
            if any(saved is df for df in tables):
                path = jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
