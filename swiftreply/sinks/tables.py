"""Named-table sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_table(df: DataFrame, name: str, mode: str = "errorifexists", path: str | None = None) -> DataFrame:
    """Save ``df`` as table ``name`` in the session's default format and return the table.

    ``mode`` follows ``DataFrameWriter``: the default fails when the table
    exists; ``"overwrite"`` replaces it.  ``path`` makes it an external table
    at that location (needed when the warehouse folder is not shared or holds
    leftovers from another catalog).
    """
    writer = df.write.mode(mode)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
