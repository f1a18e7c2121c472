"""Sources: catalog/Parquet tables, raw XML dumps and the post change feed."""

from . import dump, tables

__all__ = ["dump", "tables"]
