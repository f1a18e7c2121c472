"""Sinks: compressed staging, the single-file TSV export, named tables, keyed upserts."""

from .compact import CompactedTable
from .tables import save_table
from .upsert import newest_per_key, read_upserted, upsert_latest

__all__ = ["CompactedTable", "save_table", "upsert_latest", "newest_per_key", "read_upserted"]
