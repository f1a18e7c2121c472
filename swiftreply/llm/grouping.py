"""Groups of rows inside a task, read from a stream that is ordered by the group's key, and rows told apart by a bitmap."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_SLOTS = 1 << 24


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Each run of rows with equal, non-null integer ``keys``, also where it crosses batches."""
    held: list[pa.Table] = []

    def key(table: pa.Table, row: int) -> tuple:
        return tuple(table.column(k)[row].as_py() for k in keys)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        if held and key(held[0], 0) != key(table, 0):
            yield pa.concat_tables(held)
            held = []
        columns = [table.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, table.num_rows]):
            if start and held:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, stop - start))
    if held:
        yield pa.concat_tables(held)


def with_possible(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``possible``: false only where no row of ``keys`` has the same ``key``.

    Keys are hashed to ``KEY_SLOTS`` bits, which every task gets (2 MB at most), so no row moves.  Rows that remain
    possible may still differ from all ``keys``.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(KEY_SLOTS))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    maps = keys.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    there = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(maps), bucket == F.col("bucket"), "left").select(*rows.columns, there.alias("possible"))
