"""Near-duplicate embeddings: lattice hashing with probes, and an exact cosine check.

Every distinct vector enters its own cell of each table as a resident and the
nearest other cells as a probe; a resident meets all others of its cell.  Cosines are
computed in double precision and links below the threshold are never reported.

Links are counted where they are found, never written out pair by pair: of all cells
that two vectors share, only the one with the smallest name counts the link.  Equal
vectors are compared once, as one vector with a count.  A cell with more than
``BLOCK_VECTORS`` entries is dealt out in pairs of blocks, so no task holds a whole
crowded cell and nothing is left out.

Defined cases: a vector that is null, empty, zero, or holds a null or non-finite
component links with nothing; vectors of different length do not link; repeated rows
of one id with one vector count as one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .lattice import Resolution, cells, resolution_for
from .staging import Staging

MIN_COSINE = 0.95
BLOCK_VECTORS = 2000


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision of a list column whose lists have one length."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    lengths = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield batch.filter(pa.array(lengths == length))


def _cells(batches: Iterator[pa.RecordBatch], resolution: Resolution) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in _by_length(whole, 1):
            found = cells(_units(batch.column(1)), resolution)
            per_row = found.shape[1] * found.shape[2]
            own = np.zeros(found.shape, bool)
            own[:, :, 0] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(), per_row)), pa.array(found.ravel().view(np.int64)),
                 pa.array(own.ravel())], names=["id", "cell", "resident"])


def _counted_here(cell: np.uint64, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether ``cell`` is the smallest-named one in which the vectors with cells ``a`` and ``b`` meet."""
    most = np.uint64(2 ** 64 - 1)
    met_b = np.where((b == a[:, :, :1]), b, most).min(axis=(1, 2))
    met_a = np.where((a == b[:, :, :1]), a, most).min(axis=(1, 2))
    return np.minimum(met_a, met_b) == cell


def _group_links(cell: int, ids: np.ndarray, copies: np.ndarray, resident: np.ndarray, block: np.ndarray,
                 units: np.ndarray, one_block: bool, resolution: Resolution) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per linked vector of a group: its id, links to count here, and the smallest id it is connected with."""
    near = (units @ units.T >= MIN_COSINE) & (resident[:, None] | resident[None, :])
    if not one_block:
        near &= block[:, None] != block[None, :]
    left, right = np.nonzero(np.triu(near, 1))
    if not len(left):
        return ids[:0], copies[:0], ids[:0]
    linked = np.unique(np.concatenate((left, right)))
    names = np.zeros((len(ids), *(own := cells(units[linked], resolution)).shape[1:]), np.uint64)
    names[linked] = own
    links, lowest = np.zeros(len(ids), np.int64), ids.copy()
    for at in range(0, len(left), 20_000):
        a, b = left[at:at + 20_000], right[at:at + 20_000]
        here = _counted_here(np.uint64(cell), names[a], names[b])
        np.add.at(links, a[here], copies[b[here]])
        np.add.at(links, b[here], copies[a[here]])
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, left, lowest[right])
        np.minimum.at(lowest, right, lowest[left])
        if (before == lowest).all():
            return ids[linked], links[linked], lowest[linked]


def _links(batches: Iterator[pa.RecordBatch], resolution: Resolution) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by (cell, part); a part may run over several batches."""
    held: pa.Table | None = None

    def found(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        cell, part, low, high, ids, copies, resident, block = (
            table.column(k).to_numpy() for k in ("cell", "part", "low", "high", "id", "copies", "resident", "block"))
        vectors = table.column("vector").chunk(0) if table.num_rows else None
        cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (part[1:] != part[:-1])) + 1
        results = [(ids[:0], copies[:0], ids[:0])]
        for start, stop in zip([0, *cuts], [*cuts, len(cell)]):
            if stop - start > 1:
                own = slice(start, stop)
                results.append(_group_links(cell[start:start + 1].view(np.uint64)[0], ids[own], copies[own],
                                            resident[own], block[own], _units(vectors.slice(start, stop - start)),
                                            low[start] == high[start], resolution))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*results)],
                                          names=["id", "links", "lowest"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        if not held.num_rows:
            continue
        cell, part = held.column("cell").to_numpy(), held.column("part").to_numpy()
        last = np.flatnonzero((cell != cell[-1]) | (part != part[-1]))
        if len(last):
            yield found(held.slice(0, last[-1] + 1))
            held = held.slice(last[-1] + 1)
    if held is not None and held.num_rows:
        yield found(held)


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: ``key, n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable)
    and ``kept`` (it is that vector)."""
    staging = Staging(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    named = staging.save(rows.filter(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        "id", F.xxhash64(F.lit(1), "vector").alias("h1"), F.xxhash64(F.lit(2), "vector").alias("h2")).distinct())
    copies = staging.save(named.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    distinct = staging.save(rows.join(copies, F.col("id") == F.col("first")).filter(
        (F.col("h1") == F.xxhash64(F.lit(1), "vector")) & (F.col("h2") == F.xxhash64(F.lit(2), "vector"))
    ).select("id", "vector", "copies").dropDuplicates(["id"]))

    resolution = resolution_for(distinct.count())
    entries = staging.save(distinct.select("id", "vector").mapInArrow(
        lambda batches: _cells(batches, resolution), "id long, cell long, resident boolean"))
    shared = staging.save(entries.groupBy("cell").agg(F.count("*").alias("n"), F.max("resident").alias("any"))
                          .filter("n > 1 and any").select("cell", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks")))
    members = entries.join(shared, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    parts = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cell", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "blocks",
        "id", "resident", "block").withColumn("part", F.col("low").cast("long") * F.col("blocks") + F.col("high"))
    found = staging.save(
        parts.join(distinct, "id").repartition("cell", "part").sortWithinPartitions("cell", "part")
        .select("cell", "part", "low", "high", "id", "copies", "resident", "block", "vector")
        .mapInArrow(lambda batches: _links(batches, resolution), "id long, links long, lowest long"))
    staging.drop(entries)

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("id", "lowest"), staging)
    of_first = staging.save(copies.join(links, F.col("first") == F.col("id"), "left").drop("id").join(
        classes, F.col("first") == F.col("node"), "left").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "first").alias("component")))
    known = named.join(of_first, ["h1", "h2"]).select(F.col("id").alias("known"), "links", "component")
    everything = vectors.select(F.col(key).alias("id")).distinct().join(known, F.col("id") == F.col("known"), "left")
    component = F.coalesce("component", "id")
    return everything.select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                             component.alias("component_id"),
                             F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
