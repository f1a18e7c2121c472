"""Merkle manifest of a dataset: a digest for each record, one root for all, and a proof that ties both together.

Each record is a leaf.  The leaves of a group (such as a language), in the order of their
keys, are hashed in pairs up to the group's root, and the groups' roots up to one root.  A
record's proof is the list of siblings on its way up, so a copy of the record can be
checked against the root alone.

A leaf's place is its key's rank in the group, found without sorting: keys are merged into
bitmaps of ``1 << CHUNK_BITS`` keys each, whose bit counts are summed into a directory; the
rank is the directory's entry plus the bits before the key's own.  Files and shuffles
compress the bitmaps, so sparse keys cost little.  Runs of ``1 << RUN_BITS`` slots then
become one node each, until one is left; no task holds more than one run.

Defined cases: a null field is told apart from an empty one; a row without a key has a leaf
and no place (its proof is null and it is not verified); of different rows under one key in
a group, the one with the smallest leaf has the place and the others are not verified;
equal rows are one leaf; an empty table gives an empty result; columns that are not fields
are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from .staging import Staging

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CHUNK_BITS = 15
RUN_BITS = 10
DIRECTORY_BITS = 12


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and its text, or ``-`` where it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _smaller(counts: DataFrame, staging: Staging) -> DataFrame:
    """``counts`` (tree, at, n) with ``before``: the sum of ``n`` over the tree's smaller ``at``.

    At most ``1 << DIRECTORY_BITS`` neighbours are summed in one place; their totals are summed the same way.
    """
    lowest, highest = counts.agg(F.min("at"), F.max("at")).first()
    near = lowest is None or highest - lowest < 1 << DIRECTORY_BITS
    block = F.shiftright("at", 0 if near else DIRECTORY_BITS)
    window = Window.partitionBy("tree", *[block] * (not near)).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counted = counts.withColumn("before", F.coalesce(F.sum("n").over(window), F.lit(0)))
    if near:
        return counted
    blocks = staging.save(counts.groupBy("tree", block.alias("at")).agg(F.sum("n").alias("n")))
    earlier = _smaller(blocks, staging).select("tree", F.col("at").alias("block"), F.col("before").alias("earlier"))
    return counted.withColumn("block", block).join(earlier, ["tree", "block"]).select(
        *counts.columns, (F.col("before") + F.col("earlier")).alias("before"))


def with_ranks(rows: DataFrame, staging: Staging) -> DataFrame:
    """``rows`` (tree, id and others) with ``slot``: how many different smaller ids the tree has.  Null ids drop out."""
    placed = rows.filter("id is not null").withColumns(
        {"at": F.shiftright("id", CHUNK_BITS), "bit": F.col("id").bitwiseAND((1 << CHUNK_BITS) - 1)})
    bitmaps = staging.save(placed.groupBy("tree", "at").agg(F.bitmap_construct_agg("bit").alias("bits")))
    directory = _smaller(bitmaps.select("tree", "at", F.bitmap_count("bits").alias("n"), "bits"), staging)
    rank = F.expr("""before + bitmap_count(substring(bits, 1, int(bit div 8))) + bit_count(
        int(conv(hex(substring(bits, int(bit div 8) + 1, 1)), 16, 10)) & (shiftleft(1, int(bit % 8)) - 1))""")
    return placed.join(directory.drop("n"), ["tree", "at"]).select(*rows.columns, rank.alias("slot"))


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], of_tree: int) -> list[list[str]]:
    """A run's nodes and those above them, up to its top; ``of_tree`` nodes lie side by side in the whole tree."""
    levels = [nodes]
    for _ in range(min(RUN_BITS, (of_tree - 1).bit_length())):
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[str]:
    """The node beside each one on the way up from ``at``; empty where there is none."""
    return [level[(at >> up) ^ 1] if (at >> up) ^ 1 < len(level) else "" for up, level in enumerate(levels[:-1])]


def fold(node: str, slot: int, siblings: Sequence[str]) -> str:
    """The top that ``node`` at ``slot`` leads to with these siblings."""
    for up, other in enumerate(siblings):
        node = _hash(other + node if slot >> up & 1 else node + other)
    return node


def _runs(nodes: DataFrame, staging: Staging) -> DataFrame:
    """Runs of neighbouring nodes, each with its members, the siblings above its top, and the tree's root.

    ``nodes`` has tree, slot, node and n (the nodes of the whole tree); other columns stay with the members.
    """
    members = F.sort_array(F.collect_list(F.struct("slot", *[c for c in nodes.columns if c not in ("tree", "slot", "n")])))
    grouped = nodes.groupBy("tree", F.shiftright("slot", RUN_BITS).alias("run")).agg(
        F.max("n").alias("n"), members.alias("members"))

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_levels([m["node"] for m in run], n)[-1][0]
                    for run, n in zip(batch.column("members").to_pylist(), batch.column("n").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())], names=[*batch.schema.names, "top"])

    runs = staging.save(grouped.mapInArrow(top, T.StructType([*grouped.schema.fields, T.StructField("top", T.StringType())])))
    if not runs.filter("run > 0").head(1):
        return runs.select("tree", "n", "members", F.array().cast("array<string>").alias("above"), F.col("top").alias("root"))
    above = _paths(_runs(runs.select("tree", F.col("run").alias("slot"), F.col("top").alias("node"),
                                     F.ceil(F.col("n") / (1 << RUN_BITS)).alias("n")), staging))
    return runs.join(above.withColumnRenamed("slot", "run"), ["tree", "run"]).select("tree", "n", "members", "above", "root")


def _paths(runs: DataFrame) -> DataFrame:
    """One row per member of the runs: tree, slot, all siblings ``above`` it, and the tree's root."""
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run in batch.to_pylist():
                levels = _levels([m["node"] for m in run["members"]], run["n"])
                rows += [(run["tree"], m["slot"], _siblings(levels, i) + run["above"], run["root"])
                         for i, m in enumerate(run["members"])]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.list_(pa.string()), pa.string()))],
                names=["tree", "slot", "above", "root"])

    return runs.mapInArrow(paths, "tree string, slot long, above array<string>, root string")


def _in_order(trees: DataFrame, staging: Staging) -> DataFrame:
    """``trees`` with ``slot``, their place in the order of ``tree``: ranges are numbered each on its own and then moved up."""
    ranged = staging.save(trees.repartitionByRange("tree").withColumn("at", F.spark_partition_id().cast("long"))
                          .withColumn("range", F.lit("")))
    before = _smaller(ranged.groupBy(F.col("range").alias("tree"), "at").agg(F.count("*").alias("n")), staging)
    place = F.row_number().over(Window.partitionBy("at").orderBy("tree")) - 1
    return ranged.withColumn("place", place).join(before.select("at", "before"), "at").select(
        *trees.columns, (F.col("before") + F.col("place")).alias("slot"))


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each member of the runs with its proof's digest and the root that the record as presented leads to."""
    names = ["tree", "slot", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    for batch in batches:
        rows = []
        for run in batch.to_pylist():
            levels = _levels([m["node"] for m in run["members"]], run["n"])
            for i, m in enumerate(run["members"]):
                inside = _siblings(levels, i) + run["above"]
                folded = fold(fold(m["presented"], m["slot"], inside), run["tree_slot"], run["above_tree"])
                rows.append((run["tree"], m["slot"], m["node"], run["subroot"], run["root"],
                             _hash("".join(inside + run["above_tree"])), folded))
        columns = list(zip(*rows)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if name == "slot" else pa.string()) for name, c in zip(names, columns)], names=names)


def manifest(docs: DataFrame, key: str = "doc_id", group: str = "lang", fields: Sequence[str] = FIELDS,
             presented: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per record: ``key, leaf, subroot`` (of its group)``, root, proof_sha256, folded_root, verified``.

    ``key`` holds integers.  ``presented`` gives the values that some fields have in the copy to be checked;
    ``folded_root`` is what that copy leads to with the record's siblings, and ``verified`` says whether it is the
    root.  ``proof_sha256`` is the digest of the siblings in order, from the leaf to the root.
    """
    staging = Staging(docs.sparkSession)
    now = presented or {}
    leaf = leaf_digest([F.col(f) for f in fields])
    other = leaf_digest([now.get(f, F.col(f)) for f in fields])
    changed = F.lit(False)
    for field, value in now.items():
        changed = changed | ~value.eqNullSafe(F.col(field))
    # A null group comes first, then the others bytewise.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = staging.save(docs.select(F.col(key).cast("long").alias("id"), tree.alias("tree"), leaf.alias("leaf"),
                                      F.when(changed, other).alias("changed")))
    ranked = staging.save(with_ranks(leaves, staging))
    first = ranked.groupBy("tree", "slot").agg(F.min(F.struct("leaf", F.coalesce("changed", "leaf").alias("presented"))).alias("first"))
    sizes = staging.save(ranked.groupBy("tree").agg((F.max("slot") + 1).alias("n")))
    nodes = first.join(sizes, "tree").select("tree", "slot", F.col("first.leaf").alias("node"), "first.presented", "n")
    runs = staging.save(_runs(nodes, staging))

    trees = staging.save(_in_order(runs.select("tree", F.col("root").alias("node")).distinct(), staging))
    above = _paths(_runs(trees.select(F.lit("").alias("tree"), "slot", "node", F.lit(trees.count()).alias("n")), staging))
    of_tree = staging.save(trees.select("tree", F.col("slot").alias("tree_slot")).join(above.select(
        F.col("slot").alias("tree_slot"), F.col("above").alias("above_tree"), "root"), "tree_slot"))
    proofs = runs.withColumnRenamed("root", "subroot").join(of_tree, "tree").mapInArrow(
        _prove, "tree string, slot long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    found = ranked.select("id", "tree", "slot", "leaf").join(proofs, ["tree", "slot", "leaf"], "left")
    lost = leaves.filter("id is null").select("id", "leaf")
    return found.unionByName(lost, allowMissingColumns=True).select(
        F.col("id").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
