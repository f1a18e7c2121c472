"""Near-duplicate documents by BagMinHash: weighted-Jaccard signatures, bands and an exact check.

A document is the multiset of its runs of five words.  BagMinHash lets a Poisson
process run over each run's multiplicity; a document's signature holds, for each of
``SLOTS`` slots, the earliest point that falls to the slot within the multiplicities
it has.  Two documents agree in a slot with a probability equal to their weighted
Jaccard similarity.  The multiplicity axis is cut hierarchically (1, 1, 2, 4, ...,
each range halved as far as needed), so high counts cost their logarithm.

Documents that agree in a band of slots are candidates.  Within a band each document
is first compared with one other only, the one that meets most documents over all its
bands; what then still lies apart from that one's class is compared with all the
documents around it, inside tasks that each hold two blocks of them.  Similarity is
counted exactly from the texts, so every link that a band offers is found without
writing out the pairs inside a class.

Defined cases: equal multisets (exact copies among them) form one class unseen;
texts of one to four words are one run; null texts and texts without words are like
nothing, each its own class; repeated rows of one key give one row; an empty table
gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .grouping import runs, with_possible
from .hashing import bags, mix, shingles, words
from .staging import Staging

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
ROWS_PER_BAND = 5
BANDS = 24
SLOTS = ROWS_PER_BAND * BANDS
BLOCK_TEXTS = 1000
TEXTS_AT_ONCE = 1000


def _waiting_time(seed: np.ndarray, rate: np.ndarray | float) -> np.ndarray:
    uniform = ((mix(seed ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
    return -np.log(uniform) / rate


def bag_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The signature of each of ``texts`` multisets: a 32-bit value per slot, zero where the multiset is empty."""
    earliest = np.full(texts * SLOTS, np.inf)
    columns = []
    low, size = 0, 1
    while (held := weight > low).any():  # the ranges [0,1), [1,2), [2,4), [4,8), ... that a multiplicity reaches
        seed = mix(element[held] + mix(np.full(1, low + 1, np.uint64)))
        columns.append((text[held], seed, np.full(held.sum(), low), np.full(held.sum(), size), weight[held],
                        _waiting_time(seed, float(SLOTS * size)), mix(seed + np.uint64(1)) % np.uint64(SLOTS)))
        low, size = low + size, max(low + size, 1)
    if not columns:
        return np.zeros((texts, SLOTS), np.uint32)
    state = [np.concatenate(c) for c in zip(*columns)]
    while len(state[0]):
        text, seed, low, size, weight, time, slot = state
        whole = low + size <= weight
        np.minimum.at(earliest, text[whole] * SLOTS + slot[whole].astype(np.int64), time[whole])
        latest = earliest.reshape(texts, SLOTS).max(axis=1)
        alive = (time < latest[text]) & (low < weight)
        text, seed, low, size, weight, time, slot = (c[alive] for c in state)
        # A range of one unit goes on to its next point.  A wider one is halved: the point lies in one half, and
        # the other half's first point comes later by a waiting time of its own.
        unit = size == 1
        half = np.where(unit, 1, size // 2)
        upper = (mix(seed + np.uint64(2)) & np.uint64(1)).astype(np.int64)
        stays = ~unit
        next_seed = mix(seed + np.uint64(3))
        new_low = np.where(unit, low, low + (1 - upper) * half)
        new = (text, next_seed, new_low, half, weight, time + _waiting_time(next_seed, SLOTS * half.astype(float)),
               mix(next_seed + np.uint64(1)) % np.uint64(SLOTS))
        old = (text[stays], mix(seed + np.uint64(4))[stays], (low + upper * half)[stays], half[stays], weight[stays],
               time[stays], slot[stays])
        state = [np.concatenate(c) for c in zip(new, old)]
    values = np.where(np.isinf(earliest), 0, earliest).astype(np.float32)  # rounded: logarithms differ in the last bit
    return values.view(np.uint32).reshape(texts, SLOTS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            n = batch.num_rows
            text, word, _, _ = words(batch.column(1))
            _, text, element, count = bags(*shingles(text, word, SHINGLE_WORDS))
            signature = bag_signatures(text, element, count, n).astype(np.uint64)
            bands = np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS_PER_BAND):
                bands = mix(bands + signature[:, k::ROWS_PER_BAND] + np.uint64(1))
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            both = []
            for salt in (1, 2):
                total = np.zeros(n, np.uint64)
                np.add.at(total, text, mix(element + mix(count.astype(np.uint64) + np.uint64(salt << 32))))
                both.append(pa.array(total.view(np.int64)))
            offsets = pa.array(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *both, pa.array(np.bincount(text, minlength=n) > 0),
                 pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))],
                names=["id", "bag1", "bag2", "has_words", "bands"])


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each row."""
    sides = []
    for column in (left, right):
        text, word, _, _ = words(column)
        sides.append(bags(*shingles(text, word, SHINGLE_WORDS)))
    (key_a, text_a, _, count_a), (key_b, text_b, _, count_b) = sides
    _, a, b = np.intersect1d(key_a, key_b, assume_unique=True, return_indices=True)
    shared = np.bincount(text_a[a], np.minimum(count_a[a], count_b[b]), len(left))
    total = np.bincount(text_a, count_a, len(left)) + np.bincount(text_b, count_b, len(left)) - shared
    return shared / np.maximum(total, 1)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            found = similarities(batch.column(2), batch.column(3)) >= MIN_SIMILARITY - 1e-12
            yield batch.select([0, 1]).filter(pa.array(found))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of different classes in each run of equal (first, part).

    Only documents apart from their group's main class look for partners; one link to each other class is enough.
    """
    for group in runs(batches, ("first", "part")):
        ids, classes = group.column("id"), group.column("class").to_numpy()
        apart, block = group.column("apart").to_numpy(), group.column("block").to_numpy()
        text, word, _, _ = words(group.column("text").combine_chunks())
        _, text, element, count = bags(*shingles(text, word, SHINGLE_WORDS))
        total = np.bincount(text, count, len(ids))
        by_element = np.argsort(element, kind="stable")
        element, text, count = element[by_element], text[by_element], count[by_element]
        start, stop = np.searchsorted(element, element, "left"), np.searchsorted(element, element, "right")
        by_text = np.argsort(text, kind="stable")
        bounds = np.searchsorted(text[by_text], np.arange(len(ids) + 1))
        inside = group.column("one_block")[0].as_py()
        left, right = [], []
        for one in np.flatnonzero(apart):
            own = by_text[bounds[one]:bounds[one + 1]]
            width = stop[own] - start[own]
            holders = np.repeat(start[own] - np.cumsum(width) + width, width) + np.arange(width.sum())
            shared = np.bincount(text[holders], np.minimum(count[holders], np.repeat(count[own], width)), len(ids))
            near = shared >= MIN_SIMILARITY * (total[one] + total - shared) - 1e-9
            near &= (classes != classes[one]) & (inside | (block != block[one]))
            at = np.flatnonzero(near)
            at = at[np.unique(classes[at], return_index=True)[1]]
            left.append(np.full(len(at), one))
            right.append(at)
        if left:
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(side))).combine_chunks()
                                              for side in (left, right)], names=["a", "b"])


def _linked(pairs: DataFrame, texts: DataFrame, kind: str) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough."""
    left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, f"a {kind}, b {kind}")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key, class_id`` (smallest key of its class) and ``kept`` (it is that document)."""
    staging = Staging(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = staging.save(texts.mapInArrow(
        _sign, f"id {kind}, bag1 long, bag2 long, has_words boolean, bands array<long>"))

    worded = signed.filter("has_words")
    copies = staging.save(worded.groupBy("bag1", "bag2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                          .filter("first != last").drop("last"))
    same = staging.save(worded.select("id", "bag1", "bag2").join(copies, ["bag1", "bag2"])
                        .filter("id != first").select("id", "first"))
    banded = worded.join(same, "id", "left_anti").select("id", F.explode("bands").alias("band"))
    shared = staging.save(banded.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1"))
    crowded = staging.save(banded.join(shared, "band"))
    # A text that others were copied from shares more and larger bands than its copies share with each other.
    central = crowded.groupBy("id").agg(F.sum("size").alias("met"))
    first = crowded.join(central, "id").groupBy("band").agg(F.min_by("id", F.struct(-F.col("met"), "id")).alias("first"))
    members = staging.save(crowded.select("id", "band").join(first, "band"))
    staging.drop(shared, crowded, copies)
    # Only texts that share a band are compared, so the joins below move no others.
    compared = staging.save(members.select("id").distinct())
    texts = staging.save(with_possible(texts, compared, "id").filter("possible").drop("possible").join(
        compared, "id", "left_semi"))

    pairs = members.filter("id != first").select(
        F.greatest("id", "first").alias("a"), F.least("id", "first").alias("b")).distinct()
    links = staging.save(_linked(pairs, texts, kind))
    classes = connected_components(links, staging)

    # What is not in the class of its band's central document meets the other classes of the band.
    classed = staging.save(
        members.join(classes, F.col("id") == F.col("node"), "left").drop("node")
        .withColumn("class", F.coalesce("component", "id")).drop("component")
        .join(classes.select(F.col("node").alias("first"), F.col("component").alias("main")), "first", "left")
        .select("band", "id", "class", F.coalesce("main", "first").alias("main"), "first"))
    grouped = staging.save(classed.groupBy("first", "id", "class").agg(F.max(F.col("class") != F.col("main")).alias("apart")))
    blocks = grouped.groupBy("first").agg(F.max("apart").alias("any"), F.count("*").alias("n")).filter("any").select(
        "first", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks"))
    dealt = grouped.join(blocks, "first").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Keys may be of any type; only whether they are equal matters here, and a hash tells that.
    parts = dealt.select(F.xxhash64("first").alias("first"), (F.least("block", "with") * F.col("blocks") + F.greatest("block", "with")).alias("part"),
                         (F.col("block") == F.col("with")).alias("one_block"), "id",
                         F.xxhash64("class").alias("class"), "apart", "block")
    more = staging.save(parts.join(texts, "id").repartition("first", "part").sortWithinPartitions("first", "part").select(
        "first", "part", "one_block", "id", "class", "apart", "block", "text").mapInArrow(_meet, f"a {kind}, b {kind}"))
    if more.head(1):
        classes = connected_components(links.union(more), staging)
    of_copies = same.join(classes, F.col("first") == F.col("node"), "left").select(
        "id", F.coalesce("component", "first").alias("class"))
    known = of_copies.union(classes.select("node", "component")).withColumnRenamed("id", "known")
    rows = signed.select("id").distinct().join(known, F.col("id").eqNullSafe(F.col("known")), "left")
    class_id = F.coalesce("class", "id")
    return rows.select(F.col("id").alias(key), class_id.alias("class_id"),
                       F.coalesce(class_id == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The first document of each class, with its columns unchanged.

    A document is known by its key and text together, so different texts under one key, or without a key, are
    different documents.  Rows that are equal in both are copies, of which one stays.
    """
    staging = Staging(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"),
                       F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("digest")).alias("identity"))
    classes = staging.save(near_duplicate_classes(rows, "identity", "text").select("identity", "kept"))
    # Most documents are neither left out nor repeated.  They stay where they are; only the others are moved.
    repeated = rows.groupBy("identity").agg(F.count("*").alias("n")).filter("n > 1").select("identity")
    doubtful = staging.save(classes.filter("not kept").select("identity").union(repeated))
    told = with_possible(rows.select("row", "identity"), doubtful, "identity")
    few = with_possible(classes.filter("kept"), doubtful, "identity").filter("possible").select(
        F.col("identity").alias("kept_identity"))
    stay = told.filter("possible").join(few, F.col("identity") == F.col("kept_identity"), "left_semi")
    return told.filter("not possible").select("row.*").union(stay.dropDuplicates(["identity"]).select("row.*"))
