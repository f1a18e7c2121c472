"""Mixing sources to target weights by iterative proportional fitting (raking).

Documents fall into cells of equal source, language and topic.  Raking scales the
cells' token weights until the weighted tokens of every source, language and topic
have their target shares.  Topics are clusters of vocabulary, fitted on all different
texts; every document is then assigned to one.  The weights are then scaled to a token
budget, so a rare value's large weight takes nothing from the others.  A document's weight
is the number of times it is expected in the mix: its whole part are sure repeats, and a
hash of key and text decides on one more, so a rerun draws the same.

Tokens are summed per cell before any shuffle, and every value of a property has a
target of its own, however many there are.  Up to ``CELLS_AT_ONCE`` cells are raked in
memory; more stay a table, and each pass is a grouped sum joined back to it.

Defined cases: null is a value of its own; null and wordless texts weigh one token;
rows that are equal in all of source, language, key and text share their fate; an empty
table gives an empty result; other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from .hashing import mix, words
from .staging import Staging

MARGINS = ("source", "lang", "topic")
CELLS_AT_ONCE = 200_000
POWER = 0.8
BUDGET = 1.0
TOPICS = 16
TOPIC_WORD_BYTES = 6  # shorter words say little about a topic
FEATURES = 512
UNIT = (1 << 15) - 1  # vectors are kept in whole numbers, whose sums do not depend on the order of the texts
TEXTS_AT_ONCE = 1000


def _usage(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and a unit vector of how much it uses each of ``FEATURES`` groups of longer words."""
    text, word, first, end = words(column)
    tokens = np.maximum(np.bincount(text, minlength=len(column)), 1)
    long_words = end - first >= TOPIC_WORD_BYTES
    group = text[long_words] * FEATURES + (mix(word[long_words]) % np.uint64(FEATURES)).astype(np.int64)
    usage = np.log1p(np.bincount(group, minlength=len(column) * FEATURES).reshape(len(column), FEATURES))
    return tokens, usage / np.maximum(np.linalg.norm(usage, axis=1, keepdims=True), 1e-9)


@F.arrow_udf(BinaryType())
def _usage_vector(texts: pa.Array) -> pa.Array:
    """The usage vector of each text as 16-bit integers, ``UNIT`` standing for one."""
    parts = [np.rint(_usage(texts.slice(at, TEXTS_AT_ONCE))[1] * UNIT).astype(np.int16)
             for at in range(0, len(texts), TEXTS_AT_ONCE)]
    return pa.array([vector.tobytes() for part in parts for vector in part], pa.binary())


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int16).reshape(-1, FEATURES).astype(np.float64)


def _cluster_sums(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The sum of the usage vectors nearest to each of ``centres``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                usage = _vectors(whole.column(0).slice(at, TEXTS_AT_ONCE))
                nearest = (usage @ centres.T / UNIT).round(9).argmax(axis=1)
                sums += (nearest == np.arange(len(centres))[:, None]).astype(np.float64) @ usage
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place].astype(np.int64))],
                                         names=["place", "total"])

    found = vectors.select("usage").mapInArrow(add, "place long, total long").groupBy("place").agg(
        F.sum("total").alias("total")).toArrow()
    sums = np.zeros(centres.size)
    sums[found["place"].to_numpy()] = found["total"].to_numpy()
    return sums.reshape(centres.shape)


def fit_topics(docs: DataFrame, staging: Staging, text: str = "text", topics: int = TOPICS, rounds: int = 20) -> np.ndarray:
    """Centres of ``topics`` clusters of vocabulary, by k-means over all different texts.

    A hash of the texts chooses the first centres.  Only sums per cluster reach the driver.
    """
    vectors = staging.save(docs.select(F.xxhash64(F.lit("topics"), text).alias("order"), _usage_vector(text).alias("usage"))
                           .groupBy("order").agg(F.any_value("usage").alias("usage")))
    centres = _vectors(vectors.orderBy("order").limit(topics).toArrow()["usage"]) / UNIT
    before = None
    for _ in range(rounds if len(centres) else 0):
        sums = _cluster_sums(vectors, centres)
        if before is not None and (sums == before).all():
            break
        before = sums
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-9), centres)
    staging.drop(vectors)
    return centres


def _profile(text: Column, centres: np.ndarray) -> Column:
    """Tokens and topic of each text; a text without longer words is in the first topic."""
    @F.arrow_udf(StructType().add("topic", IntegerType()).add("tokens", LongType()))
    def profile(texts: pa.Array) -> pa.Array:
        topics, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            tokens, usage = _usage(texts.slice(at, TEXTS_AT_ONCE))
            sizes.append(tokens)
            topics.append((usage @ centres.T).round(9).argmax(axis=1).astype(np.int32) if len(centres) else tokens * 0)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(topics), pa.int32()), pa.array(np.concatenate(sizes))],
                                          names=["topic", "tokens"])

    return profile(text)


def rake(weights: np.ndarray, codes: Sequence[np.ndarray], targets: Sequence[np.ndarray],
         rounds: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Factors for the cells' ``weights`` that give each margin its target shares.

    ``codes[m][c]`` is cell ``c``'s value of margin ``m`` and ``targets[m][v]`` that value's share.
    """
    factors = np.ones(len(weights))
    for _ in range(rounds):
        worst = 0.0
        for code, target in zip(codes, targets):
            now = np.bincount(code, factors * weights, len(target))
            scale = np.where(now > 0, target * (factors * weights).sum() / np.maximum(now, 1e-300), 1)
            factors *= scale[code]
            worst = max(worst, np.abs(scale[np.unique(code)] - 1).max(initial=0))
        if worst < tolerance:
            break
    return factors


def rake_table(cells: DataFrame, staging: Staging, rounds: int = 200, tolerance: float = 1e-9) -> DataFrame:
    """``cells`` with the ``factor`` that ``rake`` gives them, without holding them in memory."""
    cells = staging.save(cells.withColumn("factor", F.lit(1.0)))
    for _ in range(rounds):
        worst = 0.0
        for margin in MARGINS:
            now = F.sum(F.col("factor") * F.col("tokens"))
            scales = staging.save(cells.groupBy(margin).agg(
                F.when(now > 0, F.first(f"{margin}_share") / now).otherwise(1.0).alias("scale")))
            worst = max(worst, scales.agg(F.max(F.abs(F.col("scale") - 1))).first()[0] or 0.0)
            scaled = staging.save(_with_values(cells, scales, [margin]).withColumn(
                "factor", F.col("factor") * F.col("scale")).drop("scale"))
            staging.drop(cells, scales)
            cells = scaled
        if worst < tolerance:
            break
    return cells


def _with_values(rows: DataFrame, table: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``table``, matched on ``names``; nulls are equal."""
    other = table.withColumnsRenamed({n: f"{n}_there" for n in names})
    same = reduce(and_, [F.col(n).eqNullSafe(F.col(f"{n}_there")) for n in names])
    return rows.join(other, same, how).drop(*[f"{n}_there" for n in names])


def _shares(cells: DataFrame, margin: str, wanted: Mapping | None) -> DataFrame:
    """The target share of each value of ``margin``: as ``wanted``, or the present totals raised to ``POWER``."""
    power = POWER if wanted is None else 1.0
    parts = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("part"))
    named = cells.sparkSession.createDataFrame([(value, float(share)) for value, share in (wanted or {}).items()],
                                               f"{margin} {cells.schema[margin].dataType.simpleString()}, named double")
    parts = _with_values(parts, named, [margin], "left")
    fixed, rest = parts.agg(F.sum("named"), F.sum(F.when(F.col("named").isNull(), F.col("part")))).first()
    left = max(1 - (fixed or 0), 0) if rest else 0
    share = F.coalesce("named", F.col("part") * (left / (rest or 1)))
    return parts.select(margin, (share / ((fixed or 0) + left or 1)).alias(f"{margin}_share"))


def _cell_factors(rows: DataFrame, targets: Mapping[str, Mapping] | None, staging: Staging) -> DataFrame:
    """One row per cell: its source, language and topic, ``tokens`` and raked ``factor``."""
    cells = totals = staging.save(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    for margin in MARGINS:
        cells = _with_values(cells, _shares(totals, margin, (targets or {}).get(margin)), [margin])
    if totals.count() > CELLS_AT_ONCE:
        return rake_table(cells, staging)
    held = cells.orderBy(*MARGINS).toArrow()
    codes, shares = [], []
    for margin in MARGINS:
        code = held[margin].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        share = np.zeros(code.max(initial=-1) + 1)
        share[code] = held[f"{margin}_share"].to_numpy()
        codes.append(code)
        shares.append(share)
    factors = rake(held["tokens"].to_numpy().astype(float), codes, shares)
    return staging.save(rows.sparkSession.createDataFrame(
        held.select([*MARGINS, "tokens"]).append_column("factor", pa.array(factors))))


def _rows(docs: DataFrame, key: str, text: str, seed: int, staging: Staging) -> DataFrame:
    """Each document as ``row``, with its key, properties and tokens, and the number in [0, 1) that decides its draw."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text), 11) + 0.5) / F.lit(float(1 << 53))
    return docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), "source", "lang", draw.alias("draw"),
                       _profile(F.col(text), fit_topics(docs, staging, text)).alias("profile")).select(
        "row", "id", "source", "lang", "profile.topic", "profile.tokens", "draw")


def _drawn(rows: DataFrame, cells: DataFrame, budget: float | None) -> DataFrame:
    """``rows`` with their cell's ``probability`` and the number of ``copies`` drawn."""
    most, present, weighted = cells.agg(
        F.max("factor"), F.sum("tokens"), F.sum(F.col("factor") * F.col("tokens"))).first()
    unit = most if budget is None else (weighted or 0) / (budget * (present or 1))
    whole = F.floor("probability")
    return _with_values(rows, cells.select(*MARGINS, (F.col("factor") / (unit or 1.0)).alias("probability")), MARGINS).withColumn(
        "copies", whole + (F.col("draw") < F.col("probability") - whole).cast("long"))


def mixing_probabilities(docs: DataFrame, targets: Mapping[str, Mapping] | None = None, key: str = "doc_id",
                         text: str = "text", seed: int = 17, budget: float | None = None) -> DataFrame:
    """One row per document: ``key, source, lang, topic, tokens, probability, selected, copies``.

    ``targets`` maps a margin to the shares of its values; a margin without targets
    gets its present shares tempered by ``POWER``.  Values a target leaves out keep
    what remains of the whole in their present proportions.

    ``budget`` is the size of the mix in tokens, as a multiple of the tokens in ``docs``.
    ``probability`` is then the expected number of copies and may exceed 1.  Without a
    budget no document repeats, and the mix is as large as the rarest value allows.
    """
    staging = Staging(docs.sparkSession)
    rows = staging.save(_rows(docs, key, text, seed, staging).drop("row"))
    return _drawn(rows, _cell_factors(rows, targets, staging), budget).select(
        F.col("id").alias(key), *MARGINS, "tokens", "probability", (F.col("copies") > 0).alias("selected"), "copies")


def mix_sources(docs: DataFrame, targets: Mapping[str, Mapping] | None = None, key: str = "doc_id",
                text: str = "text", seed: int = 17, budget: float | None = BUDGET) -> DataFrame:
    """The documents drawn, each as often as it was drawn, with their columns unchanged."""
    staging = Staging(docs.sparkSession)
    rows = _rows(docs, key, text, seed, staging)
    drawn = _drawn(rows, _cell_factors(rows, targets, staging), budget).filter("copies > 0")
    return drawn.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
