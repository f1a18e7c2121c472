"""Phrases whose words stand together more often than chance, from a weighted de Bruijn graph of word runs.

The graph's edges are runs of up to ``MAX_WORDS`` words; two edges meet in the node of words
that they share.  Only the longest run from each place is counted.  What flows out of a node
is then how often the node's words occur, together with the runs that ended there early
because the piece of text did.  So all shorter counts come from the longest ones.
A node that one single edge passes through whole is part of a longer phrase with the same
count; such unary paths are compacted into the longest phrase.

Runs are also ended where a word, pair or triple of words is too rare for any phrase to
reach across.  Which of them are frequent enough is held in bitmaps of ``FILTER_BITS`` bits,
whatever the size of the corpus: they may let too much pass, never too little, and the
counts that follow are exact.

Defined cases: a null text is empty; a null language counts as ``und``; words of any length
count; repeated rows count each time; an empty table gives an empty result; other columns
are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .hashing import buffers, mix, words
from .staging import Staging

MAX_WORDS = 5
MIN_COUNT = 100
MOST_PHRASES = 2000
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
FILTERED_WORDS = 3
FILTER_BITS = 27
COUNTED_BITS = 40  # of a run's hash, where it is only counted for a bitmap
CHUNK_BITS = 15
RANKING_PARTS = 64
TEXTS_AT_ONCE = 1000

Batches = Iterator[pa.RecordBatch]


class _Words:
    """The words of a batch (lang, text): an id per word and language, and how far its piece goes on."""

    def __init__(self, batch: pa.RecordBatch):
        langs = batch.column(0).dictionary_encode()
        names = langs.dictionary.to_pylist()
        self.data, _ = buffers(batch.column(1))
        text, word, self.first, self.end = words(batch.column(1), PIECE_ENDS + b" \t")
        of_lang = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in names], np.uint64)
        self.lang = langs.indices.to_numpy()[text]
        self.names = pa.array(names, pa.string())
        self.id = mix(word ^ of_lang[self.lang])
        breaks = np.concatenate(([0], np.cumsum(np.isin(self.data, np.frombuffer(PIECE_ENDS, np.uint8)), dtype=np.int32)))
        piece = breaks[self.first]
        self.joined = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])  # with the word after it


def _parts(batches: Batches) -> Iterator[_Words]:
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            found = _Words(whole.slice(at, TEXTS_AT_ONCE))
            if len(found.id):
                yield found


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        _, at, counts = np.unique(part.id, return_index=True, return_counts=True)
        text = [part.data[a:b].tobytes() for a, b in zip(part.first[at], part.end[at])]
        yield pa.RecordBatch.from_arrays(
            [part.names.take(pa.array(part.lang[at])), pc.ascii_lower(pa.array(text, pa.binary()).cast(pa.string())),
             pa.array(counts)], names=["lang", "word", "n"])


def _with_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The id of each row's word."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_Words(batch).id.view(np.int64))],
                                         names=[*batch.schema.names, "id"])


def _held(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _frequent(part: _Words, filters: list, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``length`` words begin that may be a frequent run, as far as ``filters`` (of 1, 2, ... words) can tell.

    Also returns the hash of the run at each of these places.
    """
    bits = [np.frombuffer(f.value, np.uint8) for f in filters]
    run, fits = part.id, np.ones(len(part.id), bool)
    for words_held in range(1, length + 1):
        if words_held > 1:
            n = len(part.id) - words_held + 1
            if n < 1:
                return np.zeros(0, bool), run[:0]
            run = mix(run[:n] * np.uint64(3) + part.id[words_held - 1:])
            fits = fits[:n] & fits[1:] & part.joined[:n]
        if words_held <= len(bits):
            fits[fits] = _held(bits[words_held - 1], run[fits])
    return fits, run


def _run_counter(filters: list, length: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for part in _parts(batches):
            fits, runs = _frequent(part, filters, length)
            found, counts = np.unique(runs[fits] >> np.uint64(64 - COUNTED_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["id", "n"])

    return run


def _edges(filters: list) -> Callable[[Batches], Batches]:
    """The longest run from each place where a phrase can begin, as its words' ids in bytes."""
    def run(batches: Batches) -> Batches:
        for part in _parts(batches):
            inside = np.zeros((len(part.id), MAX_WORDS), bool)
            for k in range(1, MAX_WORDS + 1):
                fits, _ = _frequent(part, filters, k)
                inside[:len(fits), k - 1] = fits
            begin = np.flatnonzero(inside[:, 1])
            inside = inside[begin]
            ids = np.concatenate((part.id, np.zeros(MAX_WORDS, np.uint64)))
            runs = ids[begin[:, None] + np.arange(MAX_WORDS)][inside].astype(">u8")
            offsets = np.concatenate(([0], np.cumsum(inside.sum(axis=1) * 8))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.BinaryArray.from_buffers(
                pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(runs.tobytes())])], names=["run"])

    return run


def _bitmap(ids: DataFrame, id_bits: int) -> bytes:
    """The set of ``id`` (numbers of ``id_bits`` bits) as a bitmap of ``1 << FILTER_BITS`` bits."""
    at = F.shiftrightunsigned("id", id_bits - FILTER_BITS)
    chunks = ids.groupBy(F.shiftright(at, CHUNK_BITS).alias("chunk")).agg(
        F.bitmap_construct_agg(at.bitwiseAND((1 << CHUNK_BITS) - 1)).alias("bits"))
    whole = bytearray(1 << (FILTER_BITS - 3))
    size = 1 << (CHUNK_BITS - 3)
    for row in chunks.collect():  # as many rows as the bitmap has chunks, at most
        whole[row["chunk"] * size:(row["chunk"] + 1) * size] = row["bits"]
    return bytes(whole)


def _text(parts: Column) -> Column:
    return F.array_join(parts, " ")


def phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
            most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they explain it best, and ``n`` all words
    of the language; ``score`` is ``1000 * a * n / (l * r)``, rounded down.
    """
    spark, staging = docs.sparkSession, Staging(docs.sparkSession)
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    every = staging.save(texts.mapInArrow(_count_words, "lang string, word string, n long")
                         .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    sizes = staging.save(every.groupBy("lang").agg(F.sum("n").alias("total")))
    vocabulary = staging.save(every.filter(F.col("n") >= min_count).mapInArrow(
        _with_ids, "lang string, word string, n long, id long"))
    filters = [spark.sparkContext.broadcast(_bitmap(vocabulary, 64))]
    for length in range(2, FILTERED_WORDS + 1):
        runs = texts.mapInArrow(_run_counter(list(filters), length), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
        filters.append(spark.sparkContext.broadcast(_bitmap(runs.filter(F.col("n") >= min_count), COUNTED_BITS)))

    edges = texts.mapInArrow(_edges(filters), "run binary").groupBy("run").agg(F.count("*").alias("n"))
    ends = F.sequence(F.lit(16), F.octet_length("run"), F.lit(8))
    flow = edges.select("n", F.explode(F.transform(ends, lambda end: F.substring("run", F.lit(1), end))).alias("run"))
    counted = staging.save(flow.groupBy("run").agg(F.sum("n").alias("a")).filter(F.col("a") >= min_count))

    code = F.unhex(F.lpad(F.hex("id"), 16, "0"))
    places = counted.select("run", "a", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("run"), F.lit(8)), lambda at: F.substring("run", at, F.lit(8)))).alias("at", "code"))
    parts = F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda part: part["word"])
    known = staging.save(places.join(vocabulary.select("lang", "word", code.alias("code")), "code")
                         .groupBy("lang", "run", "a").agg(parts.alias("words"))
                         .select("lang", "words", _text(F.col("words")).alias("phrase"), "a"))
    return _best(known, vocabulary, sizes, most)


def _best(known: DataFrame, vocabulary: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """The best of the ``known`` phrases (lang, words, phrase, a), those on a longer one's unary path left out."""
    size = F.size("words")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: _text(F.slice("words", start, length)))))
    inside = known.filter(size > 2).select("lang", F.explode(spans).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    compact = known.join(inside, ["lang", "phrase"], "left").filter("longer is null or longer < a")

    counts = known.select("lang", "phrase", "a").union(vocabulary.select("lang", "word", "n"))
    cuts = compact.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _text(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        _text(F.slice("words", F.col("k") + 1, size)).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "total")}
    scored = cuts.join(sizes, "lang").withColumns({f"wide_{c}": value for c, value in wide.items()}).withColumn(
        "score", F.expr("1000BD * (wide_a * wide_total) div (wide_l * wide_r)"))
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    for by in (["lang", part], ["lang"]):  # the best of each part first, so that no task ranks a whole language
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        ranked = ranked.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
