"""Passages that repeat across documents, by content-defined chunking with a gear hash.

A gear hash rolls over a text's words; a word begins a new chunk where the hash of the
words before it is smaller than at the places around, which is so at every fifth word or
so and seldom much later.  A cut depends on a few words only, so an insertion changes the
chunks around it and no others, and equal passages fall into equal chunks wherever they
stand.  Texts are compared by a digest of each chunk together
with the next ones, ``MIN_WORDS`` words at least (case and punctuation do not count), so a
passage counts only where one other document holds it in one piece.  Digests are counted
before any join, so a passage held by a third of all documents costs one row for each place.

The document with the smallest key keeps a passage.  In the others it may be deleted, but
for ``CONTEXT_WORDS - 1`` words at either end, which stay so that every run of
``CONTEXT_WORDS`` words of the corpus still stands somewhere.

Defined cases: null and wordless texts hold nothing; whole copies are one passage;
repeats within one document alone do not count; repeated rows of one key count as one
document; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .hashing import buffers, mix, words
from .staging import Staging

MIN_WORDS = 20
CONTEXT_WORDS = 12
GEAR_WORDS = 4  # words that the hash depends on
AROUND = 2  # places on either side that a cut's hash is compared with
TEXTS_AT_ONCE = 500
_STEP = 0x9E3779B97F4A7C15


def chunk_starts(word: np.ndarray, base: np.ndarray, text_end: np.ndarray) -> np.ndarray:
    """The words that begin a chunk; ``base`` and ``text_end`` bound each word's text."""
    gear = np.zeros(len(word), np.uint64)  # of the words before: shifted left for each further word, plus the word's value
    for back in range(1, GEAR_WORDS + 1):
        gear[back:] += word[:-back] << np.uint64(64 // GEAR_WORDS * (back - 1))
    at = np.arange(len(word))
    lowest = (at - base >= GEAR_WORDS + AROUND) & (at + AROUND <= text_end)
    for k in range(1, AROUND + 1):
        lowest[k:] &= gear[k:] < gear[:-k]
        lowest[:-k] &= gear[:-k] <= gear[k:]
    return np.flatnonzero(lowest | (at == base))


def passages(column: pa.Array, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """Each chunk together with the next ones, up to ``min_words`` words or more.

    Returns: text number, digest, first word, first word of the next chunk, end word; first and end character; and the
    first and end character of what may be deleted.
    """
    data, offsets = buffers(column)
    text, word, first, end = words(column)
    if not len(word):
        return (text, word, *[np.zeros(0, np.int64)] * 7)
    opens = np.concatenate(([True], text[1:] != text[:-1]))
    begins = np.flatnonzero(opens)
    base, text_end = begins[np.cumsum(opens) - 1], np.append(begins[1:], len(word))[np.cumsum(opens) - 1]
    cut = chunk_starts(word, base, text_end)
    stop = np.append(cut[1:], len(word))
    base, text_end = base[cut], text_end[cut]
    # A run of CONTEXT_WORDS words that begins in a chunk lies within the chunk's passage.
    wanted = np.maximum(cut + min_words, stop + CONTEXT_WORDS - 1)
    last = np.minimum(stop[np.minimum(np.searchsorted(stop, wanted), len(stop) - 1)], text_end)
    kept = last - cut >= min_words
    cut, stop, last, base, text_end = cut[kept], stop[kept], last[kept], base[kept], text_end[kept]

    powers, inverse = np.full(len(word), _STEP, np.uint64), np.full(len(word), pow(_STEP, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word * np.multiply.accumulate(powers))))
    digest = mix((sums[last] - sums[cut]) * np.multiply.accumulate(inverse)[cut] + (last - cut).astype(np.uint64))
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    begin = characters[offsets[text[cut]]]
    inner = np.where(cut == base, cut, cut + CONTEXT_WORDS - 1)
    inner_last = np.where(last == text_end, last, last - CONTEXT_WORDS + 1)
    return (text[cut], digest, cut - base, stop - base, last - base,
            *[characters[place] - begin for place in (first[cut], end[last - 1], first[inner], end[inner_last - 1])])


PLACE = ["word", "next_word", "end_word", "start", "stop", "inner_start", "inner_stop"]


def _finder(min_words: int, with_places: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                text, digest, *places = passages(batch.column(1), min_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), pa.array(digest.view(np.int64)),
                     *[pa.array(p.astype(np.int32)) for p in places] * with_places],
                    names=["id", "digest", *PLACE * with_places])

    return run


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Each place of a passage that another document holds too.

    Columns: ``key, start, end`` (characters from 0, end excluded), ``n_words``,
    ``first_<key>`` (the smallest key that holds a part of it) and ``kept``.  Where ``kept``
    is false, the place may be deleted: ``start`` and ``end`` then leave out the context words, which ``n_words`` counts.
    """
    if min_words < CONTEXT_WORDS:
        raise ValueError(f"a passage has at least {CONTEXT_WORDS} words")
    staging = Staging(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).filter("id is not null and text is not null")
    kind = texts.schema["id"].dataType.simpleString()
    repeated = staging.save(
        texts.mapInArrow(_finder(min_words, False), f"id {kind}, digest long")
        .groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first != last").drop("last"))
    places = texts.mapInArrow(_finder(min_words, True), f"id {kind}, digest long, {', '.join(f'{c} int' for c in PLACE)}")
    shared = places.join(repeated, "digest").select("id", "first", (F.col("first") < F.col("id")).alias("copied"), *PLACE)
    in_order = Window.partitionBy("id").orderBy("word", "end_word", "start")
    again = F.coalesce(F.lag("word").over(in_order) == F.col("word"), F.lit(False))  # of a repeated row
    goes_on = (F.lag("next_word").over(in_order) == F.col("word")) & (F.lag("copied").over(in_order) == F.col("copied"))
    runs = shared.withColumn("again", again).withColumn("opens", (~(F.coalesce(goes_on, F.lit(False)) | again)).cast("int")).withColumn(
        "run", F.sum("opens").over(in_order)).filter(~F.col("again"))
    found = runs.groupBy("id", "run", "copied").agg(
        F.min("first").alias("first"), F.min("word").alias("word"), F.max("end_word").alias("end_word"),
        F.min("start").alias("start"), F.max("stop").alias("stop"),
        F.min("inner_start").alias("inner_start"), F.max("inner_stop").alias("inner_stop"))
    # What hangs over a copy's edge by a few words is no passage of its own.
    around = Window.partitionBy("id").orderBy("word", "run")
    earlier = F.max(F.when(F.col("copied"), F.col("end_word"))).over(around.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("copied"), F.col("word"))).over(around.rowsBetween(1, Window.unboundedFollowing))
    own = F.least("end_word", later) - F.greatest("word", earlier)  # these two ignore nulls
    found = found.withColumn("own", own).filter((F.col("own") >= min_words) | F.col("copied"))
    # Too short to leave anything between its context words: it stays.
    goes = F.col("copied") & (F.col("inner_start") < F.col("inner_stop"))
    ranges = found.select(
        "id", "first", "word", "end_word", (~goes).alias("kept"), F.when(goes, F.col("inner_start")).otherwise(F.col("start")).alias("start"),
        F.when(goes, F.col("inner_stop")).otherwise(F.col("stop")).alias("end"))
    # Places of one kind that overlap are one.
    by_start = Window.partitionBy("id", "kept").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    places = ranges.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(by_start))
    return places.groupBy("id", "kept", "place").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("end_word") - F.min("word")).cast("long").alias("n_words"),
        F.min("first").alias("first")).select(
        F.col("id").alias(key), "start", "end", "n_words", F.col("first").alias(f"first_{key}"), "kept")
