"""Language identification by unigram pieces, summed over every way to cut a word into them.

The pieces are those of a fixed public vocabulary.  Each language has a probability for every
piece, learned from labelled texts.  A word's probability in a language is the sum over all
segmentations of the product of their pieces, computed by the forward algorithm from left to
right.  A text's is the product over its words, so each distinct word is scored once per task
and counted as often as it occurs.

Words are runs of letters, in lower case.  Defined cases: a null text, or one without a letter,
is ``und`` with score 0; unlabelled rows teach nothing; a character outside the vocabulary counts
the same in every language; unspaced runs are scored in parts of ``PART_LETTERS`` letters; with
no labelled text at all, every text is ``und``; other columns pass through.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from .hashing import buffers, words
from .staging import Staging

MARK = "▁"
TEXTS_PER_LANGUAGE = 5000
SMOOTHING = 0.1
PART_LETTERS = 60
KNOWN_WORDS = 500_000
TEXTS_AT_ONCE = 1000
UNDETERMINED = "und"
# Added per character so that products over a part stay within a double's range; it is the same for all segmentations.
SCALE = 1000.0
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The words of each text with their counts: text number, word number, count; and each word's hash and bytes."""
    data, _ = buffers(texts)
    text, word, first, end = words(texts)
    ids, at, number = np.unique(word, return_index=True, return_inverse=True)
    pairs, counts = np.unique(text * max(len(ids), 1) + number, return_counts=True)
    return (np.stack((pairs // max(len(ids), 1), pairs % max(len(ids), 1), counts)), ids,
            [data[a:b].tobytes() for a, b in zip(first[at], end[at])])


def _parts(word: bytes) -> list[str]:
    """The letters of a word in lower case, with a marker before each run, in parts of limited length."""
    return [MARK + run[i:i + PART_LETTERS] for run in _LETTERS.findall(word.decode("utf-8", "replace").lower())
            for i in range(0, len(run), PART_LETTERS)]


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities by language; the last row is that of a character outside the vocabulary."""

    languages: tuple[str, ...]
    pieces: dict[str, int]
    probabilities: np.ndarray
    priors: np.ndarray

    def score(self, parts: list[str]) -> np.ndarray:
        """The logarithm of each part's probability in each language, up to a constant of its length."""
        scores = np.zeros((len(parts), len(self.languages)))
        longest = max(map(len, self.pieces), default=1)
        table = np.concatenate((self.probabilities, np.zeros((1, len(self.languages)))))
        outside, none = len(table) - 2, len(table) - 1
        lengths = np.array([len(p) for p in parts])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            own = [parts[i] for i in at]
            forward = np.zeros((length + 1, len(at), len(self.languages)))
            forward[0] = 1
            for end in range(1, length + 1):
                for start in range(max(0, end - longest), end):
                    found = np.array([self.pieces.get(p[start:end], none) for p in own])
                    if end - start == 1:
                        found[found == none] = outside
                    held = np.flatnonzero(found != none)
                    if len(held):
                        forward[end, held] += forward[start, held] * table[found[held]] * SCALE ** (end - start)
            scores[at] = np.log(forward[length])
        return scores


def train(docs: DataFrame, model_path: str, text: str = "text", lang: str = "lang",
          most_texts: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn piece probabilities from about ``most_texts`` texts of each language in ``lang``.

    The texts are chosen by a hash of their own.  One count per piece and language reaches the driver.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    sizes = Staging(docs.sparkSession).save(labelled.groupBy("lang").agg(F.count("*").alias("texts")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("language"), "text"), 11) / F.lit(float(1 << 53))
    sample = labelled.join(sizes, "lang").filter(draw * F.col("texts") < most_texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for whole in batches:
            for name in whole.column(0).unique().to_pylist():
                own = whole.filter(pa.compute.equal(whole.column(0), name)).column(1)
                (_, number, counts), _, found = _distinct_words(own)
                totals, pieces = np.bincount(number, counts, len(found)), Counter()
                for word, n in zip(found, totals):
                    for part in _parts(word):
                        for piece in processor.encode(part[1:], out_type=str):
                            pieces[piece] += int(n)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(pieces), pa.string()), pa.array(list(pieces), pa.string()),
                                                  pa.array(list(pieces.values()), pa.int64())], names=["lang", "piece", "n"])

    counts = sample.select("lang", "text").mapInArrow(count, "lang string, piece string, n long").groupBy(
        "lang", "piece").agg(F.sum("n").alias("n")).toArrow().to_pylist()
    texts = {r["lang"]: r["texts"] for r in sizes.collect()}
    languages = sorted({r["lang"] for r in counts})
    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())
             if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
    pieces = {p: i for i, p in enumerate(n for n in names if n == n.lower() and MARK not in n[1:])}
    table = np.full((len(pieces) + 1, len(languages)), SMOOTHING)
    column = {name: i for i, name in enumerate(languages)}
    for r in counts:
        if r["piece"] in pieces:
            table[pieces[r["piece"]], column[r["lang"]]] += r["n"]
    table /= table.sum(axis=0, keepdims=True) if languages else 1
    table[-1] = table[-1].min(initial=1)
    shares = np.array([texts[name] for name in languages], float)
    return LanguageModel(tuple(languages), pieces, table, np.log(shares / shares.sum()) if languages else shares)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", predicted: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """``docs`` with the most likely language of each text and its probability among the learned ones.

    Input columns named like the two new ones are replaced.
    """
    rest = [c for c in docs.columns if c not in (predicted, score)]
    at = rest.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[int, np.ndarray] = {}  # of each word met: its score in each language, and how many parts it has
        names = np.array([*model.languages, UNDETERMINED], object)
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                (row, number, counts), ids, found = _distinct_words(batch.column(at))
                ids = ids.tolist()
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = [i for i, word in enumerate(ids) if word not in known]
                parts = [_parts(found[i]) for i in new]
                scores = model.score([p for own in parts for p in own])
                stop = np.cumsum([len(own) for own in parts], dtype=int)
                for i, own, end in zip(new, parts, stop):
                    known[ids[i]] = np.append(scores[end - len(own):end].sum(axis=0), len(own))
                table = np.array([known[word] for word in ids]).reshape(len(ids), len(model.languages) + 1)
                totals = np.stack([np.bincount(row, table[number, k] * counts, batch.num_rows)
                                   for k in range(table.shape[1])], axis=1)
                certain, best = np.zeros(batch.num_rows), np.full(batch.num_rows, len(model.languages))
                if model.languages:
                    logs = totals[:, :-1] + model.priors
                    lettered = totals[:, -1] > 0
                    share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                    best, certain = np.where(lettered, logs.argmax(axis=1), best), np.where(lettered, share, 0.0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(certain)],
                                                 names=[*rest, predicted, score])

    kept = docs.select(*[f"`{c}`" for c in rest])
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(predicted, T.StringType()),
                                              T.StructField(score, T.DoubleType())]))
