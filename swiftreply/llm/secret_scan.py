"""Secret scans: known credential shapes, and character Markov models for random-looking strings.

Three fixed patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings.  Further strings are judged by two first-order Markov models
over characters, one of random strings and one of ordinary identifiers: a string is
reported as ``random`` when its mean log-likelihood ratio per step passes a threshold.
The models are trained from labelled samples by counting character pairs.

Scanning is column expressions over one row: no shuffle, whole texts.  Defined cases:
null is the empty text and has no spans; spans of equal texts are equal; positions
count code points from 0, ends excluded; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .line_cleaning import bind

# Kind, pattern, group that holds the secret, and its least length.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 12

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
MIN_RATIO = 1.0
BLOCK = 128  # spans handled at once
SPAN = "array<struct<start:int,kind:int,stop:int>>"


@dataclass(frozen=True)
class MarkovModel:
    """Log-likelihood ratio (random over ordinary) of each pair of characters, row by row over the alphabet."""

    ratios: tuple[float, ...]

    def score(self, string: Column) -> Column:
        """Mean log-likelihood ratio per step; characters outside the alphabet share one class."""
        width = len(ALPHABET) + 1
        table = F.array(*[F.lit(x) for x in self.ratios])
        codes = F.transform(F.split(string, ""), lambda ch: F.instr(F.lit(ALPHABET), ch))

        def total(of: Column) -> Column:
            steps = F.transform(of, lambda code, i: F.get(table, F.get(of, i - 1) * width + code))
            return F.aggregate(steps, F.lit(0.0), lambda sum_, x: sum_ + F.coalesce(x, F.lit(0.0)))

        return bind(codes, total) / F.greatest(F.length(string) - 1, F.lit(1))


def train(samples: DataFrame) -> MarkovModel:
    """Fit both models on rows ``(string, is_random)`` by counting character pairs, one added to each count.

    Only the counts reach the driver: at most two per pair of alphabet characters.
    """
    width = len(ALPHABET) + 1
    codes = F.transform(F.split("string", ""), lambda ch: F.instr(F.lit(ALPHABET), ch))
    pairs = samples.filter(F.length("string") > 1).select("is_random", codes.alias("codes")).select(
        "is_random", F.explode(F.transform(F.slice("codes", 2, F.size("codes") - 1),
                                           lambda code, i: F.get("codes", i) * width + code)).alias("pair"))
    counts = {(bool(r["is_random"]), r["pair"]): r["n"]
              for r in pairs.groupBy("is_random", "pair").agg(F.count("*").alias("n")).collect()}
    ratios = []
    for first in range(width):
        totals = {label: sum(counts.get((label, first * width + x), 0) + 1 for x in range(width))
                  for label in (True, False)}
        for second in range(width):
            share = {label: (counts.get((label, first * width + second), 0) + 1) / totals[label]
                     for label in (True, False)}
            ratios.append(math.log(share[True] / share[False]))
    return MarkovModel(tuple(ratios))


def corpus_samples(docs: DataFrame, most_texts: int = 2000, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Labelled samples from about ``most_texts`` texts, chosen by a hash of their key.

    Ordinary: the texts' words of eight letters or more.  Random: the values of their
    access keys and hexadecimal strings, and for each text a digest in base 64.
    """
    share = most_texts / max(docs.count(), 1)
    chosen = F.pmod(F.xxhash64(F.lit("samples"), F.col(key)), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)
    texts = docs.filter(chosen).select(F.coalesce(F.col(text), F.lit("")).alias("body"))
    ordinary = F.transform(F.regexp_extract_all("body", F.lit("(?<![A-Za-z0-9])[A-Za-z]{8,}(?![A-Za-z0-9])"), F.lit(0)),
                           lambda s: F.struct(s.alias("string"), F.lit(False).alias("is_random")))
    found = F.concat(F.regexp_extract_all("body", F.lit(ACCESS_KEY), F.lit(0)),
                     F.regexp_extract_all("body", F.lit(HEXADECIMAL), F.lit(0)),
                     F.array(F.base64(F.unhex(F.sha2("body", 256)))))
    random = F.transform(found, lambda s: F.struct(s.alias("string"), F.lit(True).alias("is_random")))
    return texts.select(F.explode(F.concat(ordinary, random)).alias("sample")).select("sample.*")


def _later(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _before(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, all earlier ones merged (0 for the first), in blocks so that long arrays take linear time."""
    def scan(of: Column) -> Column:
        start = F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(of, start, lambda state, x: F.struct(
            merge(state["now"], x).alias("now"), F.concat(state["seen"], F.array(state["now"])).alias("seen")),
            lambda state: state["seen"])

    def total(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), merge)

    def joined(blocks: Column) -> Column:
        return F.flatten(F.zip_with(blocks, scan(F.transform(blocks, total)), lambda block, earlier: F.transform(
            scan(block), lambda x: merge(earlier, x))))

    return bind(values, lambda of: bind(_blocks(of), joined))


def _blocks(values: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK)),
                       lambda start: F.slice(values, start, BLOCK))


def _located(text: Column, pattern: str, kind: str, wanted=None) -> Column:
    """Spans of the pattern's matches: the pieces between them give their places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def spans(found: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern), 1, F.size(found)), found, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("own")))
        starts = _before(F.transform(lengths, lambda x: x["gap"] + x["own"]), lambda a, b: a + b)
        located = F.zip_with(starts, lengths, lambda at, x: F.struct(
            (at + x["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (at + x["gap"] + x["own"]).alias("stop")))
        return located if wanted is None else F.transform(F.filter(
            F.arrays_zip(located.alias("span"), F.transform(found, wanted).alias("wanted")), lambda x: x["wanted"]), lambda x: x["span"])

    return F.when(text.rlike(pattern), bind(matches, spans)).otherwise(F.array().cast(SPAN)).cast(SPAN)


def known_secrets(text: Column) -> Column:
    """Spans of the three fixed patterns, by start and then kind."""
    def long_enough(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGNED, 2)) >= MIN_ASSIGNED

    return F.sort_array(F.concat(_located(text, ASSIGNED, "assign", long_enough),
                                 _located(text, ACCESS_KEY, "access"), _located(text, HEXADECIMAL, "hex")))


def random_strings(text: Column, model: MarkovModel, min_ratio: float = MIN_RATIO) -> Column:
    """Spans of strings with a letter that the models find random."""
    def wanted(match: Column) -> Column:
        return match.rlike("[A-Za-z]") & (model.score(match) >= min_ratio)

    return _located(text, STRING, "random", wanted)


def scan(docs: DataFrame, model: MarkovModel, text: str = "text") -> DataFrame:
    """Every row with the struct ``secrets``: the spans ``known`` and ``all``; an input column of that name is replaced.

    A random string that overlaps a known secret is not reported again.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "secrets"]
    found = docs.select(*rest, F.struct(known_secrets(body).alias("known"),
                                        random_strings(body, model).alias("more")).alias("secrets"))
    s = F.col("secrets")
    return found.select(*rest, F.struct(s["known"].alias("known"), F.when(F.size(s["more"]) == 0, s["known"]).otherwise(
        _apart(F.sort_array(F.concat(s["known"], s["more"])))).alias("all")).alias("secrets"))


def _apart(spans: Column) -> Column:
    """Sorted ``spans`` without the random strings that overlap a known secret.

    Random strings lie apart from each other, so one overlaps a known secret if an earlier one ends after its start, or
    if the next span begins before its end.
    """
    random = KINDS.index("random")

    def filtered(ordered: Column) -> Column:
        ends = _before(F.transform(ordered, lambda x: F.when(x["kind"] == random, 0).otherwise(x["stop"])), _later)
        seen = F.transform(F.arrays_zip(ordered.alias("span"), ends.alias("before")), lambda x, i: F.struct(
            x["span"].alias("span"), x["before"].alias("before"), F.get(ordered, i + 1)["start"].alias("after")))
        alone = F.filter(seen, lambda x: (x["span"]["kind"] != random) | (
            (x["before"] <= x["span"]["start"]) & F.coalesce(x["after"] >= x["span"]["stop"], F.lit(True))))
        return F.transform(alone, lambda x: x["span"])

    return bind(spans, filtered)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["stop"])), ",")


def _marked(body: Column, spans: Column, mark: str) -> Column:
    """``body`` with ``mark`` in place of each span; spans that overlap share one mark."""
    def pieces(ordered: Column) -> Column:
        before = _before(F.transform(ordered, lambda x: x["stop"]), _later)
        gaps = F.zip_with(before, ordered, lambda at, x: F.struct(at.alias("start"), x["start"].alias("stop")))
        return F.filter(gaps, lambda gap: gap["stop"] >= gap["start"])

    def of_block(gaps: Column) -> Column:
        # Characters are counted from the start of a text, so each block of gaps is cut out once and then divided.
        first = gaps[0]["start"]
        region = F.substring(body, first + 1, F.element_at(gaps, -1)["stop"] - first)
        return bind(region, lambda part: F.array_join(F.transform(gaps, lambda gap: F.concat(
            F.substring(part, gap["start"] - first + 1, gap["stop"] - gap["start"]), F.lit(mark))), ""))

    end = F.array_max(F.transform(spans, lambda x: x["stop"]))
    marked = bind(pieces(spans), lambda gaps: F.array_join(F.transform(_blocks(gaps), of_block), ""))
    return F.concat(marked, F.substring(body, end + 1, F.length(body)))


def redact(docs: DataFrame, model: MarkovModel, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; same columns, ``n_chars`` brought up to date."""
    found = scan(docs, model, text)
    spans, body = F.col("secrets")["all"], F.col(f"`{text}`")
    clean = F.when(F.size(spans) > 0, _marked(body, spans, mark)).otherwise(body)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("secrets", text)]
    redacted = found.select(*rest, clean.alias(text))
    new = {"n_chars": F.length(f"`{text}`").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return redacted.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns if c != "secrets"])
