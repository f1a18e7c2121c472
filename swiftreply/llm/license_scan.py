"""License scans: an exact set-similarity join of text blocks with license templates.

A block matches a template when it holds at least ``MIN_CONTAINMENT`` of the template's
distinct words.  A block is any run of words ``LENGTH_FACTOR`` times as long as the
template, so line breaks do not matter and scattered words do not count.

Texts are first cut into overlapping parts that hold every block whole.  The join orders
words by how many texts of the corpus hold them, rarest first.  A part with a matching block
must hold one of the first words of the template's order (prefix filter), must hold enough
template words at all (length filter), and enough of them from the first shared word on
(positional filter).  In what passes, the blocks are counted exactly, so no match is lost
and none is invented.

Templates are a parameter of fixed size, so their index is broadcast; texts without
a prefix word are never cut into parts.  Defined cases: null is the empty text and
matches nothing; words are lower-cased A-Z; rows that are equal in key and text have the
same labels; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .line_cleaning import bind

MIN_CONTAINMENT = 0.9
LENGTH_FACTOR = 1.5
LETTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
WORD = f"[{LETTERS}]+"

# Standard notices by label.
TEMPLATES = {
    "apache": ("licensed under the apache license version 2.0",),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
    "cc-by": ("licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license"),
    "cc-by-nc": ("licensed under cc by nc 4.0",),
    "cc-by-sa": ("licensed under cc by sa 4.0",),
    "gpl": ("licensed under the gnu general public license",
            "redistribute it and/or modify it under the terms of the gnu general public license"),
    "mit": ("released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "mpl": ("subject to the terms of the mozilla public license",),
    "reserved": ("all rights reserved",),
}
# Phrases that count wherever their words stand next to each other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _phrase_pattern(phrase: str) -> str:
    return f"[^{LETTERS}]+".join(phrase.split())


ANY_PHRASE = f"(?<![{LETTERS}])(?i:{'|'.join(map(_phrase_pattern, PHRASES))})(?![{LETTERS}])"


def _words(text: Column) -> Column:
    return F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), f"[^{LETTERS}]+")


def _string_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def block_words(notice: str) -> int:
    """How many words a block has that may match the template ``notice``."""
    return math.ceil(LENGTH_FACTOR * len(_notice_words(notice)))


def _notice_words(notice: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in notice.lower()).split()


def word_order(docs: DataFrame, words: Sequence[str], text: str = "text") -> list[str]:
    """``words`` by the number of texts that hold them, rarest first; one count per word reaches the driver."""
    held = docs.select(F.explode(F.array_intersect(_words(F.col(text)), _string_array(words))).alias("word"))
    counts = {r["word"]: r["texts"] for r in held.groupBy("word").agg(F.count("*").alias("texts")).collect()}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def match_templates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    templates: Mapping[str, Sequence[str]] = TEMPLATES,
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Each (text, template label) with a block over the threshold: ``key, label, containment`` (the best block's)."""
    notices = [(label, sorted(set(_notice_words(notice))), block_words(notice))
               for label, notices in templates.items() for notice in notices]
    order = {w: i for i, w in enumerate(word_order(docs, sorted({w for _, ws, _ in notices for w in ws}), text))}
    entries: list[tuple] = []
    for label, words, reach in notices:
        ordered = sorted(words, key=order.get)
        need = math.ceil(min_containment * len(ordered) - 1e-9)
        for place, word in enumerate(ordered[: len(ordered) - need + 1]):
            entries.append((order[word], place, need, label, ordered, reach))
    index = docs.sparkSession.createDataFrame(
        entries, "rank int, place int, need int, label string, template array<string>, reach int")

    vocabulary = _string_array(sorted(order, key=order.get))
    first = sorted({e[0] for e in entries})
    first_words = "|".join(w for w in order if order[w] in first)
    hopeful = docs.filter(F.col(text).rlike(f"(?<![{LETTERS}])(?i:{first_words})(?![{LETTERS}])"))
    longest = max(reach for _, _, reach in notices)
    texts = hopeful.select(F.col(key).alias("key"), F.array_remove(_words(F.col(text)), "").alias("words"))
    parts = texts.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(longest)),
        lambda start: F.slice("words", start, 2 * longest))).alias("part"))
    held = parts.select("key", "part", F.sort_array(F.transform(
        F.array_intersect("part", vocabulary), lambda w: F.array_position(vocabulary, w).cast("int") - 1)).alias("held"))
    begins = F.filter(F.transform("held", lambda rank, at: F.struct(rank.alias("rank"), at.alias("at"))),
                      lambda entry: entry["rank"].isin(first))
    shared = held.select("key", "part", F.size("held").alias("size"), F.explode(begins).alias("entry")).select(
        "key", "part", "size", "entry.rank", "entry.at")
    whole = F.size("template")
    candidates = shared.join(F.broadcast(index), "rank").filter(
        (F.col("size") >= F.col("need")) & (F.least(F.col("size") - F.col("at"), whole - F.col("place")) >= F.col("need")))
    found = candidates.select("key", "label", "need", whole.alias("whole"), _most_in_a_block().alias("overlap"))
    return (found.filter("overlap >= need").groupBy(F.col("key").alias(key), "label")
            .agg(F.max(F.col("overlap") / F.col("whole")).alias("containment")))


def _most_in_a_block() -> Column:
    """The most distinct words of ``template`` in any ``reach`` neighbouring words of ``part``."""
    marked = F.transform("part", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    places = F.filter(marked, lambda place: F.array_contains(F.col("template"), place["word"]))

    def block(all_places: Column, begin: Column) -> Column:
        inside = F.filter(all_places, lambda p: (p["at"] >= begin["at"]) & (p["at"] < begin["at"] + F.col("reach")))
        return F.size(F.array_distinct(F.transform(inside, lambda p: p["word"])))

    return bind(places, lambda found: F.array_max(F.transform(found, lambda begin: block(found, begin))))


def phrase_places(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key, n_words, n_base, first_word, last_word, base_labels`` of the fixed phrases, by word position."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = body.rlike(ANY_PHRASE)
    pieces = docs.select(
        F.col(key), F.regexp_count(body, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(found, F.split(body, ANY_PHRASE)).alias("gaps"),
        F.when(found, F.regexp_extract_all(body, F.lit(ANY_PHRASE), F.lit(0))).alias("places"),
    )

    def count(column: Column) -> Column:
        return F.regexp_count(column, F.lit(WORD)).cast("long")

    labels = F.array_compact(F.array(*[
        F.when(F.array_join("places", " | ").rlike(f"(?i:{_phrase_pattern(phrase)})"), F.lit(label))
        for phrase, label in sorted(PHRASES.items(), key=lambda x: x[1])]))
    return pieces.select(
        key, "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        count(F.element_at("gaps", 1)).alias("first_word"),
        (F.col("n_words") - count(F.element_at("gaps", -1)) - count(F.element_at("places", -1))).alias("last_word"),
        F.when(F.col("places").isNull(), F.array().cast("array<string>")).otherwise(labels).alias("base_labels"),
    )


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the phrases' places, all labels and the best containment (1 for a fixed phrase alone)."""
    rows = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("digest")).alias("row"), F.col(text).alias("text"))
    matches = match_templates(rows, "row", "text").groupBy(F.col("row").alias("matched")).agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    joined = phrase_places(rows, "row", "text").join(matches, F.col("row") == F.col("matched"), "left")
    found = F.coalesce("found", F.array().cast("array<string>"))
    return joined.select(
        F.col("row.key").alias(key), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("base_labels", found)), ",").alias("labels"),
        F.coalesce("containment", F.when(F.col("n_base") > 0, 1.0).otherwise(0.0)).alias("score"),
    )
