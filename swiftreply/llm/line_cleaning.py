"""Line-first cleaning: rules judge single lines, failing lines go, and a text that loses too much goes too.

A line fails as *navigation* when separators part its words into menu entries, as
*punctuation* when symbols or repeated exclamation marks stand at a good share of
its words, and as *boilerplate* when phrases of page furniture make up a good share
of its words, so a paragraph that mentions one stays.  Before that, whole-text rules reject texts that are very short or mostly repeat themselves.

Everything is a column expression over one row: no shuffle, and each text is read
once.  Defined cases: null is the empty text; texts under ``MIN_WORDS`` words are
rejected; blank lines neither fail nor count; equal texts get equal verdicts; no
other column is read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
MAX_LOST_SHARE = 0.5

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MENU_SEPARATORS = r"[|»›•]"
LOUD = r"[!?]{2,}"
# Phrases of page furniture, in lower case.
BOILERPLATE = ("all cookies", "cookie policy", "enable javascript", "privacy policy", "terms of use",
               "our newsletter", "skip to content", "back to top")
# A text of MIN_WORDS in one line may mention any one phrase.
PHRASE_SHARE = 0.2
MIN_MARKS = 3
MARKS_PER_WORD = 0.25
ANY_MARK = r"[#*$%&|<>»›•!?]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def text_words(text: Column) -> Column:
    """The words of a text: maximal runs without ASCII white space."""
    return F.filter(F.split(text, f"{SPACE}+"), lambda word: word != "")


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _has_boilerplate(text: Column) -> Column:
    return bind(F.lower(text), lambda low: reduce(or_, [F.contains(low, F.lit(phrase)) for phrase in BOILERPLATE]))


def _boilerplate_words(text: Column) -> Column:
    """How many of the text's words belong to phrases of page furniture."""
    def held(low: Column, phrase: str) -> Column:
        gone = F.length(low) - F.length(F.replace(low, F.lit(phrase), F.lit("")))
        return gone / len(phrase) * len(phrase.split())

    return bind(F.lower(text), lambda low: reduce(add, [held(low, phrase) for phrase in BOILERPLATE]))


def line_fails(line: Column) -> Column:
    """Whether a line breaks the navigation, punctuation or boilerplate rule."""
    def dense(marks: str) -> Column:
        found = F.regexp_count(line, F.lit(marks))
        return (found >= MIN_MARKS) & (found >= MARKS_PER_WORD * _word_count(line))

    furniture = _has_boilerplate(line) & (_boilerplate_words(line) >= PHRASE_SHARE * _word_count(line))
    return (line.rlike(ANY_MARK) & (dense(MENU_SEPARATORS) | dense(SYMBOLS) | dense(LOUD))) | furniture


def kept_text(text: Column) -> Column:
    """The text without its failing lines; unchanged where no line can fail."""
    lines = F.filter(F.split(text, "\n"), lambda line: ~line_fails(line))
    return F.when(text.rlike(ANY_MARK) | _has_boilerplate(text), F.array_join(lines, "\n")).otherwise(text)


def _window_hashes(words: Column) -> Column:
    """One hash per window of eight word hashes, by joining pairs, then fours, then eights."""
    def joined(parts: Column, step: int) -> Column:
        return F.transform(parts, lambda part, i: F.xxhash64(part, F.get(parts, i + step)))

    twos = bind(words, lambda parts: joined(parts, 1))
    fours = bind(twos, lambda parts: joined(parts, 2))
    eights = bind(fours, lambda parts: joined(parts, 4))
    return F.slice(eights, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))


def _repeated_window_words(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs at least twice; ``windows`` holds one hash per start."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(ordered: Column) -> Column:
        def repeated(entry: Column, at: Column) -> Column:
            before = F.get(ordered, at - 1)["h"]
            after = F.get(ordered, at + 1)["h"]
            return F.coalesce(before == entry["h"], F.lit(False)) | F.coalesce(after == entry["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, repeated), lambda entry: entry["i"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda start, i: F.least(F.coalesce(F.get(at, i + 1) - start, F.lit(WINDOW_WORDS)),
                                                         F.lit(WINDOW_WORDS)))
        return F.aggregate(reach, F.lit(0), lambda total, words: total + words)

    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, F.lit(0)).otherwise(bind(bind(by_hash, starts), covered))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with the struct ``cleaning``: the counts, both verdicts and the text without failing lines.

    An input column of the name ``cleaning`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "cleaning"]
    words = docs.select(*rest, F.struct(
        body.alias("text"),
        F.transform(text_words(body), lambda word: F.xxhash64(word)).alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    ).alias("cleaning"))
    c = F.col("cleaning")
    n_words = F.size(c["words"])
    counted = words.select(*rest, F.struct(
        c["text"].alias("text"),
        n_words.cast("long").alias("n_words"),
        F.length(F.regexp_replace(c["text"], f"{SPACE}+", "")).cast("long").alias("word_chars"),
        F.regexp_count(c["text"], F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(c["lines"]) - F.size(F.array_distinct(c["lines"]))).cast("long").alias("n_dup_lines"),
        _window_hashes(c["words"]).alias("windows"),
        kept_text(c["text"]).alias("clean_text"),
    ).alias("cleaning"))
    repeats = counted.select(*rest, c.withField("n_repeat_words", _repeated_window_words(c["windows"]).cast("long"))
                             .dropFields("windows").alias("cleaning"))
    failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
    left = F.length(F.regexp_replace(c["clean_text"], f"{SPACE}+", ""))
    lost = c["word_chars"] - F.when(c["clean_text"] == c["text"], c["word_chars"]).otherwise(left)
    return repeats.select(*rest, c.withField("base_failed", failed)
                          .withField("kept", ~failed & (lost <= MAX_LOST_SHARE * c["word_chars"]))
                          .dropFields("text").alias("cleaning"))


def clean(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines; same columns, ``n_chars`` brought up to date."""
    c = F.col("cleaning")
    passed = measure(docs, text).filter(c["kept"])
    new = {text: c["clean_text"]}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(c["clean_text"]).cast(docs.schema["n_chars"].dataType)
    return passed.select(*[new[name].alias(name) if name in new else F.col(f"`{name}`") for name in docs.columns
                           if name != "cleaning"])
