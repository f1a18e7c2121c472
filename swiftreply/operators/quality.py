"""Data-quality reports: the rows that silently change or drop out of the ranking.

Each report is one aggregation or join keyed by an id, so it runs as a
shuffle of ids and small fingerprints rather than of whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_ms, is_valid_date, strict_long
from ..schemas import ANSWER, QUESTION
from .response import SECOND, MIN_DELAY_SECONDS, accepted_pairs, kept_pairs

KEY_SLOTS = 1 << 22


def bad_dates(posts: DataFrame) -> DataFrame:
    """Posts whose creation date is NULL or not readable: ``id, posttypeid, creationdate`` verbatim."""
    return posts.where(~is_valid_date("creationdate")).select("id", "posttypeid", "creationdate")


def row_fingerprint(df: DataFrame, exclude=()) -> F.Column:
    """A 128-bit fingerprint of a whole row in which two NULLs are equal.

    Spark's hash functions skip NULL inputs, so ``(NULL, 'x')`` and
    ``('x', NULL)`` would hash alike; a NULL-position mask is hashed along with
    the values.  Two independent 64-bit hashes make an accidental collision
    between distinct rows of one id practically impossible (about 2^-128).
    """
    cols = [F.col(c) for c in df.columns if c not in exclude]
    mask = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return F.struct(
        F.xxhash64(mask, *cols).alias("h1"),
        F.xxhash64(F.lit("second-seed"), mask, *cols).alias("h2"),
    )


def duplicate_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Ids held by two or more rows: ``<key>, row_count, variants``.

    ``variants`` is the number of distinct rows among them, comparing every
    column with two NULLs equal (1 means exact copies only).  Only the id and a
    row fingerprint are shuffled, never the rows themselves.
    """
    fp = df.select(F.col(key), row_fingerprint(df).alias("_fp"))
    per_variant = fp.groupBy(key, "_fp").agg(F.count("*").alias("_n"))
    return (
        per_variant.groupBy(key)
        .agg(F.sum("_n").alias("row_count"), F.count("*").alias("variants"))
        .where(F.col("row_count") >= 2)
    )


def dangling_accepted(posts: DataFrame) -> DataFrame:
    """Questions whose accepted answer id matches no answer row.

    Output: ``question_id, acceptedanswerid, reason`` with reason ``missing``
    when no post has that id and ``not_answer`` when posts with it exist but none
    is an answer.  Repeated question rows repeat.
    """
    q = posts.where((F.col("posttypeid") == QUESTION) & F.col("acceptedanswerid").isNotNull()).select(
        F.col("id").alias("question_id"), "acceptedanswerid"
    )
    targets = posts.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max((F.col("posttypeid") == ANSWER).cast("int")).alias("_answer")
    )
    # Accepted ids are reduced to one row each before they meet the posts; only the unmatched ones come back.
    accepted = q.select(F.col("acceptedanswerid").alias("_accepted")).distinct()
    unmatched = accepted.join(targets, F.col("_accepted") == F.col("id"), "left").where(
        F.col("_answer").isNull() | (F.col("_answer") != 1)
    ).select("_accepted", F.when(F.col("id").isNull(), F.lit("missing")).otherwise(F.lit("not_answer")).alias("reason"))
    return q.join(unmatched, F.col("acceptedanswerid") == F.col("_accepted")).select(
        "question_id", "acceptedanswerid", "reason"
    )


def accepted_twice(posts: DataFrame) -> DataFrame:
    """Answers accepted by two or more distinct questions: ``answer_id, questions``.

    Questions are counted per answer id first, map-side too, so an id accepted by
    very many questions is one row when it meets the answers.
    """
    accepting = posts.where(
        (F.col("posttypeid") == QUESTION) & F.col("acceptedanswerid").isNotNull() & F.col("id").isNotNull()
    ).select(F.col("acceptedanswerid").alias("answer_id"), F.col("id").alias("question_id"))
    answer_ids = posts.where(F.col("posttypeid") == ANSWER).select(F.col("id").alias("answer_id"))
    counted = accepting.distinct().groupBy("answer_id").agg(F.count("*").alias("questions"))
    return counted.where(F.col("questions") >= 2).join(answer_ids, "answer_id", "left_semi")


def negative_delays(posts: DataFrame) -> DataFrame:
    """Pairs whose answer is stamped before its question, at millisecond precision.

    Output: ``question_id, answer_id, owneruserid, delay_ms`` (negative).
    """
    pairs = accepted_pairs(posts)
    return pairs.where(F.col("a_ms") < F.col("q_ms")).select(
        "question_id", "answer_id", "owneruserid", (F.col("a_ms") - F.col("q_ms")).alias("delay_ms")
    )


def unknown_owners(
    posts: DataFrame, users: DataFrame, precision: str = SECOND, min_delay_seconds: int = MIN_DELAY_SECONDS
) -> DataFrame:
    """Owners with kept pairs but no users row: ``owneruserid, pairs``."""
    counts = kept_pairs(posts, precision, min_delay_seconds).groupBy("owneruserid").agg(
        F.count("*").alias("pairs")
    )
    ids = users.select(F.col("id").alias("owneruserid"))
    return counts.join(ids, "owneruserid", "left_anti")


def post_type_counts(posts: DataFrame, post_types: DataFrame) -> DataFrame:
    """Rows per post type value (NULL is one value), named from the fixed type lookup.

    The lookup has one row per type code and never grows, so it is broadcast.
    """
    counts = posts.groupBy("posttypeid").agg(F.count("*").alias("rows"))
    names = F.broadcast(post_types.select(F.col("id").alias("_tid"), "name"))
    joined = counts.join(names, counts["posttypeid"] == names["_tid"], "left")
    return joined.select("posttypeid", "name", "rows")


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Rejected dump lines per dump and reason: ``source, reason, lines``."""
    return rejected.groupBy("source", "reason").agg(F.count("*").alias("lines"))


def dump_duplicate_ids(parsed: DataFrame) -> DataFrame:
    """Ids on two or more accepted row lines of the same dump: ``source, id, lines``."""
    ok = parsed.where(F.col("reason").isNull()).select(
        "source", strict_long(F.col("attrs")["Id"]).alias("id")
    )
    return ok.groupBy("source", "id").agg(F.count("*").alias("lines")).where(F.col("lines") >= 2)


def latest_rows(rows: DataFrame, changed: str, key: str = "id") -> DataFrame:
    """One whole row per ``key``: the one with the latest date text in ``changed``.

    Unreadable and null dates count as oldest.  Ties go to the row that is larger in the
    first column that differs, null being smallest, so the input's order does not matter.
    Rows are compared before the shuffle too, so a key with very many copies sends one row per task.
    """
    whole = F.struct(epoch_ms(changed).alias("_changed"), *[F.col(f"`{c}`") for c in rows.columns])
    kept = rows.groupBy(F.col(key).alias("_key")).agg(F.max(whole).alias("_row"))
    return kept.select(*[F.col("_row")[c].alias(c) for c in rows.columns])


def _slot(key: str) -> Column:
    """One of ``KEY_SLOTS`` numbers for each key."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_SLOTS)).cast("int")


def latest_values(rows: DataFrame, changed: str, columns: Sequence[str], key: str = "id") -> DataFrame:
    """``key`` and ``columns`` of the rows that :func:`latest_rows` keeps, null keys left out.

    Only keys that several rows share need whole rows to decide between, so only those are
    shuffled; all other rows stay where they are read.  Which rows may be among them is told
    by a number that each key hashes to, so what every task has to know stays small.
    """
    keyed = rows.where(F.col(key).isNotNull())
    several = keyed.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows")).where("_rows > 1")
    slots = F.broadcast(several.select(_slot("_key").alias("_slot")).distinct())
    at_slot = _slot(key) == F.col("_slot")
    single = keyed.join(slots, at_slot, "left_anti")
    decided = latest_rows(keyed.join(slots, at_slot, "left_semi"), changed, key)
    return single.select(key, *columns).union(decided.select(key, *columns))
