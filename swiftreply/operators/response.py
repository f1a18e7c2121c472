"""Accepted-answer response speed: from posts to the per-user ranking.

The chain, each step a public ``DataFrame -> DataFrame`` function:

``questions`` / ``answers``  split posts by type (filters reach the Parquet scan)
``accepted_pairs``           question joined to its accepted answer (shuffle on answer id)
``response_delays``          delay per pair; keep delays over the minimum with a known owner
``owner_stats``              count and sum per owner (partial aggregation before the shuffle,
                             so a user owning a large share of rows costs one row per task)
``ranking``                  owners with enough answers, joined to users, ordered by mean

Precision is ``"second"`` (each time truncated to whole seconds before
subtracting) or ``"millisecond"``.  The mean is ``sum / (60 * count)`` in minutes
(``60000`` at millisecond precision): integers are summed and divided once, so
the value is exactly reproducible in any engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_ms, epoch_seconds, parse_date
from ..schemas import ANSWER, QUESTION, RANKING_COLUMNS

SECOND = "second"
MILLISECOND = "millisecond"

# Defaults of the ranking: a pair counts when answered more than 18 seconds
# after the question, and an owner is ranked with at least two such pairs.
MIN_DELAY_SECONDS = 18
MIN_ANSWERS = 2
PREVIEW_ROWS = 20

_UNITS = {SECOND: ("delay_seconds", 1, 60), MILLISECOND: ("delay_ms", 1000, 60000)}


def _unit(precision: str):
    if precision not in _UNITS:
        raise ValueError(f"precision must be {SECOND!r} or {MILLISECOND!r}, not {precision!r}")
    return _UNITS[precision]


def questions(posts: DataFrame) -> DataFrame:
    """Questions: ``question_id, acceptedanswerid, q_creationdate`` (whole epoch seconds)."""
    return posts.where(F.col("posttypeid") == QUESTION).select(
        F.col("id").alias("question_id"),
        "acceptedanswerid",
        epoch_seconds("creationdate").alias("q_creationdate"),
    )


def answers(posts: DataFrame) -> DataFrame:
    """Answers: ``answer_id, a_creationdate`` (whole epoch seconds), ``owneruserid``."""
    return posts.where(F.col("posttypeid") == ANSWER).select(
        F.col("id").alias("answer_id"),
        epoch_seconds("creationdate").alias("a_creationdate"),
        "owneruserid",
    )


def post_times(posts: DataFrame) -> DataFrame:
    """Every post's creation text parsed: ``id, creationdate, created_at, epoch_seconds, epoch_ms``."""
    created = parse_date("creationdate")
    return posts.select(
        "id",
        "creationdate",
        created.alias("created_at"),
        F.unix_seconds(created).alias("epoch_seconds"),
        F.unix_millis(created).alias("epoch_ms"),
    )


def accepted_pairs(posts: DataFrame, *, owned_only: bool = False, question_columns=()) -> DataFrame:
    """Each question joined to its accepted answer.

    Output: ``question_id, answer_id, owneruserid, q_ms, a_ms`` (creation times in
    epoch milliseconds, NULL when unreadable).  Repeated rows on either side give
    repeated pairs; a NULL key never pairs; the answer's parent id is not checked.
    ``owned_only`` drops answers without an owner before the join, which shrinks
    the shuffle when the caller discards them anyway.  ``question_columns`` are
    carried from each question row to its pairs.
    """
    q = posts.where((F.col("posttypeid") == QUESTION) & F.col("acceptedanswerid").isNotNull()).select(
        F.col("id").alias("question_id"),
        F.col("acceptedanswerid").alias("_key"),
        epoch_ms("creationdate").alias("q_ms"),
        *question_columns,
    )
    a = posts.where((F.col("posttypeid") == ANSWER) & F.col("id").isNotNull())
    if owned_only:
        a = a.where(F.col("owneruserid").isNotNull())
    a = a.select(
        F.col("id").alias("answer_id"),
        "owneruserid",
        epoch_ms("creationdate").alias("a_ms"),
    )
    return q.join(a, q["_key"] == a["answer_id"], "inner").select(
        "question_id", "answer_id", "owneruserid", "q_ms", "a_ms", *question_columns
    )


def pair_delay(precision: str = SECOND) -> F.Column:
    """Delay of a pair from ``q_ms``/``a_ms`` in the unit of ``precision``."""
    _unit(precision)
    if precision == SECOND:
        return whole_seconds(F.col("a_ms")) - whole_seconds(F.col("q_ms"))
    return F.col("a_ms") - F.col("q_ms")


def whole_seconds(ms: F.Column) -> F.Column:
    """Epoch milliseconds truncated to whole seconds (rounded down), in integer arithmetic."""
    # The numerator is a multiple of 1000, so the division is exact.
    return ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("bigint")


def kept_pairs(
    posts: DataFrame, precision: str = SECOND, min_delay_seconds: int = MIN_DELAY_SECONDS, question_columns=()
) -> DataFrame:
    """Pairs answered more than ``min_delay_seconds`` after the question, with a known owner.

    Output: ``question_id, answer_id, owneruserid, q_ms, a_ms, <delay>`` where
    ``<delay>`` is ``delay_seconds`` or ``delay_ms``.  NULL, zero and negative
    delays drop out.
    """
    name, scale, _ = _unit(precision)
    delay = pair_delay(precision).cast("bigint")
    pairs = accepted_pairs(posts, owned_only=True, question_columns=question_columns)
    return pairs.select(
        "question_id", "answer_id", "owneruserid", "q_ms", "a_ms", delay.alias(name), *question_columns
    ).where(
        F.col(name) > F.lit(min_delay_seconds * scale)
    )


def response_delays(
    posts: DataFrame, precision: str = SECOND, min_delay_seconds: int = MIN_DELAY_SECONDS
) -> DataFrame:
    """Kept pairs with their delay: ``question_id, answer_id, owneruserid, <delay>, delay_minutes``."""
    name, _, per_minute = _unit(precision)
    return kept_pairs(posts, precision, min_delay_seconds).select(
        "question_id",
        "answer_id",
        "owneruserid",
        name,
        (F.col(name) / F.lit(per_minute)).alias("delay_minutes"),
    )


def aggregate_delays(delays: DataFrame, precision: str = SECOND, by=("owneruserid",)) -> DataFrame:
    """Per group of ``by``: ``answers_count, delay_sum, mean_time_delta`` (minutes).

    ``delays`` holds one row per kept pair with a ``delay_seconds`` or
    ``delay_ms`` column.  Count and sum are combined map-side, so a hot owner
    never gathers its rows in one task.
    """
    name, _, per_minute = _unit(precision)
    stats = delays.groupBy(*by).agg(
        F.count("*").alias("answers_count"), F.sum(name).alias("delay_sum")
    )
    return stats.withColumn(
        "mean_time_delta",
        F.col("delay_sum").cast("double") / (F.col("answers_count") * F.lit(per_minute)).cast("double"),
    )


def owner_stats(
    posts: DataFrame, precision: str = SECOND, min_delay_seconds: int = MIN_DELAY_SECONDS
) -> DataFrame:
    """Per answer owner with a kept pair: ``owneruserid, answers_count, delay_sum, mean_time_delta``."""
    return aggregate_delays(kept_pairs(posts, precision, min_delay_seconds), precision).select(
        "owneruserid", "answers_count", "delay_sum", "mean_time_delta"
    )


def repeat_answerers(
    posts: DataFrame,
    precision: str = SECOND,
    min_delay_seconds: int = MIN_DELAY_SECONDS,
    min_answers: int = MIN_ANSWERS,
) -> DataFrame:
    """Owners with at least ``min_answers`` kept pairs (counted after the delay filter)."""
    return owner_stats(posts, precision, min_delay_seconds).where(F.col("answers_count") >= min_answers)


def attach_users(stats: DataFrame, users: DataFrame) -> DataFrame:
    """Attach each users row of an owner: ``owneruserid, mean_time_delta, answers_count, displayname, reputation``.

    ``stats`` holds ``owneruserid, mean_time_delta, answers_count``.  Each users
    row whose id equals the owner gives one output row; owners without a users
    row drop out.  The users side is shuffled on id unless Spark's size
    statistics show it small enough to broadcast; the stats side keeps the
    partitioning of the per-owner aggregation.
    """
    u = users.select(F.col("id").alias("_uid"), "displayname", "reputation")
    joined = stats.join(u, stats["owneruserid"] == u["_uid"], "inner")
    return joined.select(*RANKING_COLUMNS)


def rank_owners(stats: DataFrame, users: DataFrame) -> DataFrame:
    """:func:`attach_users`, ordered fastest first; ties on the mean go to the lower owner id."""
    return attach_users(stats, users).orderBy("mean_time_delta", "owneruserid")


def ranking(
    posts: DataFrame,
    users: DataFrame,
    precision: str = SECOND,
    min_delay_seconds: int = MIN_DELAY_SECONDS,
    min_answers: int = MIN_ANSWERS,
) -> DataFrame:
    """The fastest accepted answerers.

    Output: ``owneruserid, mean_time_delta, answers_count, displayname,
    reputation`` ordered by ``mean_time_delta`` then ``owneruserid``.
    """
    stats = repeat_answerers(posts, precision, min_delay_seconds, min_answers)
    return rank_owners(stats, users)


def first_answer_delays(posts: DataFrame) -> DataFrame:
    """Per question row with answers: how soon the first answer came, and the accepted one.

    Answers are posts of type 2 whose ``parentid`` is the question id.  Output:
    ``question_id, answers`` (answer rows with that parent), ``first_answer_seconds``
    (earliest readable answer time minus the question time, whole seconds) and
    ``accepted_seconds`` (the same for the accepted answer row(s) with that id,
    earliest if several; NULL when none pairs).  Answers are aggregated per
    parent map-side before the join, so a question with very many answers is
    one row by then.
    """
    t = epoch_ms("creationdate")
    by_parent = posts.where((F.col("posttypeid") == ANSWER) & F.col("parentid").isNotNull()).groupBy(
        F.col("parentid").alias("question_id")
    ).agg(F.count("*").alias("answers"), F.min(t).alias("_first_ms"))
    q = posts.where(F.col("posttypeid") == QUESTION).select(
        F.col("id").alias("question_id"), "acceptedanswerid", t.alias("_q_ms")
    )
    accepted = (
        posts.where((F.col("posttypeid") == ANSWER) & F.col("id").isNotNull())
        .groupBy(F.col("id").alias("acceptedanswerid"))
        .agg(F.min(t).alias("_acc_ms"))
    )
    # Questions without an accepted answer match nothing; their own id spreads them over the join.
    accepted = accepted.withColumnRenamed("acceptedanswerid", "_answer_id")
    on = (F.coalesce("acceptedanswerid", "question_id") == F.col("_answer_id")) & F.col("acceptedanswerid").isNotNull()
    joined = q.join(by_parent, "question_id").join(accepted, on, "left")
    return joined.select(
        "question_id",
        "answers",
        (whole_seconds(F.col("_first_ms")) - whole_seconds(F.col("_q_ms"))).alias("first_answer_seconds"),
        (whole_seconds(F.col("_acc_ms")) - whole_seconds(F.col("_q_ms"))).alias("accepted_seconds"),
    )


def top(board: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` rows of an ordered ranking; planned as a top-k, without a full sort."""
    return board.limit(n)
