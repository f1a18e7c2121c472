"""The ranking as one parameterised SQL statement over catalog tables.

The statement lives in ``leaderboard.sql`` beside this module: posts with their
times, the wait of each accepted answer, totals per answering user, then the
users join and the ordering.  Catalyst plans it exactly as
the DataFrame version (``operators.response.ranking``) at second precision.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ..operators.response import MIN_ANSWERS, MIN_DELAY_SECONDS

LEADERBOARD_SQL = (Path(__file__).with_name("leaderboard.sql")).read_text(encoding="utf-8")


def leaderboard_sql(
    spark: SparkSession,
    posts_table: str = "posts",
    users_table: str = "users",
    min_delay_seconds: int = MIN_DELAY_SECONDS,
    min_answers: int = MIN_ANSWERS,
) -> DataFrame:
    """Run the ranking statement against two catalog tables."""
    return spark.sql(
        LEADERBOARD_SQL,
        args={
            "posts_table": posts_table,
            "users_table": users_table,
            "min_delay_seconds": min_delay_seconds,
            "min_answers": min_answers,
        },
    )
