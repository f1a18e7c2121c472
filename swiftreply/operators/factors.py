"""What makes a question likely to get its accepted answer soon."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_seconds, tag_list, word_list
from ..schemas import ANSWER, QUESTION
from .response import MIN_DELAY_SECONDS

FAST_SECONDS = 86_400
SCHEMA = "kind string, feature string, questions bigint, odds double"
# First letter of a feature's name in the model, and the kind it stands for.
KINDS = {"b": "base", "t": "tag", "w": "word"}


def answered_fast(posts: DataFrame, fast_seconds: int = FAST_SECONDS,
                  min_delay_seconds: int = MIN_DELAY_SECONDS) -> DataFrame:
    """Questions as ``features`` (tags and title words, each once) and ``fast``, 1.0 or 0.0.

    A question without an accepted answer is not fast.  One whose accepted answer is missing,
    came too soon or has no readable date tells nothing and drops out.
    """
    features = F.array_distinct(F.concat(
        F.array(F.lit("b")),
        F.transform(tag_list("tags"), lambda tag: F.concat(F.lit("t"), tag)),
        F.transform(word_list("title"), lambda word: F.concat(F.lit("w"), word))))
    created = epoch_seconds("creationdate")
    asked = posts.where((F.col("posttypeid") == QUESTION) & created.isNotNull()).select(
        "acceptedanswerid", created.alias("asked"), features.alias("features"))
    written = posts.where(F.col("posttypeid") == ANSWER).select(F.col("id").alias("acceptedanswerid"), created.alias("written"))
    delay = F.col("written") - F.col("asked")
    answered = asked.where("acceptedanswerid is not null").join(written, "acceptedanswerid").where(delay > min_delay_seconds)
    return answered.select("features", (delay <= fast_seconds).cast("double").alias("fast")).union(
        asked.where("acceptedanswerid is null").select("features", F.lit(0.0)))


def fast_answer_factors(posts: DataFrame, fast_seconds: int = FAST_SECONDS) -> DataFrame:
    """The odds factor of each tag and title word: ``kind, feature, questions, odds``.

    ``posts`` has one row per post.  The factors come from a logistic regression with half the
    squared weights as penalty; the row of kind ``base`` holds the odds of a question without any
    feature.  If all questions are fast, or none is, that is infinity or 0 and every factor is 1.
    Without questions there are no rows.  The driver holds a few dozen numbers per distinct
    feature, however many questions there are.
    """
    questions = answered_fast(posts, fast_seconds).cache()
    try:
        counts = {r["feature"]: r["questions"] for r in questions.select(F.explode("features").alias("feature")).groupBy(
            "feature").agg(F.count("*").alias("questions")).toLocalIterator()}
        if not counts:
            return posts.sparkSession.createDataFrame([], SCHEMA)
        words = CountVectorizer(inputCol="features", outputCol="present", binary=True, vocabSize=len(counts)).fit(questions)
        # Spark's loss is a mean over the questions, so the penalty is divided by their number too.
        model = LogisticRegression(featuresCol="present", labelCol="fast", regParam=1 / counts["b"], standardization=False,
                                   tol=1e-13, maxIter=1000).fit(words.transform(questions))
    finally:
        questions.unpersist()
    weights = dict(zip(words.vocabulary, model.coefficients.toArray().tolist())) | {"b": model.intercept}
    return posts.sparkSession.createDataFrame(
        [(KINDS[name[0]], name[1:], counts[name], math.exp(weight)) for name, weight in weights.items()], SCHEMA)
