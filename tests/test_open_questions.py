"""Help for open questions: odds of a fast answer against an exact minimum, and small made-up cases."""

import math
import random

import numpy as np
import pytest

from conftest import data_root
from swiftreply.operators import factors, routing
from swiftreply.plans import forum
from swiftreply.schemas import USERS_SCHEMA
from test_network_and_waits import _posts, _time


def _minimum(rows: list[tuple[set, float]]) -> dict:
    """Weights of the penalised logistic regression by Newton's method; ``b`` is the intercept."""
    names = sorted(set().union(*(features for features, _ in rows)))
    x = np.array([[name in features for name in names] for features, _ in rows], float)
    fast = np.array([fast for _, fast in rows])
    penalty = np.diag([float(name != "b") for name in names])
    w = np.zeros(len(names))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - fast) + penalty @ w)
    return dict(zip(names, w))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_factors_are_those_of_the_minimum(spark, folder):
    path = str(data_root() / folder)
    posts = forum._latest(spark, path, "posttypeid", "acceptedanswerid", "creationdate", "tags", "title")
    rows = [(set(r["features"]), r["fast"]) for r in factors.answered_fast(posts).collect()]
    exact = _minimum(rows)
    found = {r["kind"][0] + r["feature"]: r for r in forum.fast_answer_factors(spark, path).collect()}
    assert found.keys() == exact.keys() and found["b"]["questions"] == len(rows)
    for name, weight in exact.items():
        assert found[name]["odds"] == pytest.approx(math.exp(weight), rel=1e-4)
        assert found[name]["questions"] == sum(name in features for features, _ in rows)


def test_which_questions_are_fast(spark):
    def pair(n, wait, **answer):
        return [{"id": n, "posttypeid": 1, "acceptedanswerid": n + 1, "tags": f"<q{n}>", "title": "It's ÉTÉ, été!", "creationdate": _time(0)},
                {"id": n + 1, "posttypeid": 2, "creationdate": _time(wait)} | answer]

    rows = [*pair(10, 86_400), *pair(20, 86_401), *pair(30, 18), *pair(40, 100, creationdate="soon"), *pair(50, 100, posttypeid=3),
            {"id": 60, "posttypeid": 1, "creationdate": _time(0)}, {"id": 70, "posttypeid": 1, "creationdate": "2020"}]
    found = factors.answered_fast(_posts(spark, [r | {"score": 0} for r in rows])).collect()
    words = ["wit", "ws", "wété"]
    assert sorted((r["features"], r["fast"]) for r in found) == [(["b"], 0.0), (["b", "tq10", *words], 1.0), (["b", "tq20", *words], 0.0)]


def test_suggestions_equal_those_of_all_users(spark):
    """A user with a large share of all answers, ties and askers who answer, against every user and question."""
    rng = random.Random(8)
    names = ["a", "b", "c", "d", "e", "f"]
    rows, pairs, waiting = [], [], []
    for n in range(0, 1800, 2):
        tags = set(rng.choices(names, [32, 16, 8, 4, 2, 1], k=rng.randint(1, 3)))
        question = {"id": n, "posttypeid": 1, "tags": "".join(f"<{t}>" for t in tags), "owneruserid": rng.randrange(60), "creationdate": _time(0)}
        if n % 3:
            user, delay = rng.choice([0, rng.randrange(60)]), rng.choice([20, 30, rng.randrange(19, 9000)])
            rows += [question | {"acceptedanswerid": n + 1},
                     {"id": n + 1, "posttypeid": 2, "owneruserid": user, "creationdate": _time(delay)}]
            pairs.append((user, tags, delay))
        else:
            rows.append(question)
            waiting.append((n, question["owneruserid"], tags))
    expected = {}
    for n, asker, tags in waiting:
        delays = {u: [d for v, t, d in pairs if v == u and t & tags] for u in range(60) if u != asker}
        best = sorted((sum(d) / (60 * len(d)), u, len(d)) for u, d in delays.items() if len(d) > 1)[:5]
        expected |= {(n, rank): one for rank, one in enumerate(best, 1)}
    users = spark.createDataFrame([(u,) for u in range(60)], "id long")
    found = routing.suggested_answerers(_posts(spark, [r | {"score": 0} for r in rows]), users).collect()
    assert {(r["question_id"], r["rank"]): (r["mean_time_delta"], r["userid"], r["answers_count"]) for r in found} == expected
    assert len(found) == len(expected)


def test_few_users_are_compared_for_a_set_of_tags(spark):
    delays = spark.createDataFrame([(u, 100 * u + i, ["a"]) for u in range(1, 500) for i in range(2)],
                                   "owneruserid long, delay_seconds long, tags array<string>")
    solved = delays.selectExpr("tags as solved", "owneruserid", "1L as answers", "delay_seconds as delay",
                               "delay_seconds as shortest", "delay_seconds as longest")
    bounds = routing.speed_bounds(delays, solved, 2)
    possible = routing.possible_answerers(delays.select("tags").distinct(), bounds, 6).collect()
    assert sorted(r["owneruserid"] for r in possible) == list(range(1, 7))
