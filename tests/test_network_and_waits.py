"""Authority scores, waits by tag and the cleaned posts table, on small made-up posts worked out by hand."""

import random

import numpy as np
import pytest

from conftest import data_root
from swiftreply.operators import authority, quality, response, tags
from swiftreply.plans import forum
from swiftreply.schemas import POSTS_SCHEMA
from swiftreply.sources.tables import read_posts


def _posts(spark, rows):
    """Posts from dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in POSTS_SCHEMA.names) for r in rows], POSTS_SCHEMA)


def _time(seconds: int) -> str:
    return f"2020-01-{1 + seconds // 86400:02d}T{seconds // 3600 % 24:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}.000"


def _exact_scores(links: set) -> dict:
    users = sorted({u for link in links for u in link})
    at = {u: i for i, u in enumerate(users)}
    moves = np.zeros((len(users), len(users)))
    for a, b in links:
        moves[at[b], at[a]] = 1
    given = moves.sum(axis=0)
    moves = np.where(given > 0, moves / np.maximum(given, 1), 1 / len(users))
    scores = np.linalg.solve(np.eye(len(users)) - 0.85 * moves, np.full(len(users), 0.15 / len(users)))
    return dict(zip(users, scores))


def _check_scores(rows, links):
    exact = _exact_scores(links)
    assert {r["userid"] for r in rows} == set(exact) and len(rows) == len(exact)
    for r in rows:
        assert r["askers"] == sum(b == r["userid"] for _, b in links)
        assert r["score"] == pytest.approx(exact[r["userid"]], rel=1e-4)
    assert sum(r["score"] for r in rows) == pytest.approx(1)


def test_authority_of_random_networks(spark, scratch_dir):
    rng = random.Random(5)
    # A pair who accept only each other's answers converges slowest; user 7 answers most questions.
    links = {(1, 2), (2, 1)} | {(rng.randrange(3, 40), rng.choice([7, rng.randrange(3, 60)])) for _ in range(120)}
    rows = []
    for n, (a, b) in enumerate(sorted(links)):
        question = {"id": 2 * n, "posttypeid": 1, "acceptedanswerid": 2 * n + 1, "owneruserid": a}
        rows += [question, {"id": 2 * n + 1, "posttypeid": 2, "owneruserid": b}] * rng.choice([1, 2])
    rows += [{"id": 9000, "posttypeid": 1, "acceptedanswerid": 9001, "owneruserid": None},
             {"id": 9001, "posttypeid": 2, "owneruserid": 99}]
    rows = [{"creationdate": _time(0), "score": 0} | r for r in rows]
    found = authority.answerer_authority(_posts(spark, rows), f"{scratch_dir}/authority").collect()
    _check_scores(found, {(a, b) for a, b in links if a != b})


def test_authority_over_the_forum(spark):
    folder = str(data_root() / "sf0.001")
    links = {(r["asker"], r["answerer"]) for r in authority.accept_links(read_posts(spark, folder)).collect()}
    _check_scores(forum.answerer_authority(spark, folder).collect(), links)


def test_authority_without_links(spark, scratch_dir):
    assert authority.answerer_authority(_posts(spark, []), f"{scratch_dir}/no_links").collect() == []


def test_waits_by_tag(spark):
    rows = [
        {"id": 1, "posttypeid": 1, "acceptedanswerid": 11, "tags": "<a><b><a>", "creationdate": _time(0)},
        {"id": 11, "posttypeid": 2, "creationdate": _time(1800)},
        {"id": 11, "posttypeid": 2, "creationdate": _time(9000)},
        {"id": 2, "posttypeid": 1, "acceptedanswerid": 12, "tags": "<a>", "creationdate": _time(0)},
        {"id": 12, "posttypeid": 2, "creationdate": _time(7200)},
        {"id": 3, "posttypeid": 1, "tags": "<a>", "creationdate": _time(700_000 - 3000)},  # has waited 3000 s
        {"id": 4, "posttypeid": 1, "tags": "<a><c>", "creationdate": _time(0)},
        # Dropped: answered within 18 s, no such answer, unreadable time.
        {"id": 5, "posttypeid": 1, "acceptedanswerid": 15, "tags": "<a>", "creationdate": _time(0)},
        {"id": 15, "posttypeid": 2, "creationdate": _time(18)},
        {"id": 6, "posttypeid": 1, "acceptedanswerid": 99, "tags": "<d>", "creationdate": _time(0)},
        {"id": 7, "posttypeid": 1, "tags": "<d>", "creationdate": "unknown"},
        {"id": 8, "posttypeid": 3, "creationdate": _time(700_000)},
    ]
    found = tags.accept_wait_by_tag(_posts(spark, [r | {"score": 0} for r in rows])).collect()
    # Tag a: four wait 1800 s or longer and one is answered; then two wait 7200 s or longer and one is answered.
    expected = {"a": (4, 2, 3 / 4, 3 / 8, 3 / 8), "b": (1, 1, 0.0, 0.0, 0.0), "c": (1, 0, 1.0, 1.0, 1.0)}
    assert {r["tag"]: tuple(r)[1:] for r in found} == {tag: pytest.approx(row) for tag, row in expected.items()}


def test_latest_row_of_each_post(spark):
    rows = [
        {"id": 1, "score": 9, "lastactivitydate": None},
        {"id": 1, "score": 1, "lastactivitydate": _time(5), "title": "kept"},
        {"id": 1, "score": 8, "lastactivitydate": "2021-13-01T00:00:00.000"},
        {"id": 2, "score": 3, "title": "b"},
        {"id": 2, "score": 3, "title": "B"},
        {"id": 2, "score": 3, "title": None, "tags": "<x>"},
        {"id": 3, "score": 0, "posttypeid": 1},
        {"id": 3, "score": 7, "posttypeid": None},
    ]
    posts = _posts(spark, [r | {"creationdate": _time(0)} for r in rows])
    kept = quality.latest_rows(posts, "lastactivitydate")
    assert kept.columns == posts.columns
    assert sorted((r["id"], r["score"], r["title"], r["posttypeid"]) for r in kept.collect()) == [
        (1, 1, "kept", None), (2, 3, "b", None), (3, 0, None, 1)]
    assert sorted(map(str, quality.latest_rows(kept, "lastactivitydate").collect())) == sorted(map(str, kept.collect()))


def test_latest_posts_serve_the_ranking(spark):
    folder = str(data_root() / "odd")
    saved = forum.posts_latest(spark, folder)
    assert saved.count() == read_posts(spark, folder).select("id").distinct().count()
    assert response.repeat_answerers(saved).columns == ["owneruserid", "answers_count", "delay_sum", "mean_time_delta"]
