"""Sessions, rings, tag sets, speed shifts and periods: hand-made cases, and results checked by brute force."""

import itertools
import math
import random
from collections import Counter

import pytest

from conftest import data_root
from helpers import duckdb_result
from swiftreply.operators import activity, periods, quality, rings, shifts, tag_sets
from swiftreply.plans import expected_sql, forum
from swiftreply.sources.tables import read_posts
from test_network_and_waits import _posts, _time


def test_latest_values_equal_latest_rows(spark):
    for folder in ("sf0.01", "odd"):
        posts = read_posts(spark, str(data_root() / folder))
        columns = ["posttypeid", "score", "tags", "acceptedanswerid"]
        found = quality.latest_values(posts, "lastactivitydate", columns)
        whole = quality.latest_rows(posts.where("id is not null"), "lastactivitydate").select("id", *columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))


def test_latest_values_where_single_ids_share_a_slot(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEY_SLOTS", 3)
    rows = [{"id": i, "posttypeid": 1, "score": s, "lastactivitydate": _time(t), "creationdate": _time(0)}
            for i, s, t in [(1, 5, 9), (1, 7, 8), (2, 1, 0), (3, 2, 0), (4, 3, 0), (4, 4, 0), *((i, i, 0) for i in range(5, 30))]]
    found = quality.latest_values(_posts(spark, rows), "lastactivitydate", ["score"]).collect()
    assert sorted(map(tuple, found)) == [(1, 5), (2, 1), (3, 2), (4, 4), *((i, i) for i in range(5, 30))]


def test_sessions_run_past_midnight(spark):
    day = 86400
    times = [day - 1799, day - 60, day + 60, day + 1859, day + 3659, 3 * day, 3 * day + 2000, 3 * day + 2001, 3 * day + 5000]
    rows = [{"id": i, "posttypeid": 1 + i % 2, "owneruserid": 7, "creationdate": _time(t), "score": 0} for i, t in enumerate(times)]
    found = activity.user_sessions(_posts(spark, rows)).orderBy("session_start").collect()
    assert [(r["posts"], (r["session_end"] - r["session_start"]).seconds) for r in found] == [(4, 3658), (1, 0), (1, 0), (2, 1), (1, 0)]
    assert activity.user_sessions(_posts(spark, [])).count() == 0


def test_rings_of_a_dense_network(spark):
    rng = random.Random(3)
    links = Counter((a, b) for a, b in ((rng.randrange(12), rng.choice([0, rng.randrange(12)])) for _ in range(150)) if a != b)
    rows = []
    for a, b in links.elements():
        n = len(rows)
        rows += [{"id": n, "posttypeid": 1, "acceptedanswerid": n + 1, "owneruserid": a}, {"id": n + 1, "posttypeid": 2, "owneruserid": b}]
    found = rings.accept_rings(_posts(spark, [r | {"creationdate": _time(0), "score": 0} for r in rows])).collect()
    expected = {(a, b, c): links[a, b] + links[b, c] + links[c, a] for a, b, c in itertools.permutations(range(12), 3)
                if a < min(b, c) and links[a, b] and links[b, c] and links[c, a]}
    assert len(found) == len(expected) > 20 and {tuple(r)[:3]: r["questions"] for r in found} == expected


def test_tag_sets_of_every_size(spark):
    rng = random.Random(4)
    baskets = [{t for t in "abcdefg" if rng.random() < 0.35} for _ in range(700)]
    rows = [{"id": i, "posttypeid": 1, "tags": "".join(f"<{t}>" for t in b), "creationdate": _time(0), "score": 0} for i, b in enumerate(baskets)]
    found = {r["tags"]: r for r in tag_sets.tag_rules(_posts(spark, rows)).collect()}
    tagged = [b for b in baskets if b]
    expected = {}
    for size in range(2, 8):
        for tags in itertools.combinations("abcdefg", size):
            n = sum(b >= set(tags) for b in tagged)
            if 100 * n >= len(tagged):
                expected["".join(f"<{t}>" for t in tags)] = (size, n, n / len(tagged))
    assert {tags: (r["size"], r["questions"], r["support"]) for tags, r in found.items()} == expected
    ab = found["<a><b>"]
    alone = [sum(t in b for b in tagged) / len(tagged) for t in "ab"]
    assert ab["lift"] == pytest.approx(ab["support"] / math.prod(alone))


def test_tag_pairs_of_the_forum(spark):
    folder = data_root() / "sf0.01"
    _, expected = duckdb_result(folder, expected_sql.TAG_PAIRS)
    found = {r["tags"]: tuple(r)[1:] for r in forum.tag_rules(spark, str(folder)).where("size = 2").collect()}
    assert found == {row[0]: pytest.approx(row[1:]) for row in expected}


def _brute_force(series):
    """The cheapest cuts of a series of days, by trying all of them, one end at a time."""
    values = [x for _, day in series for x in day]
    n, mean = len(values), sum(values) / len(values)
    price = 2 * sum((x - mean) ** 2 for x in values) / n * math.log(n)

    def cost(a, b):
        part = [x for _, day in series[a:b] for x in day]
        return sum((x - sum(part) / len(part)) ** 2 for x in part) if len(part) >= 10 else math.inf

    best = [(0.0, 0, [])]
    for end in range(1, len(series) + 1):
        best.append(min((best[a][0] + cost(a, end) + price, best[a][1] + 1, best[a][2] + [a]) for a in range(end)))
    return best[-1][2] if n >= 10 else [0]


def test_speed_shifts_equal_brute_force(spark):
    folder = data_root() / "sf0.01"
    series = {}
    for tag, day, delays in duckdb_result(folder, expected_sql.DAILY_TAG_DELAYS)[1]:
        series.setdefault(tag, []).append((day, delays))
    found = {}
    for r in forum.delay_shifts(spark, str(folder)).orderBy("tag", "from_day").collect():
        found.setdefault(r["tag"], []).append((r["from_day"], r["pairs"], r["typical_minutes"]))
    assert found.keys() == series.keys()
    for tag, days in series.items():
        if len(days) < 150:
            starts = _brute_force(days)
            parts = [[x for _, d in days[a:b] for x in d] for a, b in zip(starts, [*starts[1:], len(days)])]
            assert found[tag] == [(days[a][0], len(p), pytest.approx(math.exp(sum(p) / len(p)) / 60)) for a, p in zip(starts, parts)]


def test_a_clear_shift_is_found():
    days = [[math.log(60)] * 5] * 20 + [[math.log(6000)] * 5] * 20
    sums = [list(map(f, days)) for f in (len, sum, lambda d: sum(x * x for x in d))]
    assert shifts.stretches(*sums) == [0, 20]


def test_answerers_of_any_period(spark):
    for name in ("sf0.01", "sf0.1"):
        folder = data_root() / name
        _, expected = duckdb_result(folder, expected_sql.ANSWERERS_ANY_PERIOD)
        found = {(r["from_month"], r["to_month"]): r["answerers"] for r in forum.answerers_any_period(spark, str(folder)).collect()}
        assert found.keys() == {row[:2] for row in expected}
        assert all(abs(found[row[:2]] - row[2]) <= 0.05 * row[2] for row in expected)
    posts = read_posts(spark, str(data_root() / "sf0.01"))
    daily = periods.daily_answerers(posts)
    assert periods.answerers_between(daily, "1990-01-01", "1990-12-31") == 0 < periods.answerers_between(daily, "2020-02-03", "2021-05-06")
