"""Random small forums with dirty rows, ranked by Spark and by a brute-force loop over all row pairs."""

import datetime as dt
import random

import pytest

from swiftreply.operators import response

EPOCH = dt.datetime(1970, 1, 1)


def _date(rng):
    """Mostly well-formed date text, sometimes malformed (made up for the test)."""
    t = dt.datetime(2020, 1, 1) + dt.timedelta(milliseconds=rng.randint(0, 2_000_000))
    text = t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}"
    return rng.choice([text] * 8 + [text[:19], text.replace("T", " "), text + "Z", "2020-13-01T00:00:00.000", None])


def _forum(rng, n_posts=400, n_users=40):
    ids = [rng.randint(1, n_posts) for _ in range(n_posts)]  # repeated ids on purpose
    posts = []
    for pid in ids:
        ptype = rng.choice([1, 1, 2, 2, 2, 5, None])
        accepted = rng.choice([None, rng.randint(1, n_posts + 20)]) if ptype == 1 else rng.choice([None] * 9 + [7])
        owner = rng.choice([None, -1] + list(range(1, n_users + 5)))
        posts.append((pid, ptype, accepted, _date(rng), owner))
    users = [(u, rng.choice([f"user {u}", None, "", " pad "]), rng.randint(1, 100)) for u in range(-1, n_users)]
    users += [users[rng.randrange(len(users))] for _ in range(5)]  # repeated users rows
    return posts, users


def _ms(text):
    if text is None or len(text) != 23 or text[10] != "T":
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None
    return (t - EPOCH) // dt.timedelta(milliseconds=1)


def _expected(posts, users, precision, min_delay, min_answers):
    sums = {}
    for q in posts:
        for a in posts:
            if q[1] != 1 or a[1] != 2 or q[2] is None or q[2] != a[0] or a[4] is None:
                continue
            qm, am = _ms(q[3]), _ms(a[3])
            if qm is None or am is None:
                continue
            d = (am // 1000 - qm // 1000) if precision == response.SECOND else am - qm
            limit = min_delay if precision == response.SECOND else min_delay * 1000
            if d > limit:
                s = sums.setdefault(a[4], [0, 0])
                s[0] += d
                s[1] += 1
    per_minute = 60 if precision == response.SECOND else 60000
    rows = []
    for owner, (total, n) in sums.items():
        if n >= min_answers:
            rows += [(owner, total / (per_minute * n), n, name, rep) for uid, name, rep in users if uid == owner]
    return sorted(rows, key=lambda r: (r[1], r[0], str(r[3]), r[4]))


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("precision,min_delay,min_answers", [
    (response.SECOND, 18, 2), (response.MILLISECOND, 18, 2), (response.SECOND, 60, 3), (response.MILLISECOND, 0, 1),
])
def test_ranking_matches_brute_force(spark, seed, precision, min_delay, min_answers):
    posts, users = _forum(random.Random(seed))
    p = spark.createDataFrame(posts, "id bigint, posttypeid int, acceptedanswerid bigint, creationdate string, owneruserid bigint")
    u = spark.createDataFrame(users, "id bigint, displayname string, reputation int")
    got = [tuple(r) for r in response.ranking(p, u, precision, min_delay, min_answers).collect()]
    expected = _expected(posts, users, precision, min_delay, min_answers)
    assert sorted(got, key=lambda r: (r[1], r[0], str(r[3]), r[4])) == expected
    # The order is by mean, then owner id.
    assert [(r[1], r[0]) for r in got] == [(r[1], r[0]) for r in expected]
