"""Approximate statistics stay within their promised error of the exact values."""

import math

import pytest

from conftest import data_root
from helpers import duckdb_result
from swiftreply.plans import expected_sql, forum

KEPT = expected_sql._PAIRS


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_delay_quantiles(spark, folder):
    path = data_root() / folder
    _, delays = duckdb_result(path, KEPT + "SELECT delay_seconds FROM kept ORDER BY 1")
    d = [r[0] for r in delays]
    got = forum.delay_quantiles_approx(spark, str(path)).collect()[0]
    assert got["pairs"] == len(d)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * len(d))
        ranks = [i + 1 for i, v in enumerate(d) if v == got[name]]
        assert ranks, f"{name} is not one of the delays"
        tolerance = 0 if len(d) < 1000 else 0.001 * len(d)
        assert min(abs(r - target) for r in ranks) <= tolerance


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_owner_median(spark, folder):
    path = data_root() / folder
    _, rows = duckdb_result(path, KEPT + "SELECT owneruserid, delay_seconds FROM kept")
    per_owner = {}
    for owner, d in rows:
        per_owner.setdefault(owner, []).append(d)
    got = {r["owneruserid"]: r for r in forum.owner_median_delay_approx(spark, str(path)).collect()}
    assert set(got) == {o for o, v in per_owner.items() if len(v) >= 2}
    for owner, r in got.items():
        d = sorted(per_owner[owner])
        assert r["answers_count"] == len(d)
        target = math.ceil(0.5 * len(d))
        ranks = [i + 1 for i, v in enumerate(d) if v == r["median_seconds"]]
        tolerance = 0 if len(d) < 100 else 0.01 * len(d)
        assert ranks and min(abs(x - target) for x in ranks) <= tolerance


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_answerers(spark, folder):
    path = data_root() / folder
    _, rows = duckdb_result(
        path, KEPT + "SELECT strftime(make_timestamp(a_ms * 1000), '%Y-%m'), count(DISTINCT owneruserid) FROM kept GROUP BY 1"
    )
    exact = dict(rows)
    got = {r["month"]: r["answerers"] for r in forum.distinct_answerers_approx(spark, str(path)).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
