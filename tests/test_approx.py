"""Approximate queries against exact answers computed with DuckDB, within their stated bounds."""

import math
import os

import pytest

from tests.compare import duck
from tests.conftest import lake
from tiervault.plans import jobs

VALID = """WITH valid AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(substr(transaction_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND (length(transaction_date) = 10 OR substr(transaction_date, 11, 1) IN ('T', ' '))
                   THEN try_cast(substr(transaction_date, 1, 10) AS DATE) END AS event_date
    FROM tier_events)
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL)"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake_dir(request):
    path = lake(request.param)
    if not os.path.isdir(path):
        pytest.skip("lake missing")
    return path


def test_distinct_users_within_bounds(spark, lake_dir):
    exact = dict(duck(lake_dir).execute(VALID + " SELECT subscription_tier, count(DISTINCT user_id) FROM valid GROUP BY 1").fetchall())
    got = {r["subscription_tier"]: r["users_estimate"] for r in jobs.approx_distinct_users_by_tier(spark, lake_dir).collect()}
    assert set(got) == set(exact)
    for tier, n in exact.items():
        if n < 100:
            assert got[tier] == n
        else:
            assert abs(got[tier] - n) <= 0.05 * n


def rank_ok(values, q, got):
    """``got`` is one of the values whose rank is within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
    return any(abs(values[i - 1] - got) < 1e-6 for i in range(lo, hi + 1))


def test_spell_length_quantiles_within_rank_bound(spark, lake_dir):
    rows = duck(lake_dir).execute(
        "SELECT subscription_tier, end_date - transaction_date FROM user_profiles "
        "WHERE user_id IS NOT NULL AND NOT is_active AND end_date >= transaction_date"
    ).fetchall()
    by_tier = {}
    for t, d in rows:
        by_tier.setdefault(t, []).append(d)
    got = {r["subscription_tier"]: r for r in jobs.approx_spell_length_quantiles(spark, lake_dir).collect()}
    assert set(got) == set(by_tier)
    for t, vals in by_tier.items():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vals, q, got[t][col]), (t, col)


def test_ingest_lag_quantiles_within_rank_bound(spark, lake_dir):
    rows = duck(lake_dir).execute(
        VALID + " SELECT channel, (epoch(ingested_at) - epoch(CAST(event_date AS TIMESTAMP))) / 3600.0 FROM valid"
    ).fetchall()
    by_channel = {}
    for c, lag in rows:
        by_channel.setdefault(c, []).append(lag)
    got = {r["channel"]: r for r in jobs.approx_ingest_lag_quantiles(spark, lake_dir).collect()}
    assert set(got) == set(by_channel)
    for c, vals in by_channel.items():
        for q, col in ((0.5, "p50_hours"), (0.95, "p95_hours"), (0.99, "p99_hours")):
            assert rank_ok(vals, q, got[c][col]), (c, col)
