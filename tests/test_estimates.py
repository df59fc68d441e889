"""Approximate jobs against exact answers computed with Spark on the same tables."""

import datetime as dt

from growthlens.plans import estimates, reports
from growthlens.operators.approx import events_per_user
from growthlens.sources.readers import read_user_events


def test_daily_and_rolling_estimates_within_five_percent(spark, sf001):
    exact = {r.date: r for r in reports.rolling_active_users(spark, sf001).collect()}
    for r in estimates.approx_daily_active_users(spark, sf001).collect():
        assert abs(r.dau_estimate - exact[r.date].dau) <= 0.05 * exact[r.date].dau
    for r in estimates.approx_rolling_active_users(spark, sf001).collect():
        assert abs(r.wau_estimate - exact[r.date].wau) <= 0.05 * exact[r.date].wau
        assert abs(r.mau_estimate - exact[r.date].mau) <= 0.05 * exact[r.date].mau


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_gap_quantiles_are_close_in_rank(spark, sf001):
    gaps = [r.gap_days for r in reports.activity_gap_histogram(spark, sf001).collect() for _ in range(r.occurrences)]
    got = estimates.approx_gap_quantiles(spark, sf001).first()
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert _rank_ok(gaps, v, q), (q, v)


def test_events_per_user_quantiles(spark, sf001):
    counts = [r.events for r in events_per_user(read_user_events(spark, sf001), dt.date(2025, 11, 1), dt.date(2026, 1, 31)).collect()]
    got = estimates.approx_events_per_user_quantiles(spark, sf001).first()
    assert got.max_events == max(counts)
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert _rank_ok(counts, v, q), (q, v)


def test_heavy_hitters_bounds(spark, sf001):
    counts = {r.user_id: r.events for r in events_per_user(read_user_events(spark, sf001), dt.date(2025, 11, 1), dt.date(2026, 1, 31)).collect()}
    total = sum(counts.values())
    listed = {r.user_id: r.events_estimate for r in estimates.approx_top_users(spark, sf001).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * total} <= set(listed)
    assert all(counts[u] >= 0.005 * total and abs(v - counts[u]) <= 0.001 * total for u, v in listed.items())
    assert "140218442533930911" in listed
