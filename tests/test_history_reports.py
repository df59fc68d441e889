"""Interval history, return curve and forecast against plain loops over made-up users."""

import datetime as dt
import random
from collections import Counter

import pytest

from growthlens.functions.states import STATES
from growthlens.operators.backfill import backfill
from growthlens.operators.intervals import interval_days, state_forecast, state_intervals
from growthlens.operators.metrics import return_curve
from growthlens.operators.panel import activity_panel

START, END = dt.date(2025, 3, 1), dt.date(2025, 4, 20)


@pytest.fixture(scope="module")
def rows():
    r = random.Random(8)
    span = (END - START).days
    days = {f"u{u}": {START + dt.timedelta(days=r.randrange(-20, span + 3)) for _ in range(r.choice([1, 2, 5, 15, 40]))} for u in range(80)}
    return [(u, d) for u, own in days.items() for d in own for _ in range(r.choice([1, 1, 3]))] + [(None, START), ("nobody", None)]


@pytest.fixture(scope="module")
def activity(spark, rows):
    return spark.createDataFrame(rows, "user_id string, day date").repartition(5)


@pytest.mark.parametrize("mode", ["as_written", "consistent"])
def test_intervals_written_out_are_the_backfill(activity, mode):
    spans = state_intervals(activity, START, END, mode)
    daily = backfill(activity, START, END, mode).select("user_id", "date", "daily_active_state", "weekly_active_state")
    assert sorted(map(tuple, interval_days(spans).collect())) == sorted(map(tuple, daily.collect()))
    ordered = sorted(spans.collect(), key=lambda s: (s.user_id, s.valid_from))
    for one, two in zip(ordered, ordered[1:]):
        assert one.user_id != two.user_id or one[1:3] != two[1:3]


def test_return_curve_matches_a_loop(activity, rows):
    waits, returned = Counter(), Counter()
    for user in {u for u, d in rows if u and d}:
        own = sorted({d for u, d in rows if u == user and START <= d <= END})
        for day, back in zip(own, [*own[1:], None]):
            length = ((back or END) - day).days
            waits[length] += 1
            returned[length] += back is not None
    share, want = 1.0, []
    for k in range(1, max(waits) + 1):
        at_risk = sum(n for length, n in waits.items() if length >= k)
        share *= 1 - returned[k] / at_risk
        want.append((k, at_risk, returned[k], pytest.approx(share)))
    assert sorted(map(tuple, return_curve(activity, START, END).collect())) == want


def test_forecast_matches_a_loop(activity):
    known = {(r.user_id, r.date): r.daily_active_state for r in backfill(activity, START, END, "consistent").collect()}
    one = dt.timedelta(days=1)
    trained = [END - i * one for i in range(28)]
    moves = Counter((known[u, d - one], state) for (u, d), state in known.items() if d in trained and (u, d - one) in known)
    new = sum(state == "New" for (_, d), state in known.items() if d in trained) / 28
    users = {s: float(sum(d == END and state == s for (_, d), state in known.items())) for s in STATES}
    left = {s: sum(n for (i, _), n in moves.items() if i == s) for s in STATES}
    got = {(r.date, r.state): r.expected_users for r in state_forecast(activity, END, horizon=10).collect()}
    assert len(got) == 50
    for ahead in range(1, 11):
        users = {j: sum(users[i] * (moves[i, j] / left[i] if left[i] else i == j) for i in STATES) + new * (j == "New") for j in STATES}
        assert {s: got[END + ahead * one, s] for s in STATES} == pytest.approx(users)


def test_heavy_user_days_are_written_out_in_pieces(activity, rows):
    whole, pieces = (Counter(map(tuple, activity_panel(activity, START, END, piece=p).collect())) for p in (10_000, 2))
    events = Counter((u, d) for u, d in rows if u and d)
    assert whole == pieces
    assert all(n == (events[u, d] if event else 1) for (u, _, d, event), n in whole.items())


def test_reports_of_an_empty_log_have_no_users(spark):
    nothing = spark.createDataFrame([], "user_id string, day date")
    assert state_intervals(nothing, START, END).count() == 0
    assert return_curve(nothing, START, END).count() == 0
    assert state_forecast(nothing, END).where("expected_users > 0").count() == 0
