"""Laws of the lifecycle operators, checked on generated small logs and on the stored tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from growthlens.operators.activity import event_activity
from growthlens.operators.backfill import backfill
from growthlens.sources.readers import read_user_events

START, END = dt.date(2024, 3, 1), dt.date(2024, 3, 20)
SCHEMA = "user_id long, event_time timestamp_ntz"

logs = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=1, max_value=6)),
        st.one_of(
            st.none(),
            st.datetimes(min_value=dt.datetime(2024, 2, 20), max_value=dt.datetime(2024, 3, 25, 23, 59, 59)),
        ),
    ),
    min_size=1,
    max_size=40,
)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows_of(df):
    return sorted(repr(r) for r in df.collect())


@SLOW
@given(logs)
def test_repeats_order_and_anonymous_rows_change_nothing(spark, log):
    base = backfill(event_activity(spark.createDataFrame(log, SCHEMA)), START, END)
    noisy = list(reversed(log)) + log[:5] + [(None, dt.datetime(2024, 3, 5, 8))]
    other = backfill(event_activity(spark.createDataFrame(noisy, SCHEMA)), START, END)
    assert rows_of(base) == rows_of(other)


@SLOW
@given(logs)
def test_keys_unique_and_row_count_law(spark, log):
    events = spark.createDataFrame(log, SCHEMA)
    out = backfill(event_activity(events), START, END)
    assert out.count() == out.select("user_id", "date").distinct().count()
    firsts = {}
    for u, t in log:
        if u is not None and t is not None:
            firsts[u] = min(firsts.get(u, t.date()), t.date())
    expected = sum((END - max(f, START)).days + 1 for f in firsts.values() if f <= END)
    assert out.count() == expected


@SLOW
@given(logs)
def test_daily_identities_without_history(spark, log):
    log = [(u, t) for u, t in log if t is None or t.date() >= START]
    out = backfill(event_activity(spark.createDataFrame(log, SCHEMA)), START, END).collect()
    by_day = {}
    for r in out:
        by_day.setdefault(r.date, []).append(r)
    users = {r.user_id for r in out}
    assert sum(1 for r in out if r.daily_active_state == "New") == len(users)
    for d, rows in by_day.items():
        active = sum(1 for r in rows if r.last_active == d)
        flows = sum(1 for r in rows if r.daily_active_state in ("New", "Retained", "Resurrected"))
        assert active == flows
        prev = by_day.get(d - dt.timedelta(days=1), [])
        was_active = sum(1 for r in prev if r.last_active == d - dt.timedelta(days=1))
        assert was_active == sum(1 for r in rows if r.daily_active_state in ("Retained", "Churned"))


def test_window_route_equals_backfill(spark, sf001):
    from growthlens.operators.panel import classify_panel, dedupe_user_days, running_by_window

    act = event_activity(read_user_events(spark, sf001))
    start, end = dt.date(2025, 11, 1), dt.date(2025, 12, 15)
    composed = classify_panel(running_by_window(dedupe_user_days(act, start, end)))
    assert rows_of(composed) == rows_of(backfill(act, start, end))
