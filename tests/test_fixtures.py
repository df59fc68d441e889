from fixtures_lifecycle import (
    BACKFILL_B,
    BACKFILL_B_LISTS,
    CONSISTENT_USER_4,
    EVENTS_A,
    EVENTS_SCHEMA,
    NEW_IN_D,
    STEP_D,
    day,
    expand,
)
from growthlens.operators.activity import event_activity
from growthlens.operators.backfill import backfill
from growthlens.schema import GROWTH_SCHEMA


def _activity(spark):
    return event_activity(spark.createDataFrame(EVENTS_A, EVENTS_SCHEMA))


def _by_key(df):
    return {(r.user_id, r.date): r for r in df.collect()}


def _check(rows, expected, lists, last_day=10):
    assert set(rows) == set(expected)
    for key, (first, last, daily, weekly) in expected.items():
        r = rows[key]
        assert (r.first_active, r.last_active, r.daily_active_state, r.weekly_active_state) == (
            first,
            last,
            daily,
            weekly,
        ), key
    for user, lst in lists.items():
        assert rows[(str(user), day(last_day))].dates_active == [day(d) for d in lst]


def test_backfill_fixture_b(spark):
    rows = _by_key(backfill(_activity(spark), day(1), day(10)))
    assert len(rows) == 60
    _check(rows, expand(BACKFILL_B), BACKFILL_B_LISTS)
    assert rows[("4", day(1))].dates_active == [] and rows[("4", day(2))].dates_active == []


def test_backfill_consistent_changes_only_user_4(spark):
    rows = _by_key(backfill(_activity(spark), day(1), day(10), mode="consistent"))
    expected = expand(BACKFILL_B)
    expected = {k: v for k, v in expected.items() if k[0] != "4"}
    expected.update(expand({4: CONSISTENT_USER_4}))
    lists = dict(BACKFILL_B_LISTS)
    lists[4] = [0, 3]
    _check(rows, expected, lists)


def _seed_d(spark):
    rows = []
    for user, (first, last, lst, *_rest) in STEP_D.items():
        dates = None if lst is None else [day(d) for d in lst]
        rows.append((str(user), day(first), None if last is None else day(last), "Stale", "Stale", dates, day(9)))
    return spark.createDataFrame(rows, GROWTH_SCHEMA)


def _today_d(spark):
    active = [str(u) for u, v in STEP_D.items() if v[3]] + [str(NEW_IN_D)]
    return spark.createDataFrame([(u,) for u in active], "user_id string")


def test_id_and_time_types(spark):
    import datetime as dt
    from decimal import Decimal

    import pytest

    rows = [(900719925474099301, "2023-01-10 12:00:00"), (7, "2023-01-09 23:59:59.999999")]
    as_text = spark.createDataFrame([(str(u), t) for u, t in rows], "user_id string, event_time string")
    as_decimal = spark.createDataFrame([(Decimal(u), dt.datetime.fromisoformat(t)) for u, t in rows], "user_id decimal(38,0), event_time timestamp")
    as_long = spark.createDataFrame([(u, dt.datetime.fromisoformat(t)) for u, t in rows], EVENTS_SCHEMA)
    outs = [sorted(repr(r) for r in backfill(event_activity(df), day(9), day(10)).collect()) for df in (as_text, as_decimal, as_long)]
    assert outs[0] == outs[1] == outs[2]
    assert {r.user_id for r in backfill(event_activity(as_decimal), day(9), day(10)).collect()} == {"900719925474099301", "7"}
    as_double = spark.createDataFrame([(7.0, dt.datetime(2023, 1, 9))], "user_id double, event_time timestamp_ntz")
    with pytest.raises(TypeError):
        event_activity(as_double)
