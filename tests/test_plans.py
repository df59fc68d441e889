"""Physical plans: scans pruned and filtered, one shuffle for the backfill, no Python in the hot path."""

import pytest

from growthlens.operators.activity import event_activity
from growthlens.operators.backfill import backfill
from growthlens.plans import estimates, growth, reports
from growthlens.sources.readers import read_user_events


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_is_one_scan_one_exchange_no_python(spark, sf001):
    p = plan_of(growth.growth_backfill(spark, sf001))
    assert p.count("Exchange") == 1
    assert p.count("FileScan parquet") == 1 or p.count("Scan parquet") == 1
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_daily_step_pushes_the_day_into_the_scan(spark, sf001):
    p = plan_of(growth.growth_daily_step(spark, sf001))
    assert "GreaterThanOrEqual(event_time,2025-11-01T00:00)" in p
    assert "LessThan(event_time,2025-11-02T00:00)" in p
    assert "EqualTo(date,2025-10-31)" in p


def test_counts_prune_the_list_column(spark, sf001):
    from growthlens.operators.metrics import state_counts

    p = plan_of(state_counts(backfill(event_activity(read_user_events(spark, sf001)), "2025-11-01", "2025-11-30")))
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in p


@pytest.mark.parametrize("job", [reports.rolling_active_users, reports.activity_gap_histogram, reports.active_streaks, estimates.approx_gap_quantiles])
def test_range_reports_read_only_their_range(spark, sf001, job):
    p = plan_of(job(spark, sf001, start="2025-12-01", end="2025-12-31"))
    assert "LessThan(event_time,2026-01-01T00:00)" in p
    assert "GreaterThanOrEqual(event_time,2025-1" in p


@pytest.mark.parametrize("job", [reports.cohort_retention, reports.weekly_cohort_retention])
def test_cohorts_read_the_log_once(spark, sf001, job):
    assert plan_of(job(spark, sf001)).count("FileScan parquet") == 1


def test_events_and_users_are_made_distinct_apart(spark, sf001):
    assert "Expand" not in plan_of(reports.activity_by_event_name(spark, sf001))
