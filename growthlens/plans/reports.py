"""Lifecycle report jobs over the app log."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import as_date
from growthlens.operators import intervals, metrics, revenue
from growthlens.operators.activity import activity_between, event_activity
from growthlens.operators.backfill import backfill, backfill_on
from growthlens.plans.growth import END, START
from growthlens.sources.readers import read_orders, read_user_events

FIRST_MONTH = dt.date(1995, 1, 1)
LAST_MONTH = dt.date(2001, 8, 1)


def _activity(spark, data_dir):
    return event_activity(read_user_events(spark, data_dir))


def daily_state_counts(spark, data_dir, start=START, end=END) -> DataFrame:
    """Users per day and daily state of the backfill."""
    return metrics.state_counts(backfill(_activity(spark, data_dir), start, end), "daily_active_state")


def weekly_state_counts(spark, data_dir, start=START, end=END) -> DataFrame:
    """Users per day and weekly state of the backfill."""
    return metrics.state_counts(backfill(_activity(spark, data_dir), start, end), "weekly_active_state")


def growth_balance(spark, data_dir, start=START, end=END) -> DataFrame:
    """Active users, the daily flows and the quick ratio per day."""
    return metrics.growth_balance(backfill(_activity(spark, data_dir), start, end), start, end)


def state_transition_counts(spark, data_dir, start=START, end=END) -> DataFrame:
    """Daily-state transitions from each day to the next."""
    return metrics.transition_counts(_activity(spark, data_dir), start, end)


def calendar_week_accounting(spark, data_dir, start=dt.date(2025, 11, 3), end=dt.date(2026, 1, 25)) -> DataFrame:
    """Lifecycle accounting on calendar weeks (Monday to Sunday)."""
    return metrics.period_accounting(_activity(spark, data_dir), start, end, "week")


def calendar_month_accounting(spark, data_dir, start=START, end=END) -> DataFrame:
    """Lifecycle accounting on calendar months."""
    return metrics.period_accounting(_activity(spark, data_dir), start, end, "month")


def rolling_active_users(spark, data_dir, start=START, end=END) -> DataFrame:
    """Daily, weekly and monthly active users on trailing windows, with stickiness."""
    first = as_date(start) - dt.timedelta(days=max(metrics.WINDOWS.values()) - 1)
    out = metrics.rolling_active(activity_between(read_user_events(spark, data_dir), first, end), start, end)
    return out.withColumn("stickiness", F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")).cast("double"))


def cohort_retention(spark, data_dir, start=START, end=END) -> DataFrame:
    """Day-by-day retention of daily signup cohorts."""
    return metrics.cohort_retention(_activity(spark, data_dir), start, end, "day")


def weekly_cohort_retention(spark, data_dir, start=dt.date(2025, 11, 3), end=dt.date(2026, 1, 25)) -> DataFrame:
    """Week-by-week retention of weekly signup cohorts."""
    return metrics.cohort_retention(_activity(spark, data_dir), start, end, "week")


def activity_gap_histogram(spark, data_dir, start=START, end=END) -> DataFrame:
    """Distribution of gaps between consecutive active days."""
    return metrics.gap_histogram(activity_between(read_user_events(spark, data_dir), start, end), start, end)


def return_curve(spark, data_dir, start=START, end=END) -> DataFrame:
    """How likely a user is still away some days after an active day."""
    return metrics.return_curve(activity_between(read_user_events(spark, data_dir), start, end), start, end)


def state_intervals(spark, data_dir, start=START, end=END) -> DataFrame:
    """The backfill as one row per user and span of unchanged states."""
    return intervals.state_intervals(_activity(spark, data_dir), start, end)


def active_user_forecast(spark, data_dir, last_day=END, horizon: int = 28) -> DataFrame:
    """Expected users per daily state for the days after ``last_day``."""
    return intervals.state_forecast(_activity(spark, data_dir), last_day, horizon)


def revenue_balance(spark, data_dir, first_month=FIRST_MONTH, last_month=LAST_MONTH) -> DataFrame:
    """Monthly revenue, split by what made it rise and fall."""
    return revenue.revenue_balance(read_orders(spark, data_dir), first_month, last_month)


def cohort_lifetime_value(spark, data_dir, first_month=FIRST_MONTH, last_month=LAST_MONTH) -> DataFrame:
    """Revenue per customer of each monthly cohort, added up month by month."""
    return revenue.cohort_lifetime_value(read_orders(spark, data_dir), first_month, last_month)


def user_activity_summary(spark, data_dir, start=START, end=END) -> DataFrame:
    """One profile row per user active in the range."""
    return metrics.activity_summary(read_user_events(spark, data_dir), start, end)


def active_streaks(spark, data_dir, start=START, end=END) -> DataFrame:
    """Longest and current runs of consecutive active days per user."""
    return metrics.streaks(activity_between(read_user_events(spark, data_dir), start, end), start, end)


def top_users_by_events(spark, data_dir, start=START, end=END, k: int = 20) -> DataFrame:
    """The users with the most distinct events."""
    return metrics.top_users(read_user_events(spark, data_dir), start, end, k)


def platform_active_users(spark, data_dir, start=START, end=END) -> DataFrame:
    """Daily active users per platform."""
    return metrics.platform_users(read_user_events(spark, data_dir), start, end)


def activity_by_event_name(spark, data_dir, start=START, end=END) -> DataFrame:
    """Events and users per day and kind of event."""
    return metrics.event_name_activity(read_user_events(spark, data_dir), start, end)


def users_in_state_on_day(
    spark, data_dir, day=dt.date(2026, 1, 15), state: str = "Churned", horizon: str = "weekly", start=START
) -> DataFrame:
    """Users in one state on one day of a backfill from ``start``; only that day is computed."""
    if horizon not in ("daily", "weekly"):
        raise ValueError("horizon must be 'daily' or 'weekly'")
    rows = backfill_on(_activity(spark, data_dir), start, day)
    return rows.where(F.col(f"{horizon}_active_state") == F.lit(state)).select("user_id", "first_active", "last_active")
