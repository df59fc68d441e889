"""Approximate report jobs with bounded error."""

from pyspark.sql import DataFrame

from growthlens.operators import approx
from growthlens.operators.activity import activity_between, event_activity
from growthlens.plans.growth import END, START
from growthlens.sources.readers import read_user_events


def approx_daily_active_users(spark, data_dir, start=START, end=END) -> DataFrame:
    return approx.daily_active_estimate(event_activity(read_user_events(spark, data_dir)), start, end)


def approx_rolling_active_users(spark, data_dir, start=START, end=END) -> DataFrame:
    return approx.rolling_active_estimate(event_activity(read_user_events(spark, data_dir)), start, end)


def approx_gap_quantiles(spark, data_dir, start=START, end=END) -> DataFrame:
    return approx.gap_quantiles(activity_between(read_user_events(spark, data_dir), start, end), start, end)


def approx_top_users(spark, data_dir, start=START, end=END, share: float = 0.01) -> DataFrame:
    return approx.heavy_hitters(read_user_events(spark, data_dir), start, end, share)


def approx_events_per_user_quantiles(spark, data_dir, start=START, end=END) -> DataFrame:
    return approx.events_per_user_quantiles(read_user_events(spark, data_dir), start, end)
