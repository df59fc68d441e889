"""Jobs exposing the stages of a backfill and the inputs of the daily step."""

from pyspark.sql import DataFrame

from growthlens.operators import activity as act
from growthlens.operators import panel
from growthlens.plans.growth import END, START
from growthlens.sources.readers import read_user_events


def known_users(spark, data_dir) -> DataFrame:
    """App log rows that name a user, all columns and copies kept."""
    return act.known_users(read_user_events(spark, data_dir))


def events_on_day(spark, data_dir, day=START) -> DataFrame:
    """App log rows whose event time falls on ``day``."""
    return act.events_on_day(read_user_events(spark, data_dir), day)


def first_activity(spark, data_dir) -> DataFrame:
    """Each user's first active day over the whole log."""
    return act.first_activity(act.event_activity(read_user_events(spark, data_dir)))


def daily_activity(spark, data_dir, day=START) -> DataFrame:
    """Events per user on one day, every copy counted."""
    return act.daily_activity(read_user_events(spark, data_dir), day)


def user_days(spark, data_dir, start=START, end=END) -> DataFrame:
    """Dense panel of user-days from each user's first day (or ``start``) to ``end``."""
    return panel.user_days(act.event_activity(read_user_events(spark, data_dir)), start, end)


def activity_panel(spark, data_dir, start=START, end=END) -> DataFrame:
    """Panel user-days with one row per event on them, one NULL row on idle days."""
    return panel.activity_panel(act.event_activity(read_user_events(spark, data_dir)), start, end)


def dedupe_user_days(spark, data_dir, start=START, end=END) -> DataFrame:
    """One panel row per user-day with the activity mark."""
    return panel.dedupe_user_days(act.event_activity(read_user_events(spark, data_dir)), start, end)


def running_last_active(spark, data_dir, start=START, end=END) -> DataFrame:
    """Running latest active day per panel row and the previous day's value."""
    return panel.running_last_active(act.event_activity(read_user_events(spark, data_dir)), start, end)


def running_dates_active(spark, data_dir, start=START, end=END) -> DataFrame:
    """Running list of active days per panel row, oldest first."""
    return panel.running_dates_active(act.event_activity(read_user_events(spark, data_dir)), start, end)
