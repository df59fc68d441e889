"""Activity extraction: from raw logs to (user_id, day) rows.

Every lifecycle operator reads *activity*: rows of ``user_id`` (text) and ``day``
(date).  Callers decide what counts as activity by choosing or filtering the
source; the helpers below cover the app log, its purchases, the order log and
validated legacy lines.  Rows with a NULL user or time are dropped here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import as_date, day_of, event_kind, time_in_days, time_on_day, user_text


def event_activity(events: DataFrame, user_col: str = "user_id", time_col: str = "event_time") -> DataFrame:
    """(user_id, day) per event with a known user and time; repeats are kept."""
    uid = user_text(user_col, events.schema[user_col].dataType)
    return events.where(F.col(user_col).isNotNull() & F.col(time_col).isNotNull()).select(
        uid.alias("user_id"), day_of(time_col).alias("day")
    )


def activity_between(events: DataFrame, start, end) -> DataFrame:
    """Activity of the days in [start, end] only, as a time range that reaches the scan."""
    return event_activity(events.where(time_in_days("event_time", start, end)))


def purchase_activity(events: DataFrame) -> DataFrame:
    """Activity restricted to purchases, matching the event name without case or padding."""
    return event_activity(events.where(event_kind("event_name") == F.lit("purchase")))


def order_activity(orders: DataFrame) -> DataFrame:
    """Each order as activity of its customer on the order day."""
    return event_activity(orders, user_col="o_custkey", time_col="o_orderdate")


def validated_activity(validated: DataFrame) -> DataFrame:
    """Valid legacy lines (reason NULL) as activity; user ids are kept as exact text."""
    return validated.where(F.col("reason").isNull()).select(
        F.col("user_id"), F.col("activity_date").alias("day")
    ).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())


def known_users(events: DataFrame) -> DataFrame:
    """Rows that name a user, every column and every repeated copy kept."""
    return events.where(F.col("user_id").isNotNull())


def events_on_day(events: DataFrame, day, time_col: str = "event_time") -> DataFrame:
    """Rows whose event time falls on ``day`` (wall clock, arrival time ignored)."""
    return events.where(time_on_day(time_col, day))


def first_activity(activity: DataFrame) -> DataFrame:
    """Each user's earliest active day over the whole history."""
    return activity.groupBy("user_id").agg(F.min("day").alias("first_active"))


def daily_activity(events: DataFrame, day) -> DataFrame:
    """One day's events per user with a known id: the 'today' input of the daily step.

    Repeated copies count; the aggregate is partial per task first, so a heavy
    account costs one row per task in the shuffle.
    """
    d = as_date(day)
    return (
        events.where(F.col("user_id").isNotNull() & time_on_day("event_time", d))
        .groupBy(user_text("user_id", events.schema["user_id"].dataType).alias("user_id"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .select("user_id", F.lit(d).alias("date"), "event_count")
    )


def users_active_on(activity: DataFrame, day) -> DataFrame:
    """Distinct users with activity on ``day``."""
    d = as_date(day)
    return activity.where(F.col("day") == F.lit(d)).select("user_id").distinct()
