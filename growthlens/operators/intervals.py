"""Lifecycle history as spans of unchanged states, and what follows from it.

A user's states change only on an active day and one, two and eight days after it, so
the spans are found from those days alone, without a row for every user and day.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import as_date, check_range
from growthlens.functions.states import NEW, STATES
from growthlens.operators.backfill import classify_segments, explode_segments, user_day_sets

CHANGES_AFTER = (1, 2, 8)


def state_intervals(activity: DataFrame, start, end, mode: str = "as_written") -> DataFrame:
    """One row per user and longest span of dates on which neither state changes.

    ``valid_from`` and ``valid_to`` are both part of the span.  A user's spans follow one
    another without a gap, from the first day of the backfill over the range to ``end``.
    """
    s, e = check_range(start, end)
    days = explode_segments(user_day_sets(activity, s, e, mode), s, e, after=CHANGES_AFTER)
    judged = classify_segments(days).select("user_id", "daily_active_state", "weekly_active_state", "date")
    in_order = Window.partitionBy("user_id").orderBy("date")
    states = F.struct("daily_active_state", "weekly_active_state")
    begins = judged.withColumn("_before", F.lag(states).over(in_order)).where(~states.eqNullSafe(F.col("_before")))
    return begins.select(
        "user_id",
        "daily_active_state",
        "weekly_active_state",
        F.col("date").alias("valid_from"),
        F.coalesce(F.date_sub(F.lead("date").over(in_order), 1), F.lit(e)).alias("valid_to"),
    )


def interval_days(intervals: DataFrame) -> DataFrame:
    """The daily rows that intervals stand for: ``user_id``, ``date`` and the two states."""
    dates = F.explode(F.sequence("valid_from", "valid_to"))
    return intervals.select("user_id", dates.alias("date"), "daily_active_state", "weekly_active_state")


def state_forecast(activity: DataFrame, last_day, horizon: int = 28, training: int = 28) -> DataFrame:
    """Expected users per daily state for each of the ``horizon`` days after ``last_day``.

    Movements between states over the last ``training`` days give the share of each state's
    users that move to each other state a day later; the mean number of new users joins
    every day.  Users of a state that nobody was in stay there.  The log is reduced to at most
    25 counts of movements; only those reach the driver, where the days are worked out.
    """
    e = as_date(last_day)
    before = e - dt.timedelta(days=training)
    spans = state_intervals(activity, before, e, mode="consistent").withColumn("state", F.col("daily_active_state"))
    following = F.lead("state").over(Window.partitionBy("user_id").orderBy("valid_from"))
    arrives = (F.col("state") == NEW) & (F.col("valid_from") > F.lit(before))
    stays = F.struct(F.col("state").alias("to_state"), F.datediff("valid_to", "valid_from").alias("moves"), F.lit(False).alias("arrives"))
    leaves = F.struct(following.alias("to_state"), F.lit(1).alias("moves"), arrives.alias("arrives"))
    moves = spans.select("state", F.array(stays, leaves).alias("moves")).select("state", F.inline("moves"))
    counted = moves.groupBy("state", "to_state").agg(F.sum("moves").alias("moves"), F.count_if("arrives").alias("arrived")).collect()
    # A user's last span leads nowhere: that is where the user is on the last day.
    users = {state: sum(float(r.moves) for r in counted if r.state == state and r.to_state is None) for state in STATES}
    moved = {(r.state, r.to_state): r.moves for r in counted if r.to_state is not None}
    left = {state: sum(moved.get((state, other), 0) for other in STATES) for state in STATES}
    share = {(i, j): moved.get((i, j), 0) / left[i] if left[i] else float(i == j) for i in STATES for j in STATES}
    arrivals = sum(r.arrived for r in counted) / training
    rows = []
    for ahead in range(1, horizon + 1):
        users = {j: sum(users[i] * share[i, j] for i in STATES) + arrivals * (j == NEW) for j in STATES}
        rows += [(e + dt.timedelta(days=ahead), state, users[state]) for state in STATES]
    return activity.sparkSession.createDataFrame(rows, "date date, state string, expected_users double")
