"""Lifecycle state labels and the rules that assign them.

Every rule is a plain ``F.when`` chain over date columns, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five lifecycle labels, as stored in the growth table.
NEW = "New"
RETAINED = "Retained"
RESURRECTED = "Resurrected"
CHURNED = "Churned"
STALE = "Stale"
STATES = [NEW, RETAINED, RESURRECTED, CHURNED, STALE]

# Gap thresholds in days: a return within the threshold keeps the user retained.
DAILY_THRESHOLD = 1
WEEKLY_THRESHOLD = 7


def gap_state(is_first: Column, active: Column, gap: Column, threshold: int) -> Column:
    """Label from the gap in days since the previous active day.

    ``is_first`` marks the user's first day, ``active`` whether the user is active on
    the day, ``gap`` the day minus the previous active day (NULL when there is none).
    With threshold 1 this is the daily rule, with 7 the weekly rule: a gap is never
    below 1, so "gap = 1" and "gap <= 1" agree.  A NULL condition falls through, as
    in SQL ``CASE``.
    """
    return (
        F.when(is_first, F.lit(NEW))
        .when(active & (gap <= threshold), F.lit(RETAINED))
        .when(active & (gap > threshold), F.lit(RESURRECTED))
        .when(~active & (gap <= threshold), F.lit(CHURNED))
        .otherwise(F.lit(STALE))
    )


def daily_state(is_first: Column, active: Column, gap: Column) -> Column:
    """Daily label used by backfills and by the consistent daily step.

    Written with ``gap = 1`` and ``gap > 1`` so that a gap below 1 (possible only
    with inconsistent stored rows) is Stale rather than Retained.
    """
    return (
        F.when(is_first, F.lit(NEW))
        .when(active & (gap == 1), F.lit(RETAINED))
        .when(active & (gap > 1), F.lit(RESURRECTED))
        .when(~active & (gap == 1), F.lit(CHURNED))
        .otherwise(F.lit(STALE))
    )


def weekly_state(is_first: Column, active: Column, gap: Column) -> Column:
    """Weekly label used by backfills and by the consistent daily step (threshold 7)."""
    return gap_state(is_first, active, gap, WEEKLY_THRESHOLD)


def step_daily_state(in_yesterday: Column, in_today: Column, y_last: Column, y_date: Column, day: Column) -> Column:
    """Daily label of the stored-table daily step, comparing stored dates directly.

    Not in yesterday's snapshot: New.  Active today: Retained if the stored last
    active day is yesterday, Resurrected if earlier.  Inactive: Churned if the
    stored last active day equals the stored row's date.  Otherwise Stale; NULL
    comparisons are false.
    """
    yesterday = F.date_sub(day, 1)
    return (
        F.when(~in_yesterday, F.lit(NEW))
        .when(in_today & (y_last == yesterday), F.lit(RETAINED))
        .when(in_today & (y_last < yesterday), F.lit(RESURRECTED))
        .when(~in_today & (y_last == y_date), F.lit(CHURNED))
        .otherwise(F.lit(STALE))
    )


def step_weekly_state(in_yesterday: Column, in_today: Column, y_last: Column, y_date: Column, day: Column) -> Column:
    """Weekly label of the stored-table daily step.

    Active today: Retained if the stored last active day is within the six days
    before today, Resurrected if earlier.  Inactive: Churned only if the stored
    last active day lies before (stored date + 1) - 7 days, i.e. a gap of eight
    days or more; otherwise Stale.  This is deliberately not the backfill's
    weekly rule: the daily step swaps Churned and Stale for idle users.
    """
    return (
        F.when(~in_yesterday, F.lit(NEW))
        .when(in_today & (y_last >= F.date_sub(day, 6)), F.lit(RETAINED))
        .when(in_today & (y_last < F.date_sub(day, 6)), F.lit(RESURRECTED))
        .when(~in_today & (y_last < F.date_sub(F.date_add(y_date, 1), 7)), F.lit(CHURNED))
        .otherwise(F.lit(STALE))
    )
