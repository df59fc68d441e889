"""Growth-table jobs: backfills, daily steps, replays and their hand-over.

Each job takes ``(spark, data_dir)`` plus keyword parameters with the defaults of
the data's span, reads the input tables of ``data_dir`` with declared schemas and
returns the growth rows.  Passing ``table_path`` also stores them in a growth
table there (appends are refused when a key is already stored).
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.columns import as_date, check_range
from growthlens.operators.activity import (
    event_activity,
    order_activity,
    purchase_activity,
    users_active_on,
    validated_activity,
)
from growthlens.operators.backfill import backfill, backfill_on
from growthlens.operators.ingest import validate_imports
from growthlens.operators.replay import replay_block
from growthlens.operators.step import daily_step, previous_day
from growthlens.schema import GROWTH_SCHEMA
from growthlens.sources.bucketed_table import BucketedGrowthTable
from growthlens.sources.growth_table import GrowthTable
from growthlens.sources.readers import (
    append_unseen,
    read_growth_snapshot,
    read_imported_events,
    read_orders,
    read_shared_events,
    read_user_events,
)
from growthlens.session import fresh_dir

START = dt.date(2025, 11, 1)
END = dt.date(2026, 1, 31)


def _store(spark: SparkSession, rows: DataFrame, table_path: str | None, span, replace: bool) -> DataFrame:
    """Return ``rows``, or store them at ``table_path`` and return them as stored.

    By default the rows are appended and the write is refused when a key is
    already stored.  ``replace`` re-runs instead: the date partitions of ``span``
    (first and last day) are overwritten with the rows, other dates untouched.
    """
    if table_path is None:
        return rows
    table, (first, last) = GrowthTable.create(spark, table_path), check_range(*span)
    if replace:
        table.replace_days(rows, [first + dt.timedelta(days=i) for i in range((last - first).days + 1)])
    else:
        table.append(rows)
    return table.read().where(F.col("date").between(F.lit(first), F.lit(last)))


# -- backfills ---------------------------------------------------------------


def growth_backfill(spark, data_dir, start=START, end=END, table_path=None, replace=False) -> DataFrame:
    """Every user on every day of [start, end] from the whole app log."""
    rows = backfill(event_activity(read_user_events(spark, data_dir)), start, end)
    return _store(spark, rows, table_path, (start, end), replace)


def growth_backfill_purchases(spark, data_dir, start=START, end=END, table_path=None, replace=False) -> DataFrame:
    """The backfill with purchases as the only activity (a sparse log)."""
    rows = backfill(purchase_activity(read_user_events(spark, data_dir)), start, end)
    return _store(spark, rows, table_path, (start, end), replace)


def growth_backfill_consistent(spark, data_dir, start=START, end=END, table_path=None, replace=False) -> DataFrame:
    """The backfill in the mode where backfills and consistent daily steps agree."""
    rows = backfill(event_activity(read_user_events(spark, data_dir)), start, end, mode="consistent")
    return _store(spark, rows, table_path, (start, end), replace)


def growth_backfill_orders(
    spark, data_dir, start=dt.date(1998, 1, 1), end=dt.date(1998, 3, 31), table_path=None, replace=False
) -> DataFrame:
    """The backfill over the order log: customers as users, order days as activity."""
    rows = backfill(order_activity(read_orders(spark, data_dir)), start, end)
    return _store(spark, rows, table_path, (start, end), replace)


def growth_backfill_shared_events(
    spark, data_dir, start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 31), event_type=None, table_path=None, replace=False
) -> DataFrame:
    """The backfill over the shared click-stream table, optionally one event type only."""
    events = read_shared_events(spark, data_dir)
    if event_type is not None:
        events = events.where(F.col("event_type") == F.lit(event_type))
    rows = backfill(event_activity(events, time_col="ts"), start, end)
    return _store(spark, rows, table_path, (start, end), replace)


def _legacy_activity(spark, data_dir, quarantine_path: str | None) -> DataFrame:
    """Activity of the valid legacy lines; the others are stored once at ``quarantine_path``, if given."""
    validated = validate_imports(read_imported_events(spark, data_dir))
    if quarantine_path is not None:
        append_unseen(validated.where(F.col("reason").isNotNull()), quarantine_path, ["source_file", "line_no"])
    return validated_activity(validated)


def growth_backfill_imported(
    spark, data_dir, start=START, end=END, table_path=None, quarantine_path=None, replace=False
) -> DataFrame:
    """The backfill over validated legacy export lines (text ids, ISO time strings)."""
    rows = backfill(_legacy_activity(spark, data_dir, quarantine_path), start, end)
    return _store(spark, rows, table_path, (start, end), replace)


def growth_backfill_combined(
    spark, data_dir, start=START, end=END, table_path=None, quarantine_path=None, replace=False
) -> DataFrame:
    """The backfill over app events and legacy lines together; the same text id is one user."""
    app = event_activity(read_user_events(spark, data_dir))
    rows = backfill(app.unionByName(_legacy_activity(spark, data_dir, quarantine_path)), start, end)
    return _store(spark, rows, table_path, (start, end), replace)


# -- daily steps ---------------------------------------------------------------


def step_table(table: GrowthTable, activity: DataFrame, day, mode: str = "as_written") -> DataFrame:
    """Advance a stored growth table to ``day``: read partition ``day - 1``, append ``day``.

    Refused when partition ``day`` already holds rows.
    """
    x = as_date(day)
    rows = daily_step(table.read_day(previous_day(x)), table.dealt(users_active_on(activity, x)), x, mode)
    table.append_new_days(rows, [x], in_place=True)
    return table.read_day(x)


def _step_from_snapshot(spark, data_dir, day, mode, table_path):
    x = as_date(day)
    events = read_user_events(spark, data_dir)
    snapshot = read_growth_snapshot(spark, data_dir)
    yesterday = snapshot.where(F.col("date") == F.lit(previous_day(x)))
    rows = daily_step(yesterday, users_active_on(event_activity(events), x), x, mode)
    if table_path is None:
        return rows
    table = GrowthTable.create(spark, table_path)
    table.append_new_days(rows, [x])
    return table.read_day(x)


def growth_daily_step(spark, data_dir, day=START, table_path=None) -> DataFrame:
    """One as-written daily step from the stored snapshot of ``day - 1``."""
    return _step_from_snapshot(spark, data_dir, day, "as_written", table_path)


def growth_daily_step_consistent(spark, data_dir, day=START, table_path=None) -> DataFrame:
    """One consistent daily step from the stored snapshot of ``day - 1``."""
    return _step_from_snapshot(spark, data_dir, day, "consistent", table_path)


def growth_step_after_backfill(spark, data_dir, start=START, day=dt.date(2025, 11, 10)) -> DataFrame:
    """Continue a backfill of [start, day - 1] with one as-written daily step to ``day``."""
    x = as_date(day)
    if x <= as_date(start):
        raise ValueError("the step day must come after the backfill start")
    activity = event_activity(read_user_events(spark, data_dir))
    seed = backfill_on(activity, start, previous_day(x))
    return daily_step(seed, users_active_on(activity, x), x)


# -- replays -------------------------------------------------------------------


def replay(
    spark: SparkSession,
    table: GrowthTable,
    activity: DataFrame,
    start,
    end,
    seed: DataFrame | None = None,
    mode: str = "as_written",
    days_per_commit: int = 1,
) -> DataFrame:
    """Apply the daily step for each day of [start, end], storing each day before the next.

    Resumable: when the table already holds days of the range, the run continues
    from the day after the latest stored one, reading that partition as
    yesterday; days already stored are never rewritten.  Otherwise the first day
    reads ``seed`` (the rows dated ``start - 1``), or nothing for a first load.

    With the default of one day per commit every day is its own job: the daily
    step reads the partition stored for the day before and today's activity, as a
    daily run would.  ``days_per_commit`` > 1 computes that many consecutive days
    in one pass (``replay_block``, the closed form of the same steps) and writes
    them as one date partition per day.  The
    activity of the range is first stored by day, so each step reads only its
    own day.
    """
    s, e = check_range(start, end)
    if days_per_commit < 1:
        raise ValueError("days_per_commit must be at least 1")
    latest = table.latest_day(on_or_before=e)
    if latest is not None and latest >= s:
        first = latest + dt.timedelta(days=1)
        current = table.read_day(latest)
    else:
        first = s
        current = seed
    if first <= e:
        in_range = activity.where(
            (F.col("day") >= F.lit(first)) & (F.col("day") <= F.lit(e)) & F.col("user_id").isNotNull()
        ).select("user_id", "day")
        if (e - first).days + 1 > days_per_commit:
            days_dir = fresh_dir(spark, "activity-by-day")
            in_range.distinct().write.partitionBy("day").parquet(days_dir)
            in_range = spark.read.schema("user_id string, day date").parquet(days_dir)
        lo = first
        while lo <= e:
            hi = min(e, lo + dt.timedelta(days=days_per_commit - 1))
            block = in_range.where((F.col("day") >= F.lit(lo)) & (F.col("day") <= F.lit(hi)))
            days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
            if lo == hi:
                yesterday = current if current is not None else spark.createDataFrame([], GROWTH_SCHEMA)
                rows = daily_step(yesterday, table.dealt(block.select("user_id").distinct()), lo, mode)
            else:
                rows = replay_block(current, table.dealt(block.distinct()), lo, hi, mode)
            table.append_new_days(rows, days, in_place=True)
            current = table.read_day(hi)
            lo = hi + dt.timedelta(days=1)
    return table.read().where((F.col("date") >= F.lit(s)) & (F.col("date") <= F.lit(e)))


def _replay_job(spark, data_dir, start, end, mode, seeded, table_path, days_per_commit):
    s, e = check_range(start, end)
    activity = event_activity(read_user_events(spark, data_dir))
    seed = None
    if seeded:
        seed = read_growth_snapshot(spark, data_dir).where(F.col("date") == F.lit(previous_day(s)))
    if table_path is None:
        table = BucketedGrowthTable.create(spark, fresh_dir(spark, "growth-replay"))
    else:
        table = GrowthTable.create(spark, table_path)
    return replay(spark, table, activity, s, e, seed=seed, mode=mode, days_per_commit=days_per_commit)


def growth_replay(spark, data_dir, start=START, end=END, table_path=None, days_per_commit=1) -> DataFrame:
    """As-written daily steps over [start, end], seeded by the stored snapshot of start - 1."""
    return _replay_job(spark, data_dir, start, end, "as_written", True, table_path, days_per_commit)


def growth_replay_from_empty(spark, data_dir, start=START, end=END, table_path=None, days_per_commit=1) -> DataFrame:
    """As-written daily steps over [start, end] from an empty table (a first load)."""
    return _replay_job(spark, data_dir, start, end, "as_written", False, table_path, days_per_commit)


def growth_replay_consistent(spark, data_dir, start=START, end=END, table_path=None, days_per_commit=1) -> DataFrame:
    """Consistent daily steps over [start, end], seeded by the stored snapshot of start - 1."""
    return _replay_job(spark, data_dir, start, end, "consistent", True, table_path, days_per_commit)
