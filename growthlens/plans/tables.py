"""Jobs on the stored growth table: reads, lookups, key checks, appends,
clears, partition replacement, normalisation, audits and late-data restatement.

Jobs that write use a fresh folder below the session's shared working folder
(``spark.checkpoint.dir``) unless a ``table_path`` is given.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.functions.columns import as_date, check_range, ntz_literal
from growthlens.functions.states import STATES
from growthlens.operators.activity import event_activity
from growthlens.operators.backfill import backfill, classify_segments, explode_segments
from growthlens.plans.growth import END, START
from growthlens.schema import GROWTH_COLUMNS
from growthlens.session import fresh_dir
from growthlens.sources.growth_table import GrowthTable, KeyViolationError, key_violations as find_violations
from growthlens.sources.readers import read_growth_snapshot, read_user_events

SNAPSHOT_DAY = dt.date(2025, 10, 31)


def read_snapshot(spark, data_dir, day=SNAPSHOT_DAY) -> DataFrame:
    """Stored rows of one day, unchanged."""
    return read_growth_snapshot(spark, data_dir).where(F.col("date") == F.lit(as_date(day)))


def user_history(spark, data_dir, user_id: str = "140218442533930911") -> DataFrame:
    """Every stored row of one user (exact text match on the id)."""
    return read_growth_snapshot(spark, data_dir).where(F.col("user_id") == F.lit(str(user_id)))


def key_violations(spark, data_dir, batch_day=SNAPSHOT_DAY) -> DataFrame:
    """Keys that would break the table key if the stored rows of ``batch_day`` were appended again."""
    stored = read_growth_snapshot(spark, data_dir)
    batch = stored.where(F.col("date") == F.lit(as_date(batch_day)))
    days = F.col("date") == F.lit(as_date(batch_day))
    return find_violations(batch, stored.where(days | F.col("date").isNull()))


def growth_table_append(spark, data_dir, table_path=None) -> DataFrame:
    """Append the stored rows in two batches into a new table, then try the last batch again.

    The repeated batch is refused whole; the table read back equals the stored rows.
    """
    rows = read_growth_snapshot(spark, data_dir)
    table = GrowthTable.create(spark, table_path or fresh_dir(spark, "growth-append"))
    last = F.lit(SNAPSHOT_DAY)
    table.append(rows.where(F.col("date") < last))
    table.append(rows.where(F.col("date") == last))
    try:
        table.append(rows.where(F.col("date") == last))
    except KeyViolationError:
        pass
    else:
        raise AssertionError("a repeated batch must be refused")
    return table.read()


def growth_table_clear(spark, data_dir, table_path=None) -> DataFrame:
    """Fill a table with the stored rows, clear it, and read it back (no rows, same schema)."""
    table = GrowthTable.create(spark, table_path or fresh_dir(spark, "growth-clear"))
    table.append(read_growth_snapshot(spark, data_dir))
    table.clear()
    return table.read()


REPLACED_DAYS = (dt.date(2025, 11, 5), dt.date(2025, 11, 6), dt.date(2025, 11, 7))


def growth_table_replace_days(
    spark, data_dir, start=START, end=dt.date(2025, 11, 10), days=REPLACED_DAYS, table_path=None
) -> DataFrame:
    """Store an as-written backfill, then replace ``days`` with the consistent backfill's rows."""
    activity = event_activity(read_user_events(spark, data_dir))
    table = GrowthTable.create(spark, table_path or fresh_dir(spark, "growth-replace"))
    table.append(backfill(activity, start, end))
    wanted = [as_date(d) for d in days]
    fixed = backfill(activity, start, end, mode="consistent").where(F.col("date").isin(wanted))
    table.replace_days(fixed, wanted)
    return table.read()


def normalize(rows: DataFrame) -> DataFrame:
    """Rewrite growth rows into the consistent form.

    The list keeps its distinct non-NULL days on or before the row's date, sorted
    (NULL becomes []); ``last_active`` is its latest day; ``first_active`` is kept
    unless NULL or later than the list's earliest day.  States, id and date are
    copied.  Idempotent.
    """
    empty = F.array().cast(T.ArrayType(T.DateType()))
    listed = F.array_sort(
        F.array_distinct(
            F.filter(F.coalesce(F.col("dates_active"), empty), lambda d: d.isNotNull() & (d <= F.col("date")))
        )
    )
    staged = rows.withColumn("_list", listed)
    earliest = F.get(F.col("_list"), 0)
    fa = F.col("first_active")
    return staged.select(
        "user_id",
        F.when(fa.isNull() | (fa > earliest), earliest).otherwise(fa).alias("first_active"),
        F.array_max("_list").alias("last_active"),
        "daily_active_state",
        "weekly_active_state",
        F.col("_list").alias("dates_active"),
        "date",
    )


def normalize_table(table: GrowthTable, days=None) -> None:
    """Replace stored partitions (all, or ``days``) with their normalised rows."""
    stored = table.read() if days is None else table.read().where(F.col("date").isin([as_date(d) for d in days]))
    wanted = days if days is not None else table.partition_days()
    table.replace_days(normalize(stored), wanted)


def growth_table_normalize(spark, data_dir, table_path=None) -> DataFrame:
    """A stored table with every partition rewritten into the consistent form.

    Rewrites the table at ``table_path`` in place; without one, a copy of the stored rows.
    """
    if table_path is None:
        table = GrowthTable.create(spark, fresh_dir(spark, "growth-normalize"))
        table.append(read_growth_snapshot(spark, data_dir), stage=False)
    else:
        table = GrowthTable(spark, table_path)
    normalize_table(table)
    return table.read()


def audit(rows: DataFrame) -> DataFrame:
    """One row per stored row and broken rule: (user_id, date, rule)."""
    known = F.lit(STATES)

    def unknown(col):
        return ~F.coalesce(F.array_contains(known, F.col(col)), F.lit(False))

    dates = F.col("dates_active")
    rules = [
        (unknown("daily_active_state"), "unknown_daily_state"),
        (unknown("weekly_active_state"), "unknown_weekly_state"),
        (dates.isNull(), "null_history"),
        (F.coalesce(F.exists(dates, lambda d: d.isNull()), F.lit(False)), "null_in_history"),
        (F.coalesce(F.exists(dates, lambda d: d > F.col("date")), F.lit(False)), "future_in_history"),
        (F.col("first_active").isNull(), "null_first_active"),
        (F.coalesce(F.col("first_active") > F.col("date"), F.lit(False)), "first_after_date"),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in rules]))
    return rows.select("user_id", "date", F.explode(broken).alias("rule"))


def growth_table_audit(spark, data_dir) -> DataFrame:
    """Rule violations of the stored growth rows."""
    return audit(read_growth_snapshot(spark, data_dir))


RESTATEMENT_CUTOFF = dt.datetime(2026, 1, 15)


def restated_rows(events: DataFrame, cutoff, start, end) -> DataFrame:
    """Consistent growth rows that events received at or after ``cutoff`` change.

    Per user with a late event dated on or before ``end``: the rows of the backfill
    over all events from the earliest late day (or ``start``) onwards, with
    ``replaced`` telling whether the backfill over the earlier arrivals already
    had that key.  One aggregate per user computes the old first day, the late
    day and the day set together.
    """
    s, e = check_range(start, end)
    c = ntz_literal(cutoff)
    valid = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        F.col("user_id").cast("string").alias("user_id"),
        F.to_date("event_time").alias("day"),
        (F.col("received_at") >= c).alias("late"),
    )
    day = F.col("day")
    sets = (
        valid.groupBy("user_id")
        .agg(
            F.min(day).alias("first_active"),
            F.min(F.when(~F.col("late"), day)).alias("old_first"),
            F.min(F.when(F.col("late") & (day <= F.lit(e)), day)).alias("late_day"),
            F.array_sort(F.collect_set(F.when(day <= F.lit(e), day))).alias("days"),
        )
        .where(F.col("late_day").isNotNull())
    )
    lo = F.greatest(F.col("late_day"), F.col("first_active"), F.lit(s))
    rows = explode_segments(sets, s, e, lo=lo)
    rows = rows.withColumn("replaced", F.coalesce(F.col("old_first") <= F.col("date"), F.lit(False)))
    return classify_segments(rows, keep=("replaced",)).select(*GROWTH_COLUMNS, "replaced")


def restate_table(table: GrowthTable, restated: DataFrame) -> None:
    """Overwrite only the restated (user_id, date) rows; all other rows stay as stored."""
    rows = restated.select(GROWTH_COLUMNS)
    days = [r[0] for r in rows.select("date").distinct().collect()]
    keep = table.read().where(F.col("date").isin(days)).join(rows.select("user_id", "date"), ["user_id", "date"], "left_anti")
    table.replace_days(keep.unionByName(rows), days)


def late_data_restatement(spark, data_dir, cutoff=RESTATEMENT_CUTOFF, start=START, end=END, table_path=None) -> DataFrame:
    """Rows of the consistent backfill that late arrivals change, marked when they replace a row.

    With ``table_path`` they also overwrite their rows in the growth table stored there;
    every other row stays as it is.
    """
    rows = restated_rows(read_user_events(spark, data_dir), cutoff, start, end)
    if table_path is not None:
        restate_table(GrowthTable(spark, table_path), rows)
    return rows
