"""Backfill: classify every user on every day of a range in one pass.

Shape of the plan (one scan, one shuffle, no join):

1. group the activity by user, taking the first day over all history and the
   sorted set of active days that matter (those in the range, or all days up to
   the end in the consistent mode).  Partial aggregation runs before the shuffle,
   so even an account holding a large share of the log sends at most one small
   set of days per map task;
2. explode each user's days from ``max(first_active, start)`` to ``end``;
3. derive every output column from the day and the user's sorted set with array
   expressions, so no window sort is needed.

``as_written`` reproduces the classic backfill: activity before ``start`` fixes
only ``first_active``.  ``consistent`` lets all history count, which makes a
backfill followed by consistent daily steps equal one longer backfill.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import check_range
from growthlens.functions.states import daily_state, weekly_state
from growthlens.schema import GROWTH_COLUMNS

MODES = ("as_written", "consistent")


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return mode


def user_day_sets(activity: DataFrame, start, end, mode: str = "as_written") -> DataFrame:
    """Per user: ``first_active`` (any date) and ``days``, the sorted distinct days that count.

    Users first seen after ``end`` are dropped.  Rows with a NULL user or day are
    ignored.
    """
    s, e = check_range(start, end)
    check_mode(mode)
    day = F.col("day")
    in_scope = (day >= F.lit(s)) & (day <= F.lit(e)) if mode == "as_written" else day <= F.lit(e)
    return (
        activity.where(F.col("user_id").isNotNull() & day.isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(day).alias("first_active"),
            F.array_sort(F.collect_set(F.when(in_scope, day))).alias("days"),
        )
        .where(F.col("first_active") <= F.lit(e))
    )


def days_up_to(days: Column, date: Column) -> Column:
    """Elements of the sorted ``days`` on or before ``date`` (still sorted)."""
    return F.filter(days, lambda d: d <= date)


def classify(df: DataFrame, date: Column, first_active: Column, days: Column, keep: tuple = ()) -> DataFrame:
    """Add the seven growth-table columns of each user on ``date`` from its sorted day set.

    Staged in three projections so that the list filter runs once per row instead
    of being inlined into every column that uses it.  Columns named in ``keep``
    are carried to the end.
    """
    extra = [F.col(c) for c in keep]
    staged = df.select(
        *extra,
        F.col("user_id"),
        first_active.alias("_first"),
        date.alias("_date"),
        days_up_to(days, date).alias("_upto"),
    )
    upto, d = F.col("_upto"), F.col("_date")
    n = F.size(upto)
    staged = staged.select(
        *extra,
        "user_id",
        "_first", "_date", "_upto", F.get(upto, n - 1).alias("_last"), F.get(upto, n - 2).alias("_before")
    )
    last = F.col("_last")
    active = F.coalesce(last == d, F.lit(False))
    prev_active = F.when(active, F.col("_before")).otherwise(last)
    gap = F.datediff(d, prev_active)
    is_first = F.coalesce(d == F.col("_first"), F.lit(False))
    return staged.select(
        F.col("user_id"),
        F.col("_first").alias("first_active"),
        last.alias("last_active"),
        daily_state(is_first, active, gap).alias("daily_active_state"),
        weekly_state(is_first, active, gap).alias("weekly_active_state"),
        upto.alias("dates_active"),
        d.alias("date"),
        *extra,
    )


def explode_days(sets: DataFrame, start, end, lo: Column | None = None) -> DataFrame:
    """One row per user and day from ``lo`` (default ``max(first_active, start)``) to ``end``."""
    s, e = check_range(start, end)
    low = F.greatest(F.col("first_active"), F.lit(s)) if lo is None else lo
    return sets.where(low <= F.lit(e)).withColumn("date", F.explode(F.sequence(low, F.lit(e))))


def explode_segments(sets: DataFrame, start, end, lo: Column | None = None, after: tuple[int, ...] | None = None) -> DataFrame:
    """One row per user and day from ``lo`` (default ``max(first_active, start)``) to ``end``,
    tagged with ``_idx``, the position in ``days`` of the latest active day on or before it.

    The days between two active days share that position, so the panel is built
    segment by segment: one segment per active day (from it to the day before the
    next one) plus, when the panel starts before the first active day, a leading
    segment with position -1.  Segments are clipped to [lo, end] and exploded into
    days.  No per-row search over the day list is needed afterwards, so every
    column is a plain array slice or index.

    With ``after`` a segment gives only its first day and the days that come these
    numbers of days after its active day.
    """
    s, e = check_range(start, end)
    low = F.greatest(F.col("first_active"), F.lit(s)) if lo is None else lo
    days = F.col("days")
    segs = F.transform(
        days,
        lambda d, i: F.struct(
            i.alias("idx"),
            d.alias("seg_lo"),
            F.coalesce(F.date_sub(F.get(days, i + 1), 1), F.lit(e)).alias("seg_hi"),
        ),
    )
    lead = F.struct(
        F.lit(-1).alias("idx"),
        F.col("_lo").alias("seg_lo"),
        F.coalesce(F.date_sub(F.get(days, 0), 1), F.lit(e)).alias("seg_hi"),
    )
    clipped = F.filter(
        F.transform(
            F.concat(F.array(lead), segs),
            lambda g: F.struct(
                g["idx"].alias("idx"),
                F.greatest(g["seg_lo"], F.col("_lo")).alias("seg_lo"),
                F.least(g["seg_hi"], F.lit(e)).alias("seg_hi"),
            ),
        ),
        lambda g: g["seg_lo"] <= g["seg_hi"],
    )
    staged = sets.withColumn("_lo", low).where(F.col("_lo") <= F.lit(e))
    per_seg = staged.withColumn("_seg", F.explode(clipped))
    seg_lo, seg_hi = F.col("_seg.seg_lo"), F.col("_seg.seg_hi")
    if after is None:
        dates = F.sequence(seg_lo, seg_hi)
    else:
        later = F.array(*[F.date_add(F.get(days, F.col("_seg.idx")), n) for n in after])
        dates = F.array_distinct(F.array_append(F.filter(later, lambda d: d.between(seg_lo, seg_hi)), seg_lo))
    return per_seg.withColumn("_idx", F.col("_seg.idx")).withColumn("date", F.explode(dates)).drop("_seg", "_lo")


def classify_segments(panel: DataFrame, keep: tuple = ()) -> DataFrame:
    """The seven growth columns of rows from ``explode_segments`` (see ``classify``)."""
    days, idx, d = F.col("days"), F.col("_idx"), F.col("date")
    last = F.get(days, idx)
    active = F.coalesce(last == d, F.lit(False))
    prev_active = F.when(active, F.get(days, idx - 1)).otherwise(last)
    gap = F.datediff(d, prev_active)
    is_first = F.coalesce(d == F.col("first_active"), F.lit(False))
    return panel.select(
        F.col("user_id"),
        F.col("first_active"),
        last.alias("last_active"),
        daily_state(is_first, active, gap).alias("daily_active_state"),
        weekly_state(is_first, active, gap).alias("weekly_active_state"),
        F.slice(days, 1, idx + 1).alias("dates_active"),
        d.alias("date"),
        *[F.col(c) for c in keep],
    )


def backfill(activity: DataFrame, start, end, mode: str = "as_written") -> DataFrame:
    """Growth rows for every user and every day of [start, end]."""
    sets = user_day_sets(activity, start, end, mode)
    return classify_segments(explode_segments(sets, start, end))


def backfill_on(activity: DataFrame, start, day, mode: str = "as_written") -> DataFrame:
    """Only the rows of ``day`` of a backfill over [start, day], without exploding the range."""
    s, d = check_range(start, day)
    sets = user_day_sets(activity, s, d, mode)
    return classify(sets, F.lit(d), F.col("first_active"), F.col("days")).select(GROWTH_COLUMNS)
