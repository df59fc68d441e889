"""The user-day panel and its running columns, as separate public operators.

These are the stages of a backfill, exposed one by one: the dense panel of
user-days, the panel marked with events, one row per user-day, and the running
last-active day and active-day list.  All start from one per-user aggregate, so
each is one shuffle; only the event-level panel deals its rows out once more.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import check_range
from growthlens.operators.backfill import days_up_to, explode_days, user_day_sets

# The most events of one user-day that a task writes out in one go.
PIECE = 10_000


def user_days(activity: DataFrame, start, end) -> DataFrame:
    """(user_id, first_active, date) for each day from max(first_active, start) to end."""
    sets = user_day_sets(activity, start, end)
    return explode_days(sets, start, end).select("user_id", "first_active", "date")


def _marked(activity: DataFrame, start, end) -> DataFrame:
    sets = user_day_sets(activity, start, end)
    return explode_days(sets, start, end).withColumn(
        "event_date", F.when(F.array_contains("days", F.col("date")), F.col("date"))
    )


def dedupe_user_days(activity: DataFrame, start, end) -> DataFrame:
    """One row per panel user-day; ``event_date`` is the date when the user was active, else NULL."""
    return _marked(activity, start, end).select("user_id", "first_active", "date", "event_date")


def activity_panel(activity: DataFrame, start, end, piece: int = PIECE) -> DataFrame:
    """The panel with one row per event on each active user-day and one NULL row per idle day.

    Events are counted per user-day before they are shuffled and written out again at the
    very end.  Up to there a user-day is one row, however many events it has.  Counts
    above ``piece`` are divided, and the pieces go to different tasks, so no task ever
    writes out or receives all events of a heavy account's day.
    """
    s, e = check_range(start, end)
    counted = (
        activity.where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    in_range = F.col("day").between(F.lit(s), F.lit(e))
    per_user = counted.groupBy("user_id").agg(
        F.min("day").alias("first_active"),
        F.map_from_entries(F.collect_list(F.when(in_range, F.struct("day", "events")))).alias("busy"),
    )
    panel = explode_days(per_user, s, e).withColumn("events", F.try_element_at("busy", F.col("date")))
    pieces = F.sequence(F.lit(0).cast("bigint"), F.floor((F.coalesce("events", F.lit(1)) - 1) / piece))
    dealt = panel.select("user_id", "first_active", "date", "events", F.explode(pieces).alias("piece")).repartition("user_id", "date", "piece")
    held = F.least(F.coalesce("events", F.lit(1)) - F.col("piece") * piece, F.lit(piece)).cast("int")
    written = dealt.withColumn("_row", F.explode(F.array_repeat(F.lit(True), held)))
    return written.select("user_id", "first_active", "date", F.when(F.col("events").isNotNull(), F.col("date")).alias("event_date"))


def running_last_active(activity: DataFrame, start, end) -> DataFrame:
    """Latest active day on or before each panel day, and the previous day's value."""
    m = _marked(activity, start, end)
    upto = days_up_to(F.col("days"), F.col("date"))
    n = F.size(upto)
    last = F.get(upto, n - 1)
    prev = F.when(F.col("event_date").isNotNull(), F.get(upto, n - 2)).otherwise(last)
    return m.select("user_id", "date", last.alias("last_active"), prev.alias("prev_active"))


def running_dates_active(activity: DataFrame, start, end) -> DataFrame:
    """All active days of the range up to each panel day, oldest first ([] when none)."""
    m = _marked(activity, start, end)
    return m.select("user_id", "date", days_up_to(F.col("days"), F.col("date")).alias("dates_active"))


def running_by_window(deduped: DataFrame) -> DataFrame:
    """Running columns of a deduplicated panel computed with window functions.

    The second route to the backfill's running columns: ``max`` over a running
    frame for the last active day, ``lag`` of it for the previous one, and a sorted
    running ``collect_list`` for the list.  All three share one partitioning and
    ordering, so Spark plans a single exchange and sort for them.  The set-based
    operators above avoid that sort; this form suits panels that arrive already
    materialised, one row per user-day.
    """
    w = Window.partitionBy("user_id").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_last = deduped.withColumn("last_active", F.max("event_date").over(running)).withColumn(
        "dates_active", F.sort_array(F.collect_list("event_date").over(running))
    )
    return with_last.withColumn("prev_active", F.lag("last_active").over(w))


def classify_panel(running: DataFrame) -> DataFrame:
    """Growth rows from a panel with running columns (the backfill's rules)."""
    from growthlens.functions.states import daily_state, weekly_state

    active = F.col("event_date").isNotNull()
    gap = F.datediff(F.col("date"), F.col("prev_active"))
    is_first = F.col("date") == F.col("first_active")
    return running.select(
        "user_id",
        "first_active",
        "last_active",
        daily_state(is_first, active, gap).alias("daily_active_state"),
        weekly_state(is_first, active, gap).alias("weekly_active_state"),
        "dates_active",
        "date",
    )
