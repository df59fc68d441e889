"""Lifecycle reports derived from activity or from growth rows.

The recurring shape is the backfill's: one aggregate per user that reduces the
log to a sorted set of distinct days (or weeks, months), then array expressions
and an explode per user, then a small aggregate per day.  The per-user aggregate
is partial before the shuffle, so an account with a large share of the log costs
one bounded set per map task.  Per-day outputs have one row per calendar day and
are joined to a generated calendar to show days without activity.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import check_range, day_between, month_start, week_start
from growthlens.functions.states import CHURNED, NEW, RESURRECTED, RETAINED
from growthlens.operators.backfill import classify, explode_days, user_day_sets
from growthlens.sources.readers import calendar


def _calendar(spark, start, end, name="date") -> DataFrame:
    return calendar(spark, start, end, name)


def _distinct_days(activity: DataFrame, lo, hi) -> DataFrame:
    """Per user active in [lo, hi]: the sorted distinct days of that range."""
    return (
        activity.where(F.col("user_id").isNotNull() & day_between("day", lo, hi))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("day")).alias("days"))
    )


def gaps_of(days: Column) -> Column:
    """Differences between consecutive elements of a sorted date list."""
    return F.filter(
        F.transform(days, lambda d, i: F.when(i > 0, F.datediff(d, F.get(days, i - 1)))),
        lambda g: g.isNotNull(),
    )


def return_curve(activity: DataFrame, start, end) -> DataFrame:
    """How long users stay away: ``days_away``, ``at_risk``, ``returned``, ``away_share``.

    Every active day begins a wait, which ends with the user's next active day or is
    still open at ``end``.  Of the ``at_risk`` waits of at least ``days_away`` days,
    ``returned`` end on that day; open ones count as long as they have been watched.
    ``away_share`` is the estimated share of waits still going after that day.
    """
    s, e = check_range(start, end)
    days = F.col("days")
    wait = lambda d, i: F.struct(
        F.datediff(F.coalesce(F.get(days, i + 1), F.lit(e)), d).alias("days_away"), F.get(days, i + 1).isNotNull().alias("ended")
    )
    waits = _distinct_days(activity, s, e).select(F.inline(F.transform(days, wait)))
    lengths = waits.groupBy("days_away").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("returned"))
    # From here on there is one row per possible length, at most as many as the range has days.
    every = activity.sparkSession.range(1, (e - s).days + 1).select(F.col("id").cast("int").alias("days_away"))
    filled = every.join(lengths, "days_away", "left").na.fill(0)
    longer = Window.orderBy(F.desc("days_away"))
    at_risk = filled.withColumn("at_risk", F.sum("waits").over(longer)).where("at_risk > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days_away"))
    return at_risk.select("days_away", "at_risk", "returned", away.alias("away_share"))


# -- state breakdowns ----------------------------------------------------------


def state_counts(growth_rows: DataFrame, state_col: str = "daily_active_state") -> DataFrame:
    """Users per date and state, for the states that occur."""
    return (
        growth_rows.groupBy("date", F.col(state_col).alias("state"))
        .agg(F.count(F.lit(1)).alias("users"))
        .select("date", "state", "users")
    )


def growth_balance(growth_rows: DataFrame, start, end) -> DataFrame:
    """Per day: active users, the four flows and the quick ratio (zeros included)."""
    st = F.col("daily_active_state")
    per_day = growth_rows.groupBy("date").agg(
        F.count_if(F.coalesce(F.col("last_active") == F.col("date"), F.lit(False))).alias("active_users"),
        F.count_if(st == NEW).alias("new_users"),
        F.count_if(st == RETAINED).alias("retained_users"),
        F.count_if(st == RESURRECTED).alias("resurrected_users"),
        F.count_if(st == CHURNED).alias("churned_users"),
    )
    cols = ["active_users", "new_users", "retained_users", "resurrected_users", "churned_users"]
    out = _calendar(growth_rows.sparkSession, start, end).join(per_day, "date", "left")
    out = out.select("date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    churned = F.col("churned_users")
    ratio = F.when(churned > 0, (F.col("new_users") + F.col("resurrected_users")) / churned)
    return out.withColumn("quick_ratio", ratio.cast("double"))


def transition_counts(activity: DataFrame, start, end) -> DataFrame:
    """Users per (date, state of the day before, state of the day) over a backfill."""
    s, e = check_range(start, end)
    sets = user_day_sets(activity, s, e)
    lo = F.date_add(F.greatest(F.col("first_active"), F.lit(s)), 1)
    rows = explode_days(sets, s, e, lo=lo).withColumn("_d", F.col("date"))
    before = classify(rows, F.date_sub(F.col("_d"), 1), F.col("first_active"), F.col("days"), keep=("days", "_d"))
    before = before.select("user_id", "first_active", "days", "_d", F.col("daily_active_state").alias("from_state"))
    after = classify(before, F.col("_d"), F.col("first_active"), F.col("days"), keep=("from_state",))
    return (
        after.groupBy("date", "from_state", F.col("daily_active_state").alias("to_state"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


# -- calendar periods ------------------------------------------------------------


def period_accounting(activity: DataFrame, start, end, unit: str = "week") -> DataFrame:
    """Active, new, retained, resurrected and churned users per calendar week or month.

    A user is active in a period with any day in it.  New: first day of any date in
    the period.  Retained: active in the period before too.  Resurrected: active,
    not new, idle in the period before.  Churned: active in the period before, idle
    now.  The period before the first is judged on its own days.
    """
    s, e = check_range(start, end)
    if unit == "week":
        trunc, step, name = week_start, (lambda c: F.date_add(c, 7)), "week_start"
        back = (lambda c: F.date_sub(c, 7))
        first_p = s - dt.timedelta(days=s.weekday())
        last_p = e - dt.timedelta(days=e.weekday())
        lo, hi = first_p - dt.timedelta(days=7), last_p + dt.timedelta(days=6)
    elif unit == "month":
        trunc, step, name = month_start, (lambda c: F.add_months(c, 1)), "month_start"
        back = (lambda c: F.add_months(c, -1))
        first_p = s.replace(day=1)
        last_p = e.replace(day=1)
        lo = (first_p - dt.timedelta(days=1)).replace(day=1)
        hi = (last_p + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    else:
        raise ValueError("unit must be 'week' or 'month'")
    day = F.col("day")
    per_user = (
        activity.where(F.col("user_id").isNotNull() & day.isNotNull())
        .groupBy("user_id")
        .agg(
            trunc(F.min(day)).alias("first_period"),
            F.array_sort(F.collect_set(F.when((day >= F.lit(lo)) & (day <= F.lit(hi)), trunc(day)))).alias("periods"),
        )
    )
    periods = F.col("periods")
    p = F.col("p")
    first, last = F.lit(first_p), F.lit(last_p)
    active = per_user.select(
        F.explode(F.filter(periods, lambda x: x >= first)).alias("p"), "first_period", "periods"
    ).select(
        p,
        F.lit(1).alias("active"),
        (F.col("first_period") == p).cast("int").alias("new"),
        F.array_contains(periods, back(p)).alias("_before"),
    ).select(
        "p",
        "active",
        "new",
        ((F.col("new") == 0) & F.col("_before")).cast("int").alias("retained"),
        ((F.col("new") == 0) & ~F.col("_before")).cast("int").alias("resurrected"),
        F.lit(0).alias("churned"),
    )
    ends = F.filter(
        F.transform(periods, lambda x: step(x)),
        lambda r: ~F.array_contains(periods, r) & (r >= first) & (r <= last),
    )
    churn = per_user.select(F.explode(ends).alias("p")).select(
        "p", *[F.lit(0).alias(c) for c in ("active", "new", "retained", "resurrected")], F.lit(1).alias("churned")
    )
    cols = ["active", "new", "retained", "resurrected", "churned"]
    sums = active.unionByName(churn).groupBy("p").agg(*[F.sum(c).alias(c) for c in cols])
    cal = activity.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS") if unit == "week" else F.expr("INTERVAL 1 MONTH"))).alias("p")
    ).select(F.to_date("p").alias("p"))
    out = cal.join(sums, "p", "left")
    return out.select(
        F.col("p").alias(name), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(f"{c}_users") for c in cols]
    )


# -- trailing windows --------------------------------------------------------------

WINDOWS = {"dau": 1, "wau": 7, "mau": 28}


def rolling_active(activity: DataFrame, start, end, windows: dict = WINDOWS) -> DataFrame:
    """Distinct users with a day in each trailing window ending on each day of [start, end].

    Each active user-day covers the days from itself up to the user's next active
    day or the window's end, whichever comes first; these spans are disjoint per
    user, so each contributes +1 where it starts and -1 after it ends.  The deltas
    are summed per day (a table of at most a few hundred rows) and accumulated
    over a calendar.  Work is linear in user-days, with no per-window distinct
    counts.
    """
    s, e = check_range(start, end)
    reach = max(windows.values()) - 1
    lo = s - dt.timedelta(days=reach)
    per_user = _distinct_days(activity, lo, e)
    days = F.col("days")
    deltas = [_coverage_deltas(days, name, w) for name, w in windows.items()]
    exploded = per_user.select(F.explode(F.flatten(F.concat(*deltas))).alias("x")).select("x.*")
    summed = exploded.where(F.col("pos") <= F.lit(e)).groupBy("w", "pos").agg(F.sum("delta").alias("delta"))
    grid = _calendar(activity.sparkSession, lo, e, "pos").select(
        "pos", F.explode(F.array(*[F.lit(n) for n in windows])).alias("w")
    )
    running = grid.join(summed, ["w", "pos"], "left").withColumn(
        "users",
        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(
            Window.partitionBy("w").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    wide = (
        running.where(F.col("pos") >= F.lit(s))
        .groupBy(F.col("pos").alias("date"))
        .agg(*[F.max(F.when(F.col("w") == n, F.col("users"))).alias(n) for n in windows])
    )
    return wide.select("date", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in windows])


def _coverage_deltas(days: Column, name: str, width: int) -> Column:
    """Per active day: +1 at the day, -1 at the next active day or after ``width`` days."""

    def one(d, i):
        stop = F.date_add(d, width)
        return F.array(
            F.struct(F.lit(name).alias("w"), d.alias("pos"), F.lit(1).alias("delta")),
            F.struct(
                F.lit(name).alias("w"),
                F.least(F.coalesce(F.get(days, i + 1), stop), stop).alias("pos"),
                F.lit(-1).alias("delta"),
            ),
        )

    return F.transform(days, one)


# -- cohorts -----------------------------------------------------------------------


def _same_day(c: Column) -> Column:
    return c


def cohort_retention(activity: DataFrame, start, end, unit: str = "day") -> DataFrame:
    """Users of each signup cohort (first day, or its week) active k days (weeks) later."""
    s, e = check_range(start, end)
    day = F.col("day")
    if unit == "day":
        first_c, last_c = s, e
        bucket = _same_day
        size = 1
        names = ("cohort_date", "day_offset")
    else:
        first_c = s - dt.timedelta(days=s.weekday())
        last_c = e - dt.timedelta(days=e.weekday())
        bucket = week_start
        size = 7
        names = ("cohort_week", "week_offset")
    hi = last_c + dt.timedelta(days=size - 1)
    per_user = (
        activity.where(F.col("user_id").isNotNull() & day.isNotNull())
        .groupBy("user_id")
        .agg(
            bucket(F.min(day)).alias("cohort"),
            F.collect_set(F.when((day >= F.lit(first_c)) & (day <= F.lit(hi)), bucket(day))).alias("buckets"),
        )
        .where((F.col("cohort") >= F.lit(first_c)) & (F.col("cohort") <= F.lit(last_c)))
    )
    active = (
        per_user.select("cohort", F.explode("buckets").alias("b"))
        .where(F.col("b") >= F.col("cohort"))
        .select("cohort", (F.datediff("b", "cohort") / size).cast("int").alias("k"))
        .groupBy("cohort", "k")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Every member is active at offset 0, so that count is the cohort's size.
    counts = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("k", "active_users"))).alias("counts"))
    grid = counts.select(
        "cohort", "counts",
        F.explode(F.sequence(F.lit(0), (F.datediff(F.lit(last_c), F.col("cohort")) / size).cast("int"))).alias("k"),
    )
    out = grid.select(
        F.col("cohort").alias(names[0]),
        F.col("k").alias(names[1]),
        F.try_element_at("counts", F.lit(0)).alias("cohort_size"),
        F.coalesce(F.try_element_at("counts", F.col("k")), F.lit(0)).cast("bigint").alias("active_users"),
    )
    return out.withColumn("retention", (F.col("active_users") / F.col("cohort_size")).cast("double"))


# -- per-user profiles --------------------------------------------------------------


def gap_histogram(activity: DataFrame, start, end) -> DataFrame:
    """Occurrences and users per gap between consecutive active days in [start, end]."""
    per_user = _distinct_days(activity, *check_range(start, end)).select("user_id", gaps_of(F.col("days")).alias("gaps"))
    per_gap = per_user.select(F.explode(F.array_distinct("gaps")).alias("gap_days"), "gaps").select(
        "gap_days", F.size(F.filter("gaps", lambda g: g == F.col("gap_days"))).alias("n")
    )
    return per_gap.groupBy("gap_days").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("users")
    )


def activity_summary(events: DataFrame, start, end) -> DataFrame:
    """One profile row per user active in [start, end]."""
    s, e = check_range(start, end)
    rows = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        F.col("user_id").cast("string").alias("user_id"), F.to_date("event_time").alias("day"), "event_id"
    )
    day = F.col("day")
    in_range = (day >= F.lit(s)) & (day <= F.lit(e))
    days_part = rows.groupBy("user_id").agg(
        F.min(day).alias("first_active"),
        F.max(F.when(day <= F.lit(e), day)).alias("last_active"),
        F.array_sort(F.collect_set(F.when(in_range, day))).alias("days"),
    )
    events_part = (
        rows.where(in_range & F.col("event_id").isNotNull())
        .select("user_id", "event_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    prof = days_part.where(F.size("days") > 0).withColumn("_gaps", gaps_of(F.col("days")))
    return prof.join(events_part, "user_id", "left").select(
        "user_id",
        "first_active",
        "last_active",
        F.size("days").cast("bigint").alias("active_days"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.array_max("_gaps").cast("int").alias("longest_gap"),
        F.size(F.filter("_gaps", lambda g: g > 1)).cast("bigint").alias("returns"),
    )


def streaks(activity: DataFrame, start, end) -> DataFrame:
    """Longest run of consecutive active days per user, its first day, and the run ending on ``end``."""
    s, e = check_range(start, end)
    per_user = _distinct_days(activity, s, e)
    init = F.struct(
        F.lit(None).cast("date").alias("prev"),
        F.lit(0).alias("cur"),
        F.lit(None).cast("date").alias("cur_start"),
        F.lit(0).alias("best"),
        F.lit(None).cast("date").alias("best_start"),
    )

    def merge(acc, d):
        cont = F.coalesce(acc["prev"] == F.date_sub(d, 1), F.lit(False))
        cur = F.when(cont, acc["cur"] + 1).otherwise(F.lit(1))
        cur_start = F.when(cont, acc["cur_start"]).otherwise(d)
        better = cur > acc["best"]
        return F.struct(
            d.alias("prev"),
            cur.alias("cur"),
            cur_start.alias("cur_start"),
            F.when(better, cur).otherwise(acc["best"]).alias("best"),
            F.when(better, cur_start).otherwise(acc["best_start"]).alias("best_start"),
        )

    folded = per_user.select("user_id", F.aggregate("days", init, merge).alias("r"))
    return folded.select(
        "user_id",
        F.col("r.best").cast("int").alias("longest_streak"),
        F.col("r.best_start").alias("streak_start"),
        F.when(F.col("r.prev") == F.lit(e), F.col("r.cur")).otherwise(F.lit(0)).cast("int").alias("current_streak"),
    )


def top_users(events: DataFrame, start, end, k: int = 20) -> DataFrame:
    """The k users with the most distinct events in [start, end]; ties by numeric id.

    Distinct (user, event) pairs are shuffled on both columns, so a heavy account
    spreads over all tasks; the final top-k is a per-partition top-k merged once.
    """
    s, e = check_range(start, end)
    counted = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("event_id").isNotNull())
        .where((F.to_date("event_time") >= F.lit(s)) & (F.to_date("event_time") <= F.lit(e)))
        .select("user_id", "event_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    top = counted.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), F.col("user_id").cast("string").alias("user_id"), "events")


def platform_users(events: DataFrame, start, end) -> DataFrame:
    """Distinct users per day and stored platform value (NULL is its own group)."""
    s, e = check_range(start, end)
    day = F.to_date("event_time")
    return (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .where((day >= F.lit(s)) & (day <= F.lit(e)))
        .select(day.alias("date"), "platform", "user_id")
        .distinct()
        .groupBy("date", "platform")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def event_name_activity(events: DataFrame, start, end) -> DataFrame:
    """Distinct events and users per day and normalised event name.

    Event ids and user ids are made distinct by tasks of their own, so none holds both.
    """
    from growthlens.functions.columns import event_kind

    s, e = check_range(start, end)
    day = F.to_date("event_time")
    rows = (
        events.where(F.col("event_time").isNotNull())
        .where((day >= F.lit(s)) & (day <= F.lit(e)))
        .select(day.alias("date"), event_kind("event_name").alias("event_name"), "event_id", "user_id")
    )
    event_ids = rows.select("date", "event_name", F.col("event_id").alias("event"), F.lit(None).cast(events.schema["user_id"].dataType).alias("user"))
    user_ids = rows.select("date", "event_name", F.lit(None).cast(events.schema["event_id"].dataType).alias("event"), F.col("user_id").alias("user"))
    ids = event_ids.distinct().unionByName(user_ids.distinct())
    return ids.groupBy("date", "event_name").agg(F.count("event").alias("events"), F.count("user").alias("users"))
