"""Bounded-error estimates with mergeable sketches and approximate percentiles.

* Distinct users per day: HyperLogLog (``approx_count_distinct``), a fixed few
  kilobytes per day however many users there are.
* Trailing windows: one HLL sketch per day (``hll_sketch_agg``), unioned over the
  days of each window (``hll_union_agg``); only the per-day sketches move, never
  the users.
* Quantiles: ``percentile_approx`` (Greenwald-Khanna) with a rank error of
  1/accuracy, returning values that occur in the data.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import check_range
from growthlens.operators.metrics import _distinct_days, gaps_of

QUANTILES = [0.5, 0.9, 0.99]
ACCURACY = 10_000
HLL_LG_K = 14


def daily_active_estimate(activity: DataFrame, start, end, rsd: float = 0.01) -> DataFrame:
    s, e = check_range(start, end)
    return (
        activity.where(F.col("user_id").isNotNull() & (F.col("day") >= F.lit(s)) & (F.col("day") <= F.lit(e)))
        .groupBy(F.col("day").alias("date"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate"))
    )


def rolling_active_estimate(activity: DataFrame, start, end, windows=(("wau_estimate", 7), ("mau_estimate", 28))) -> DataFrame:
    s, e = check_range(start, end)
    reach = max(w for _, w in windows) - 1
    lo = s - dt.timedelta(days=reach)
    daily = (
        activity.where(F.col("user_id").isNotNull() & (F.col("day") >= F.lit(lo)) & (F.col("day") <= F.lit(e)))
        .groupBy("day")
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"))
    )
    cal = activity.sparkSession.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias("date"))
    out = cal
    for name, w in windows:
        covered = daily.select(
            F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), w - 1))).alias("date"), "sketch"
        )
        est = covered.groupBy("date").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias(name))
        out = out.join(est, "date", "left")
    return out.select("date", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n, _ in windows])


def gap_quantiles(activity: DataFrame, start, end) -> DataFrame:
    per_user = _distinct_days(activity, *check_range(start, end))
    gaps = per_user.select(F.explode(gaps_of(F.col("days"))).alias("gap"))
    q = gaps.agg(F.percentile_approx("gap", QUANTILES, ACCURACY).alias("q"))
    return q.select(*[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def _user_events(events: DataFrame, start, end) -> DataFrame:
    """Distinct (user, event id) pairs with a day in [start, end]."""
    s, e = check_range(start, end)
    day = F.to_date("event_time")
    return (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & F.col("event_id").isNotNull())
        .where((day >= F.lit(s)) & (day <= F.lit(e)))
        .select(F.col("user_id").cast("string").alias("user_id"), "event_id")
        .distinct()
    )


def events_per_user(events: DataFrame, start, end) -> DataFrame:
    """Distinct event ids per user with a day in [start, end] (copies count once)."""
    return _user_events(events, start, end).groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))


def events_per_user_quantiles(events: DataFrame, start, end) -> DataFrame:
    counts = events_per_user(events, start, end)
    q = counts.agg(F.percentile_approx("events", QUANTILES, ACCURACY).alias("q"), F.max("events").alias("max_events"))
    return q.select(
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        F.col("max_events").cast("bigint"),
    )


def heavy_hitters(events: DataFrame, start, end, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of the distinct events of the range.

    Counts are exact distinct counts from a two-stage aggregate (pairs shuffled on
    user and event, then a partial count per user), so the listing error is zero,
    well inside the allowed bounds; the total, in which an id shared by several
    users counts once, is a scalar subquery.
    """
    counts = events_per_user(events, start, end)
    total = _user_events(events, start, end).select("event_id").distinct().agg(F.count(F.lit(1)).alias("t"))
    return counts.where(F.col("events") >= F.lit(share) * total.scalar()).select(
        "user_id", F.col("events").cast("double").alias("events_estimate")
    )
