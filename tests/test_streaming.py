"""Streaming jobs on small made-up arrival files: redeliveries, restarts, day closing and late rows."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from growthlens.schema import IMPORTED_EVENTS_SCHEMA, USER_EVENTS_SCHEMA
from growthlens.session import work_dir
from growthlens.streaming import daily_activity
from growthlens.streaming.daily_activity import run_daily_activity
from growthlens.streaming.import_validation import run_import_validation

T = dt.datetime


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def ev(eid, user, et, ra, name="app_open"):
    return (eid, user, et, name, "ios", ra, None)


def test_redelivered_copies_count_once_across_batches_and_restarts(spark, tmp_dir):
    src, state = f"{tmp_dir}/in", f"{tmp_dir}/state"
    land(spark, [ev(1, 7, T(2025, 11, 1, 9), T(2025, 11, 1, 9)), ev(2, 7, T(2025, 11, 1, 10), T(2025, 11, 1, 10))], USER_EVENTS_SCHEMA, src)
    first = run_daily_activity(spark, src, state, f"{state}/out", files_per_batch=1)
    assert [(r.user_id, r.events) for r in first.collect()] == [("7", 2)]
    # a later file redelivers event 1 and adds a new event and an anonymous row
    land(spark, [ev(1, 7, T(2025, 11, 1, 9), T(2025, 11, 2, 9)), ev(3, 7, T(2025, 11, 2, 8), T(2025, 11, 2, 9)), ev(4, None, T(2025, 11, 2, 8), T(2025, 11, 2, 9))], USER_EVENTS_SCHEMA, src)
    out = run_daily_activity(spark, src, state, f"{state}/out", files_per_batch=1)
    assert sorted((r.user_id, r.date, r.events) for r in out.collect()) == [
        ("7", dt.date(2025, 11, 1), 2),
        ("7", dt.date(2025, 11, 2), 1),
    ]
    again = run_daily_activity(spark, src, state, f"{state}/out", files_per_batch=1)
    assert again.count() == 2


def test_reloaded_legacy_file_adds_nothing(spark, tmp_dir):
    src, state = f"{tmp_dir}/in", f"{tmp_dir}/state"
    lines = [("f", 1, "7", "2025-11-01 10:00:00", "x", None), ("f", 2, "", "2025-11-01", "x", None)]
    land(spark, lines, IMPORTED_EVENTS_SCHEMA, src)
    land(spark, lines, IMPORTED_EVENTS_SCHEMA, src)
    out = run_import_validation(spark, src, state)
    assert sorted((r.line_no, r.reason) for r in out.collect()) == [(1, None), (2, "missing_user")]


def one_file_batch(spark, folder):
    """A made-up batch in one file, which one task reads whole."""
    day = F.lit("2025-11-01 09:00:00").cast("timestamp_ntz")
    rows = spark.range(2000).coalesce(1).select(F.col("id").alias("event_id"), (F.col("id") % 500).alias("user_id"), day.alias("event_time"), day.alias("received_at"))
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def largest_share(rows):
    held = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(held) / sum(held)


def test_rows_of_one_large_file_are_counted_by_several_tasks(spark, tmp_dir, monkeypatch):
    shares = []
    monkeypatch.setattr(daily_activity, "_apply", lambda _spark, rows, *_: shares.append(largest_share(rows)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        daily_activity.apply_batch(spark, one_file_batch(spark, f"{tmp_dir}/in"), f"{tmp_dir}/state", f"{tmp_dir}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(shares) == 1 and shares[0] < 0.5


def staged_copies(spark):
    return set(Path(work_dir(spark)).glob("stage-*"))
