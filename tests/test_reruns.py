"""Stored outputs: running a job again changes nothing, and a stored day is never stepped into."""

import datetime as dt

import pytest

from growthlens.operators.activity import event_activity
from growthlens.plans import growth, quality

def test_invalid_legacy_lines_are_quarantined_once(spark, sf0001, tmp_dir):
    for job in (growth.growth_backfill_imported, growth.growth_backfill_combined, growth.growth_backfill_combined):
        job(spark, sf0001, quarantine_path=f"{tmp_dir}/invalid")
        kept = spark.read.parquet(f"{tmp_dir}/invalid")
        assert kept.count() == kept.select("source_file", "line_no").distinct().count() > 0


JOBS = {
    "event_ingest": ("clean_path", "quarantine_path"),
    "late_event_capture": ("table_path",),
    "clock_anomalies": ("quarantine_path",),
    "import_validation": ("valid_path", "quarantine_path"),
}


@pytest.mark.parametrize("name", JOBS)
def test_a_second_run_adds_nothing(spark, sf0001, tmp_dir, name):
    paths = {p: f"{tmp_dir}/{p}" for p in JOBS[name]}
    counts = []
    for _ in range(2):
        getattr(quality, name)(spark, sf0001, **paths)
        counts.append([spark.read.parquet(p).count() for p in paths.values()])
    assert counts[0] == counts[1] and sum(counts[0]) > 0


def test_day_by_day_replay_equals_one_block(spark, sf0001):
    end = dt.date(2025, 11, 4)
    one = {tuple(map(str, r)) for r in growth.growth_replay(spark, sf0001, end=end).collect()}
    block = {tuple(map(str, r)) for r in growth.growth_replay(spark, sf0001, end=end, days_per_commit=4).collect()}
    assert one == block and len(one) > 100
