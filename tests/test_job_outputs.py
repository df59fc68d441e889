"""Jobs that store their results: growth table writes, quarantines and partitioned outputs."""

import pytest
from pyspark.sql import functions as F

from growthlens.plans import growth, quality


def test_ingest_and_validation_store_both_sides(spark, sf0001, tmp_dir):
    clean = quality.event_ingest(spark, sf0001, f"{tmp_dir}/clean", f"{tmp_dir}/rejected")
    rejected = spark.read.parquet(f"{tmp_dir}/rejected")
    assert clean.count() == quality.event_ingest(spark, sf0001).count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {"null_user", "null_time"}
    assert any("/activity_date=" in f for f in spark.read.parquet(f"{tmp_dir}/clean").inputFiles())
    validated = quality.import_validation(spark, sf0001, f"{tmp_dir}/valid", f"{tmp_dir}/quarantine")
    assert spark.read.parquet(f"{tmp_dir}/valid").count() + spark.read.parquet(f"{tmp_dir}/quarantine").count() == validated.count()


def test_quarantine_and_late_tables(spark, sf0001, tmp_dir):
    flagged = quality.clock_anomalies(spark, sf0001, quarantine_path=f"{tmp_dir}/anomalies")
    assert flagged.count() == quality.clock_anomalies(spark, sf0001).count()
    late = quality.late_event_capture(spark, sf0001, table_path=f"{tmp_dir}/late")
    assert late.count() == quality.late_event_capture(spark, sf0001).count()


def test_backfill_rerun_replaces_only_its_range(spark, sf0001, tmp_dir):
    path = f"{tmp_dir}/growth"
    growth.growth_backfill(spark, sf0001, end="2025-11-10", table_path=path)
    before = spark.read.parquet(path).where(F.col("date") < F.lit("2025-11-05").cast("date")).count()
    again = growth.growth_backfill(spark, sf0001, start="2025-11-05", end="2025-11-10", table_path=path, replace=True)
    fresh = growth.growth_backfill(spark, sf0001, start="2025-11-05", end="2025-11-10")
    assert spark.read.parquet(path).where(F.col("date") < F.lit("2025-11-05").cast("date")).count() == before
    assert again.where(F.col("date") >= F.lit("2025-11-05").cast("date")).count() == fresh.count()
