"""The command line lists the jobs and runs one of them."""

from growthlens.__main__ import jobs, main, parse_value


def test_parses_parameters_by_their_defaults():
    import datetime as dt

    from growthlens.plans import growth, tables
    from growthlens.plans.quality import clock_anomalies

    assert parse_value(growth.growth_backfill, "end", "2025-11-30") == dt.date(2025, 11, 30)
    assert parse_value(growth.growth_backfill, "replace", "true") is True
    assert parse_value(clock_anomalies, "max_delay_days", "7") == 7
    assert parse_value(tables.user_history, "user_id", "042") == "042"

def test_runs_a_job_to_parquet(spark, sf0001, tmp_dir):
    out = f"{tmp_dir}/balance"
    assert main(["growth_balance", sf0001, "--set", "end=2025-11-05", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
