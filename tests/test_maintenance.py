"""Erasure and compaction: nothing else is lost, and files end up as promised."""

import datetime as dt

from pyspark.sql import functions as F

from growthlens.plans import maintenance

TABLES = {"user_events": "event_rows", "imported_events": "import_rows", "growth_snapshot": "growth_rows"}


def test_erasure_removes_what_its_receipt_says_and_nothing_twice(spark, sf0001, tmp_dir):
    users = maintenance.users_to_erase(maintenance.read_user_events(spark, sf0001))
    receipt = maintenance.user_erasure(spark, sf0001, users, f"{tmp_dir}/once")
    removed = receipt.agg(*[F.sum(c).alias(c) for c in TABLES.values()]).first()
    for name, column in TABLES.items():
        before, after = (spark.read.parquet(f"{d}/{name}.parquet") for d in (sf0001, f"{tmp_dir}/once"))
        assert before.count() == after.count() + removed[column] and removed[column] > 0
        assert after.select(before.columns).exceptAll(before).count() == 0
    again = maintenance.user_erasure(spark, f"{tmp_dir}/once", users, f"{tmp_dir}/twice")
    assert again.count() == receipt.count()
    assert again.where("event_rows + import_rows + growth_rows > 0").count() == 0


def test_erasure_compares_ids_as_exact_text(spark, sf0001, tmp_dir):
    users = spark.createDataFrame([("007",), ("no such user",), (None,), ("007",)], "user_id string")
    receipt = maintenance.user_erasure(spark, sf0001, users, tmp_dir + "/out")
    assert sorted(map(tuple, receipt.collect())) == [("007", 0, 0, 0), ("no such user", 0, 0, 0)]


def files_of(table, day):
    rows = table.read_day(day).select("user_id", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"))
    found = {}
    for r in rows.orderBy("file", "at").collect():
        found.setdefault(r.file, []).append(r.user_id)
    return found
