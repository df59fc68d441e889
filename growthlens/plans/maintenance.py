"""Upkeep of stored data: erasing users who ask for it, and compacting the growth table."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.functions.columns import user_text
from growthlens.operators.activity import event_activity
from growthlens.operators.backfill import backfill
from growthlens.plans.growth import END, START
from growthlens.session import fresh_dir
from growthlens.sources.growth_table import GrowthTable
from growthlens.sources.readers import read_growth_snapshot, read_imported_events, read_user_events


def without_users(rows: DataFrame, user: Column, erased: DataFrame) -> DataFrame:
    """``rows`` without those of the erased users; rows that name no user stay."""
    return rows.join(erased.select(F.col("user_id").alias("_erased")), user == F.col("_erased"), "left_anti")


def rows_per_user(rows: DataFrame, user: Column, name: str) -> DataFrame:
    return rows.groupBy(user.alias("user_id")).agg(F.count(F.lit(1)).alias(name))


def users_to_erase(events: DataFrame) -> DataFrame:
    """Stand-in for a list of requests: users whose id is a multiple of 20."""
    return events.where(F.col("user_id") % 20 == 0).select(F.col("user_id").cast("string").alias("user_id"))


def user_erasure(spark: SparkSession, data_dir, users: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the log, the legacy export and the growth table without some users; return a receipt.

    ``users`` has their ids as text in ``user_id`` and defaults to ``users_to_erase``.  Ids are
    compared as exact text; those of the legacy export without surrounding blanks and tabs.
    The new tables are written below ``out_dir`` as ``user_events``, ``imported_events`` and
    ``growth_snapshot`` (by date), each with the ending ``.parquet``, so the folder can be read
    like the one they came from; the old ones are left to the caller to remove.  The receipt
    has one row per id with the rows removed from each table, 0 where there were none.
    """
    events, imports, growth = read_user_events(spark, data_dir), read_imported_events(spark, data_dir), read_growth_snapshot(spark, data_dir)
    out = out_dir or fresh_dir(spark, "erasure")
    wanted = (users_to_erase(events) if users is None else users).select("user_id").where(F.col("user_id").isNotNull()).distinct()
    wanted.write.parquet(f"{out}/_erased")
    wanted = receipt = spark.read.schema("user_id string").parquet(f"{out}/_erased")
    parts = [
        ("user_events", events, user_text("user_id"), "event_rows", None),
        ("imported_events", imports, F.btrim("user_ref", F.lit(" \t")), "import_rows", None),
        ("growth_snapshot", growth, F.col("user_id"), "growth_rows", "date"),
    ]
    for name, rows, user, column, by in parts:
        kept = without_users(rows, user, wanted)
        writer = kept.write if by is None else kept.repartition(by).sortWithinPartitions(by, "user_id").write.partitionBy(by)
        writer.parquet(f"{out}/{name}.parquet")
        receipt = receipt.join(rows_per_user(rows, user, column), "user_id", "left")
    return receipt.na.fill(0)


def growth_table_compaction(
    spark: SparkSession, data_dir, start=dt.date(2025, 10, 30), end=dt.date(2025, 12, 31), table_path: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the stored rows and the backfill after them in several appends, then compact [start, end].

    Returns the whole table.  Each append leaves files of its own in every date; compacted
    dates have fewer, each sorted by user, and no row of the table changes.
    """
    table = GrowthTable.create(spark, table_path or fresh_dir(spark, "growth-compaction"))
    rows = read_growth_snapshot(spark, data_dir).where(F.col("date") < F.lit(START))
    rows = rows.unionByName(backfill(event_activity(read_user_events(spark, data_dir)), START, END))
    rows = rows.withColumn("_batch", F.pmod(F.xxhash64("user_id"), F.lit(batches)))
    folder = fresh_dir(spark, "growth-batches")
    rows.write.partitionBy("_batch").parquet(folder)
    for batch in range(batches):
        table.append(spark.read.schema(rows.schema).parquet(folder).where(F.col("_batch") == batch), stage=False)
    table.compact(start, end)
    return table.read()
