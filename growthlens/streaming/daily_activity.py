"""Per-user daily event counts maintained from the arriving log, redeliveries counted once.

State: ``seen`` holds every distinct (user, day, event id) accepted so far,
partitioned by day.  Each micro-batch

1. keeps rows with a user and a time and removes copies within the batch;
2. anti-joins them with ``seen`` for the batch's days only (partition pruning),
   and appends what is new;
3. recomputes the counts of the batch's days from ``seen`` and overwrites those
   date partitions of the output (an upsert by (user_id, date)).

Step 3 derives counts from ``seen`` rather than adding to them, so replaying a
batch after a crash at any point gives the same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.schema import USER_EVENTS_SCHEMA
from growthlens.streaming.common import file_stream, read_or_empty, run_available

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


def apply_batch(spark: SparkSession, batch: DataFrame, state_dir: str, output_path: str) -> None:
    # These rows are read several times below; keep them cached for the batch's duration.
    # Removing copies deals them out evenly, however few of the landed files hold most rows.
    rows = (
        batch.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select(F.col("user_id").cast("string").alias("user_id"), "event_id", F.to_date("event_time").alias("day"))
        .distinct()
        .persist()
    )
    try:
        _apply(spark, rows, state_dir, output_path)
    finally:
        rows.unpersist()


def _apply(spark: SparkSession, rows: DataFrame, state_dir: str, output_path: str) -> None:
    seen_path = f"{state_dir}/seen"
    days = [r[0] for r in rows.select("day").distinct().collect()]
    if not days:
        return
    seen = read_or_empty(spark, seen_path, SEEN_SCHEMA).where(F.col("day").isin(days))
    fresh = rows.join(seen, ["user_id", "event_id", "day"], "left_anti")
    fresh.write.mode("append").partitionBy("day").parquet(seen_path)
    counts = (
        spark.read.schema(SEEN_SCHEMA)
        .parquet(seen_path)
        .where(F.col("day").isin(days))
        .groupBy("user_id", F.col("day").alias("date"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    (
        counts.select("user_id", "events", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(output_path)
    )


def run_daily_activity(
    spark: SparkSession, source_dir: str, state_dir: str, output_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process all landed files (resuming from the checkpoint) and return the counts table."""
    stream = file_stream(spark, source_dir, USER_EVENTS_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, _id: apply_batch(spark, df, state_dir, output_path))
    run_available(writer, f"{state_dir}/checkpoint")
    return read_or_empty(spark, output_path, COUNTS_SCHEMA).select("user_id", "date", "events")
