"""Live daily active users per event-time day, with a watermark.

The stream passes on each user's first event of a day as it arrives, and a day's count
is the number of users passed on so far, so it can be read at any moment, for the
current day too.  Events that arrive too late are dropped.  Keys are forgotten once the
watermark over arrival times passes them; a user seen again after that still counts once.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.schema import USER_EVENTS_SCHEMA
from growthlens.streaming.common import file_stream, read_or_empty, run_available
from pyspark.sql import types as T

SIGHTING_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("user_id", T.StringType())])


def first_sightings(stream: DataFrame, lateness: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Each user's first event of a day, as soon as it arrives: ``date`` and ``user_id``.

    Events that arrive more than ``lateness`` after their time are dropped.  The
    watermark follows arrivals, not device clocks, so a clock that runs ahead counts on
    its event day and closes nothing early; it only limits how long keys are remembered.
    """
    wait = F.make_dt_interval(F.lit(lateness.days), F.lit(0), F.lit(0), F.lit(lateness.seconds))
    timely = stream.where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("event_time") + wait >= F.col("received_at"))
    )
    rows = timely.select(
        F.to_date("event_time").alias("date"), F.col("user_id").cast("string").alias("user_id"), as_instant("received_at").alias("arrived")
    )
    marked = rows.withWatermark("arrived", f"{int(lateness.total_seconds())} seconds")
    return marked.dropDuplicatesWithinWatermark(["user_id", "date"]).select("date", "user_id")


def as_instant(col: str):
    """A wall-clock time as the instant of the same reading in UTC.

    Watermarks need TIMESTAMP (an instant); reading the wall clock as UTC keeps
    day windows aligned with calendar days whatever the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))
    return F.timestamp_micros(micros)


def run_live_daily_active_users(
    spark: SparkSession, source_dir: str, state_dir: str, output_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process what has landed and return the distinct users of every day seen so far, the current day included."""
    stream = file_stream(spark, source_dir, USER_EVENTS_SCHEMA, files_per_batch)
    writer = first_sightings(stream).writeStream.outputMode("append").format("parquet").option("path", output_path)
    run_available(writer, f"{state_dir}/checkpoint")
    return read_or_empty(spark, output_path, SIGHTING_SCHEMA).groupBy("date").agg(F.count_distinct("user_id").alias("dau"))
