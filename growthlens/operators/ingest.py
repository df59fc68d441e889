"""Ingestion and validation of raw logs.

* ``clean_events`` keeps one row per event id (its earliest arrival), drops rows
  without user or time into a rejected set with a reason, and normalises names.
* ``validate_imports`` parses legacy export lines: text ids, ISO time strings,
  files loaded more than once.

Both are per-key aggregates: the shuffle is on the event id or the file line,
keys that are nearly unique, so no task receives a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.columns import day_of, event_kind, user_text
from growthlens.functions.timeparse import parse_legacy_day, trim_blanks
from growthlens.sources.readers import append_unseen

NULL_USER = "null_user"
NULL_TIME = "null_time"
MISSING_USER = "missing_user"
BAD_TIME = "bad_time"

CLEAN_EVENT_COLUMNS = ["event_id", "user_id", "event_time", "activity_date", "event_name", "platform", "received_at"]


def rejected_events(events: DataFrame) -> DataFrame:
    """Rows without a user or without a time, with the reason (a missing user first)."""
    reason = F.when(F.col("user_id").isNull(), F.lit(NULL_USER)).when(F.col("event_time").isNull(), F.lit(NULL_TIME))
    return events.withColumn("reason", reason).where(F.col("reason").isNotNull())


def clean_events(events: DataFrame) -> DataFrame:
    """One row per event id with a known user and time: the copy that arrived first.

    Copies tying on arrival are interchangeable; the smallest remaining fields
    break the tie so the result is deterministic.
    """
    kept = (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("event_id")
        .agg(
            F.min(
                F.struct("received_at", "user_id", "event_time", "event_name", "platform")
            ).alias("first")
        )
    )
    return kept.select(
        "event_id",
        user_text("first.user_id").alias("user_id"),
        F.col("first.event_time").alias("event_time"),
        day_of("first.event_time").alias("activity_date"),
        event_kind("first.event_name").alias("event_name"),
        F.col("first.platform").alias("platform"),
        F.col("first.received_at").alias("received_at"),
    )


def ingest_events(events: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Store clean rows partitioned by ``activity_date`` and rejected rows with their reason."""
    append_unseen(rejected_events(events), quarantine_path, ["event_id"])
    return append_unseen(clean_events(events), clean_path, ["event_id"], "activity_date").select(CLEAN_EVENT_COLUMNS)


IMPORT_COLUMNS = ["source_file", "line_no", "user_id", "activity_date", "event_name", "reason"]


def distinct_lines(imported: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): a reloaded file's copies are identical."""
    return imported.dropDuplicates(["source_file", "line_no"])


def validate_imports(imported: DataFrame) -> DataFrame:
    """Parse legacy lines into user id text, activity date and a rejection reason.

    ``user_id`` is ``user_ref`` without surrounding spaces and tabs, otherwise
    unchanged (``'007'`` and ``'7'`` stay different users); NULL or empty is
    ``missing_user``.  A time that is not a strict ISO day or timestamp is
    ``bad_time``.  Invalid rows keep what did parse.
    """
    lines = distinct_lines(imported)
    uid = trim_blanks("user_ref")
    uid = F.when(uid != "", uid)
    day = parse_legacy_day("occurred_at")
    reason = F.when(uid.isNull(), F.lit(MISSING_USER)).when(day.isNull(), F.lit(BAD_TIME))
    return lines.select(
        "source_file",
        "line_no",
        uid.alias("user_id"),
        day.alias("activity_date"),
        event_kind("event_name").alias("event_name"),
        reason.alias("reason"),
    )


def store_validated(validated: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Quarantine lines with a reason; store valid lines partitioned by activity date."""
    line = ["source_file", "line_no"]
    append_unseen(validated.where(F.col("reason").isNotNull()), quarantine_path, line)
    append_unseen(validated.where(F.col("reason").isNull()), valid_path, line, "activity_date")
