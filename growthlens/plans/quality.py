"""Data-quality and ingestion jobs over the raw logs."""

import datetime as dt

from pyspark.sql import DataFrame

from growthlens.operators import ingest, quality
from growthlens.plans.growth import END, START
from growthlens.sources.readers import append_unseen, read_imported_events, read_user_events


def redelivery_summary(spark, data_dir) -> DataFrame:
    """Event ids delivered more than once."""
    return quality.redeliveries(read_user_events(spark, data_dir))


def clock_anomalies(spark, data_dir, max_delay_days: int = 30, quarantine_path=None) -> DataFrame:
    """Rows with untrustworthy device clocks; optionally stored in a quarantine table."""
    flagged = quality.clock_anomalies(read_user_events(spark, data_dir), dt.timedelta(days=max_delay_days))
    if quarantine_path is not None:
        return append_unseen(flagged, quarantine_path, ["event_id"])
    return flagged


def reloaded_files(spark, data_dir) -> DataFrame:
    """Legacy files loaded more than once."""
    return quality.reloaded_files(read_imported_events(spark, data_dir))


def late_arrival_summary(spark, data_dir, start=START, end=END) -> DataFrame:
    """Late arrivals per event day."""
    return quality.late_arrivals(read_user_events(spark, data_dir), start, end)


def late_event_capture(spark, data_dir, table_path=None) -> DataFrame:
    """Events that arrived after their day closed; optionally stored in a late-events table."""
    late = quality.late_events(read_user_events(spark, data_dir))
    if table_path is not None:
        return append_unseen(late, table_path, ["event_id"], "event_date")
    return late


def event_ingest(spark, data_dir, clean_path=None, quarantine_path=None) -> DataFrame:
    """Clean activity rows, one per event id; with paths, stores clean and rejected rows."""
    events = read_user_events(spark, data_dir)
    if clean_path is not None and quarantine_path is not None:
        return ingest.ingest_events(events, clean_path, quarantine_path)
    return ingest.clean_events(events)


def import_validation(spark, data_dir, valid_path=None, quarantine_path=None) -> DataFrame:
    """Validated legacy lines with a rejection reason; with paths, stores both sides."""
    validated = ingest.validate_imports(read_imported_events(spark, data_dir))
    if valid_path is not None and quarantine_path is not None:
        ingest.store_validated(validated, valid_path, quarantine_path)
    return validated
