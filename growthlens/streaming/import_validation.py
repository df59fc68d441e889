"""Validation of legacy export files as they land.

Each micro-batch validates its lines, keeps one row per (source_file, line_no)
and appends only lines not stored before (an anti-join with the stored keys of
the batch's files), valid lines to the activity table (partitioned by activity
date) and the others, with their reason, to the quarantine table.  A reloaded
file therefore adds nothing; the stream checkpoint remembers which files were
read, across restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.operators.ingest import IMPORT_COLUMNS, validate_imports
from growthlens.schema import IMPORTED_EVENTS_SCHEMA
from growthlens.streaming.common import file_stream, read_or_empty, run_available

VALIDATED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


class ImportStream:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.valid_path = f"{self.state_dir}/valid"
        self.quarantine_path = f"{self.state_dir}/quarantine"

    def stored(self) -> DataFrame:
        valid = read_or_empty(self.spark, self.valid_path, VALIDATED_SCHEMA).select(IMPORT_COLUMNS)
        bad = read_or_empty(self.spark, self.quarantine_path, VALIDATED_SCHEMA).select(IMPORT_COLUMNS)
        return valid.unionByName(bad)

    def apply_batch(self, batch: DataFrame, _batch_id: int) -> None:
        # The batch is read by both writes below; keep it cached for the batch's duration.
        batch.persist()
        try:
            self._apply(batch)
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame) -> None:
        validated = validate_imports(batch)
        files = validated.select("source_file").distinct()
        known = self.stored().join(files, "source_file", "left_semi").select("source_file", "line_no")
        fresh = validated.join(known, ["source_file", "line_no"], "left_anti")
        fresh.where(F.col("reason").isNotNull()).write.mode("append").parquet(self.quarantine_path)
        fresh.where(F.col("reason").isNull()).write.mode("append").partitionBy("activity_date").parquet(self.valid_path)


def run_import_validation(spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    job = ImportStream(spark, state_dir)
    stream = file_stream(spark, source_dir, IMPORTED_EVENTS_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(job.apply_batch), f"{job.state_dir}/checkpoint")
    return job.stored()
