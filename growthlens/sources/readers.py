"""Scans of the inputs, always with a declared schema.

Each reader returns a lazy DataFrame; callers project and filter it and Catalyst
pushes both into the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from growthlens.functions.columns import check_range
from growthlens.schema import (
    GROWTH_SCHEMA,
    IMPORTED_EVENTS_SCHEMA,
    ORDERS_SCHEMA,
    SHARED_EVENTS_SCHEMA,
    USER_EVENTS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def append_unseen(rows: DataFrame, path: str, keys: list[str], partition: str | None = None) -> DataFrame:
    """Append the rows whose keys are not stored at ``path`` yet and return the stored table.

    Running the same job again therefore adds nothing.  Null keys compare as equal.
    """
    spark = rows.sparkSession
    try:
        stored = spark.read.schema(rows.schema).parquet(path).select([F.col(k).alias(f"_{k}") for k in keys]).distinct()
        match = [rows[k].eqNullSafe(stored[f"_{k}"]) for k in keys]
        rows = rows.join(stored, match, "left_anti")
    except AnalysisException:
        pass
    writer = rows.write.mode("append")
    (writer.partitionBy(partition) if partition else writer).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app activity log (``user_events``)."""
    return spark.read.schema(USER_EVENTS_SCHEMA).parquet(table_path(data_dir, "user_events"))


def read_imported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy export lines (``imported_events``)."""
    return spark.read.schema(IMPORTED_EVENTS_SCHEMA).parquet(table_path(data_dir, "imported_events"))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared order log (``orders``), a sparse activity source."""
    return spark.read.schema(ORDERS_SCHEMA).parquet(table_path(data_dir, "orders"))


def read_shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared click-stream table (``events``): ``ts`` is the event time."""
    return spark.read.schema(SHARED_EVENTS_SCHEMA).parquet(table_path(data_dir, "events"))


def read_growth_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored growth rows (``growth_snapshot``) as a growth-table DataFrame."""
    return spark.read.schema(GROWTH_SCHEMA).parquet(table_path(data_dir, "growth_snapshot"))


def calendar(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    A single-row range exploded by ``sequence``; its size is the number of days,
    independent of the data, so it is always safe to broadcast.
    """
    s, e = check_range(start, end)
    return spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias(name))
