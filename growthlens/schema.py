"""Declared schemas of the inputs and of the growth table.

Reading with a declared schema (instead of inferring one) keeps jobs stable when
files drift, and lets Spark prune columns and push filters into the Parquet scan.
"""

from pyspark.sql import types as T

# The cumulative growth table: one row per user per day, keyed by (user_id, date).
GROWTH_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("first_active", T.DateType(), True),
        T.StructField("last_active", T.DateType(), True),
        T.StructField("daily_active_state", T.StringType(), True),
        T.StructField("weekly_active_state", T.StringType(), True),
        T.StructField("dates_active", T.ArrayType(T.DateType(), True), True),
        T.StructField("date", T.DateType(), True),
    ]
)
GROWTH_COLUMNS = [f.name for f in GROWTH_SCHEMA.fields]
GROWTH_KEY = ["user_id", "date"]

# The app activity log.  Times are wall-clock (no zone).
USER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_time", T.TimestampNTZType(), True),
        T.StructField("event_name", T.StringType(), True),
        T.StructField("platform", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("properties", T.StringType(), True),
    ]
)

# One row per line of a loaded legacy CSV export; ids and times are text.
IMPORTED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("user_ref", T.StringType(), True),
        T.StructField("occurred_at", T.StringType(), True),
        T.StructField("event_name", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# The shared order log, used as a very sparse activity source.
ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType(), True),
        T.StructField("o_custkey", T.LongType(), True),
        T.StructField("o_orderstatus", T.StringType(), True),
        T.StructField("o_totalprice", T.DoubleType(), True),
        T.StructField("o_orderdate", T.TimestampNTZType(), True),
        T.StructField("o_orderpriority", T.StringType(), True),
    ]
)

# Normalised activity: one row per (user, day) or per event, the common input
# of every lifecycle operator.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("day", T.DateType(), True),
    ]
)

# The shared click-stream table: one row per event with a wall-clock ``ts``.
SHARED_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("ts", T.TimestampNTZType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("props", T.StringType(), True),
    ]
)
