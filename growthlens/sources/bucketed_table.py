"""A growth table whose rows lie in buckets of users, so that a daily step moves none of them.

Every date holds the same buckets: a user's rows are in the bucket that the hash of the
user's id names.  A join on the user id reads the buckets as they lie and deals out only the
other side, today's users, which is far smaller than the snapshot.

Spark knows buckets only of tables in its catalog.  The table still lives at a path: it is
entered in the catalog when it is opened, and the number of buckets is kept beside the
rows, so any session can open it, and ``GrowthTable`` can read it as a plain one.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from growthlens.functions.columns import as_date
from growthlens.schema import GROWTH_COLUMNS, GROWTH_SCHEMA
from growthlens.sources.growth_table import GrowthTable

OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


class BucketedGrowthTable(GrowthTable):
    """A growth table at ``path`` with ``buckets`` buckets of users in each date partition.

    ``buckets`` counts only when the table is created; about as many as the tasks that
    should work on one day's snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__(spark, path)
        # Spark's listings pass over folders that begin with an underscore.
        self._layout = f"{self.path}/_layout"
        self.buckets = self._stored_buckets() or buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"growth_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"

    @classmethod
    def create(cls, spark: SparkSession, path: str, buckets: int | None = None) -> "BucketedGrowthTable":
        """Open the table at ``path``, creating it empty when absent; a plain table there is refused."""
        table = cls(spark, path, buckets)
        if table._stored_buckets() is None:
            if table.exists():
                raise ValueError(f"{path} holds a table without buckets")
            table._keep_layout()
        if not spark.catalog.tableExists(table.name):
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GROWTH_SCHEMA)
            spark.sql(
                f"CREATE TABLE {table.name} ({columns}) USING parquet PARTITIONED BY (date) "
                f"CLUSTERED BY (user_id) SORTED BY (user_id) INTO {table.buckets} BUCKETS LOCATION '{table.path}'"
            )
        spark.sql(f"MSCK REPAIR TABLE {table.name}")
        return table

    @classmethod
    def is_bucketed(cls, spark: SparkSession, path: str) -> bool:
        """Whether a table with buckets is stored at ``path``."""
        return cls(spark, path)._stored_buckets() is not None

    def _stored_buckets(self) -> int | None:
        try:
            return self.spark.read.schema("buckets int").parquet(self._layout).first()[0]
        except AnalysisException:
            return None

    def _keep_layout(self) -> None:
        self.spark.createDataFrame([(self.buckets,)], "buckets int").write.mode("ignore").parquet(self._layout)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(GROWTH_COLUMNS)

    def read_day(self, day) -> DataFrame:
        return self.read().where(F.col("date") == F.lit(as_date(day)))

    def dealt(self, users: DataFrame) -> DataFrame:
        """Users laid out as the table's rows are, to be joined with them where they lie."""
        return users.repartition(self.buckets, "user_id")

    def clear(self) -> None:
        self._insert(self.spark.createDataFrame([], GROWTH_SCHEMA), "static")
        self._keep_layout()

    def compact(self, start, end, rows_per_file: int = 5_000_000) -> None:
        """Rewrite dates with several files per bucket into one sorted file per bucket."""
        stored = self.read().where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end))))
        days = [r[0] for r in stored.select("date").distinct().collect()]
        if days:
            self._write(self._staged(stored), "overwrite")

    def _empty_day(self, day) -> None:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in GROWTH_SCHEMA if f.name != "date")
        self.spark.sql(f"INSERT OVERWRITE {self.name} PARTITION (date = '{day.isoformat()}') SELECT {nothing} WHERE false")

    def _write_new(self, rows: DataFrame, in_place: bool) -> None:
        if in_place:
            self._insert(rows)
        else:
            self._write(rows, "append")

    def _write(self, rows: DataFrame, mode: str, dynamic: bool = False) -> None:
        self._insert(self.dealt(rows), "dynamic" if mode == "overwrite" else None)

    def _insert(self, rows: DataFrame, overwrite: str | None = None) -> None:
        """Add rows, or overwrite all dates (``static``) or those of the rows (``dynamic``)."""
        before = self.spark.conf.get(OVERWRITE)
        self.spark.conf.set(OVERWRITE, overwrite or before)
        try:
            rows.select(GROWTH_COLUMNS).write.insertInto(self.name, overwrite=overwrite is not None)
        finally:
            self.spark.conf.set(OVERWRITE, before)
