"""Intermediate tables and input scans shared by the corpus operators."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from growthlens.session import fresh_dir, work_dir
from growthlens.sources.readers import table_path


def share_code(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where it lies, whatever folder they start in.

    On a cluster the package is installed on the workers or sent with ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_code(spark)
    return spark.read.parquet(table_path(data_dir, name))


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: computed once, lineage cut."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small table, removed by Spark once nothing refers to it."""
    context = df.sparkSession.sparkContext
    folder = work_dir(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
