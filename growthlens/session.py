"""Session helpers: the shared working folder and a configured local session."""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and lineage cuts.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    context's checkpoint directory), which every executor can reach.  Only a
    local-mode session without one gets a fresh private folder, set as its
    checkpoint directory.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "growthlens stores intermediate tables there"
        )
    path = tempfile.mkdtemp(prefix="growthlens-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the working folder, for one run's outputs."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the library expects (for tools and tests)."""
    cores = cores or int(os.environ.get("GROWTHLENS_CORES", "8"))
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("growthlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("GROWTHLENS_DRIVER_MEMORY", "8g"))
    )
    return builder.getOrCreate()
