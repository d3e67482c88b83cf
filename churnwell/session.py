"""Spark session settings and the shared work folder used for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "churnwell", driver_memory: str = "16g") -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set -- a local test session -- a fresh local folder
    is made and registered as the checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="churnwell-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/churnwell/{name}-{uuid.uuid4().hex[:12]}"


# Rows of a stored partition: more, smaller ones would cost each later pass a task apiece.
ROWS_OF_PARTITION = 50_000


def cut_lineage(df):
    """Compute ``df`` once, write it to the checkpoint folder, and continue from
    the written rows.

    The rows are persisted while the checkpoint is written, since writing a
    checkpoint of an unpersisted plan would compute it a second time.  Small partitions
    are joined, down to one for each core.
    """
    from pyspark import StorageLevel

    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_OF_PARTITION))
    out = df.coalesce(parts).checkpoint(eager=True)
    df.unpersist()
    return out
