"""Reading corpus tables, writing intermediate ones, bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.session import work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name``, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared folder and read back.

    What follows starts from files every executor can read, so a lost executor
    costs only its running tasks.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int = 0) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), picked by a seeded hash of ``key``."""
    total = df.count()
    if total <= rows:
        return df
    parts = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(parts)) < int(parts * rows / total))
