"""Append-only tables written once per micro-batch, safe to replay.

Each micro-batch writes its rows into its own partition ``batch_id=N`` with
overwrite, so a batch replayed after a failure rewrites the same partition
instead of adding a copy.  State-like reads ("everything before batch N") only
see earlier partitions, so a replay computes exactly what the first attempt
computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` on its file system (local, HDFS or object store) if missing."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"  # one-file glob
    return path


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        make_dirs(spark, self.path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite") \
            .parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        return (self.spark.read.schema(self._full).option("basePath", self.path)
                .parquet(self.path))

    def before(self, batch_id: int) -> DataFrame:
        """Rows written by batches earlier than ``batch_id``."""
        return self.read().filter(F.col("batch_id") < batch_id)

    def rows(self) -> DataFrame:
        return self.read().drop("batch_id")
