"""Reading the given Parquet tables and writing result tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Scans with fewer partitions than this (a few GB at most) may be spread over the cores.
SPREAD_BELOW = 16
# Rows of a task where a scan is spread: a sort of this many landed rows needs some 250 MB.
ROWS_OF_TASK = 500_000
# A scan with so many times these rows in a partition is spread even if it has many partitions.
CROWDED = 4


def read_table(spark: SparkSession, data_dir: str, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``; ``keys`` tell (nearly) all its rows apart."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return in_tasks(spark.read.parquet(path), path, keys)


def in_tasks(df: DataFrame, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """The table at ``path``, read as ``df``, in tasks whose number grows with its rows."""
    return spread(in_groups(df, path), keys)


def in_groups(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path`` read as several groups of its files, if its scan has many rows to a task.

    A scan packs files of tightly stored rows until it has about one task for each core, however many rows
    that gives a task.  Groups get as many tasks each, so their number grows with the rows, without a shuffle.
    """
    spark, rows, files = df.sparkSession, df.count(), sorted(df.inputFiles())
    cores = spark.sparkContext.defaultParallelism
    groups = min(-(-rows // (cores * ROWS_OF_TASK)), len(files) // cores)
    if groups < 2 or rows <= df.rdd.getNumPartitions() * ROWS_OF_TASK:
        return df
    reader = spark.read.schema(df.schema).option("basePath", path)
    return reduce(DataFrame.unionAll, [reader.parquet(*map(unquote, files[i::groups])) for i in range(groups)])


def spread(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Spread a scan that arrived in fewer partitions than the session has cores.

    One small file with one row group scans as a single task, and every
    narrow step after it (parsing, typing, partial aggregation) would run
    there too.  Such input is redistributed once.  So is a scan with crowded
    partitions, as files hold rows packed far tighter than a sort does: the number
    of tasks grows with the rows, not the memory of each.
    """
    cores, parts, rows = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions(), df.count()
    if parts < min(cores, SPREAD_BELOW) or rows > parts * CROWDED * ROWS_OF_TASK:
        return df.repartition(max(cores, -(-rows // ROWS_OF_TASK)), *keys)
    return df


def telco_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telco_raw", ["row_id"])


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests", ["request_id", "received_at"])


def write_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path``, register it in the catalog as ``name``.

    The table is external (its data lives at ``path``).  ``overwrite`` with a new
    ``path`` points the name to the new files; those of the earlier version stay
    for readers that still use them.  Returns the table read back, which cuts the
    lineage of what follows.
    """
    spark = df.sparkSession
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)
    if mode != "overwrite":
        spark.catalog.refreshTable(name)
    return spark.table(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header line and no index column."""
    (df.write.mode("overwrite").option("header", True)
     .option("emptyValue", "").option("nullValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
