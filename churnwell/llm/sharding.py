"""Shuffling a corpus into shards with a two-pass external shuffle."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnwell.llm.tables import read
from churnwell.session import work_dir

SHARDS = 40
SEED = 20240917
BUCKET_BYTES = 64 << 20


def shard_of(key: str, shards: int, seed: int = SEED) -> Column:
    """The shard of a key among ``shards``: the last j for which a seeded hash of (key, j) divides by j + 1.

    Shard j takes each row with chance 1 / (j + 1) from the shards before it, so
    all are equally likely, and one more shard moves rows only into itself.
    """
    takes = [F.when(F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.lit(j)), F.lit(j + 1)) == 0, j)
             for j in range(1, shards)]
    return F.greatest(F.lit(0), F.lit(0), *takes).cast("int")


def shuffled_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                    shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to ``path`` in random order, one folder per shard, and return the written rows.

    First pass: rows scatter by seeded hashes into buckets of about ``bucket_bytes``.
    Second pass: each bucket is shuffled in memory (Fisher-Yates, seeded by shard and
    bucket) and written.  Columns: doc_id, text, size (UTF-8 bytes plus 16), bucket,
    place (order within the bucket), shard.  A null text has size 16 and stays null; rows
    with a null or repeated id are kept, all in the shard of their id.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).withColumn(
        "size", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    spots = rows.withColumn("shard", shard_of("doc_id", shards, seed)).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(buckets)).cast("int"))

    def fisher_yates(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])  # the same order after a retry
        rng = np.random.default_rng([seed, table["shard"][0].as_py(), table["bucket"][0].as_py()])
        order = rng.permutation(len(table))
        return table.take(order).append_column("place", pa.array(np.arange(len(table))))

    schema = StructType([*spots.schema, StructField("place", LongType())])
    (spots.groupBy("shard", "bucket").applyInArrow(fisher_yates, schema)
     .write.partitionBy("shard").parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def slots(rows: DataFrame) -> DataFrame:
    """``rows`` of ``shuffled_shards`` with ``slot``, the place in the whole shard, counted from 0."""
    sizes = rows.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return rows.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place"))


def shuffled_shards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into shards and report where each one went."""
    rows = shuffled_shards(read(spark, data_dir, "documents"), work_dir(spark, "shards"))
    sums = rows.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))).drop("text")  # no texts in the join
    return slots(sums).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of("doc_id", SHARDS + 1).alias("grown_shard"))
