"""Reading tables: how rows are dealt to tasks."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from churnwell.plans import refresh
from churnwell.session import cut_lineage
from churnwell.sources import tables
from churnwell.streaming import staging


def test_tasks_grow_with_the_rows_and_not_their_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_OF_TASK", 1000)
    spark.range(50_000).withColumn("v", F.lit("x")).coalesce(1).write.parquet(f"{scratch}/t.parquet")
    for keys in ([], ["id"]):
        rows = tables.read_table(spark, scratch, "t", keys)
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 50_000 and rows.select("id").distinct().count() == 50_000
        assert max(sizes) <= 1300


def test_tasks_of_a_scan_of_many_files_grow_with_the_rows(spark, scratch, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    path = f"{scratch}/with blank/t.parquet"
    spark.range(4000 * cores).withColumn("part", F.col("id") % 2).repartition(2 * cores, "id").write.partitionBy("part").parquet(path)
    whole = spark.read.parquet(path)
    monkeypatch.setattr(tables, "ROWS_OF_TASK", 4000 * cores // (2 * whole.rdd.getNumPartitions()))
    read = tables.in_groups(whole, path)
    assert read.rdd.getNumPartitions() > whole.rdd.getNumPartitions()
    assert "Exchange" not in read._jdf.queryExecution().executedPlan().toString()
    assert read.schema == whole.schema and read.exceptAll(whole).isEmpty() and whole.exceptAll(read).isEmpty()


class Seen(Exception):
    """Ends a load once its rows were looked at."""


def stop_at(rows):
    raise Seen(max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()))


@pytest.fixture()
def landed(spark, sf_small, monkeypatch):
    """Landed rows in one partition, twenty times what a task should take."""
    rows = tables.telco_raw(spark, sf_small).coalesce(1).cache()
    monkeypatch.setattr(tables, "ROWS_OF_TASK", rows.count() // 20)
    return rows


def test_a_warehouse_load_deals_landed_rows_to_many_tasks(spark, sf_small, scratch, landed, monkeypatch):
    given = [tables.read_table(spark, sf_small, n) for n in ("staging_customer", "contract_type", "payment_method")]
    house = refresh.Warehouse.create(spark, f"{scratch}/house", *given)
    monkeypatch.setattr(refresh, "latest_snapshot", stop_at)
    with pytest.raises(Seen) as load:
        house.refresh(landed)
    assert load.value.args[0] < landed.count() / 4


def test_a_streamed_batch_is_dealt_to_many_tasks(landed, monkeypatch):
    monkeypatch.setattr(staging, "latest_snapshot", stop_at)
    with pytest.raises(Seen) as load:
        staging.StagingStream(SimpleNamespace(load_all=None)).process(landed, 0)
    assert load.value.args[0] < landed.count() / 4


def test_stored_rows_lie_in_few_partitions(spark):
    rows = cut_lineage(spark.range(1000).repartition(150))
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and rows.distinct().count() == 1000
