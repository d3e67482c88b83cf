"""The lasting warehouse: loads continue from each other and are published whole or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.plans.refresh import TABLES, Warehouse, refresh_warehouse
from churnwell.plans.warehouse import load_staging_query
from churnwell.sources.tables import read_table, telco_raw

GIVEN = ("staging_customer", "contract_type", "payment_method")


def counts(house: Warehouse, load: int) -> dict:
    return {r.table_name: (r.rows_before, r.rows_after) for r in house.loads().where(F.col("load") == load).collect()}


def test_loads_continue_and_a_repeat_adds_nothing(spark, sf_small, scratch):
    cutoff = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    house = refresh_warehouse(spark, sf_small, f"{scratch}/two", [cutoff])
    keys = set(map(tuple, house.table("customer").select("customer_key", "customer_id").collect()))
    house.refresh(telco_raw(spark, sf_small))
    first, second = counts(house, 1), counts(house, 2)
    assert set(first) == set(second) == set(TABLES)
    assert {n: after for n, (_, after) in first.items()} == {n: before for n, (before, _) in second.items()}
    assert first["telco_raw"][1] == telco_raw(spark, sf_small).where(F.col("load_dttm") < F.lit(cutoff)).count()
    assert second["telco_raw"][1] == telco_raw(spark, sf_small).count()
    assert keys < set(map(tuple, house.table("customer").select("customer_key", "customer_id").collect()))
    for name in TABLES:  # the lasting names show what the last load counted
        assert spark.table(f"warehouse_{name}").count() == second[name][1]
    house.refresh(telco_raw(spark, sf_small))
    assert all(before == after == second[n][1] for n, (before, after) in counts(house, 3).items())


def test_one_load_of_everything_equals_the_staging_load(spark, sf_small, scratch):
    house = refresh_warehouse(spark, sf_small, f"{scratch}/one", [None])
    expect = {r.table_name: (r.rows_before, r.rows_after) for r in load_staging_query(spark, sf_small).collect()}
    assert {n: c for n, c in counts(house, 1).items() if n in expect} == expect


def test_failed_key_check_leaves_every_table_as_it_was(spark, sf_small, scratch):
    customer, contract, payment = (read_table(spark, sf_small, n) for n in GIVEN)
    twice = customer.unionByName(customer.limit(1).withColumn("customer_id", F.lit("made-up"))).select(
        *S.STAGING_CUSTOMER_SCHEMA.fieldNames())  # one key for two subscribers
    house = Warehouse.create(spark, f"{scratch}/bad", twice, contract, payment)
    with pytest.raises(ValueError, match="customer.duplicates"):
        house.refresh(telco_raw(spark, sf_small))
    assert house.table("telco_raw").count() == house.table("fact_customer_churn").count() == 0
    assert house.table("customer").count() == twice.count()
    assert [r.load for r in house.loads().select("load").distinct().collect()] == [0]
