"""The star schema from a few hand-built subscribers, and its replacement by a second run."""

import datetime as dt
from decimal import Decimal

from churnwell import schemas as S
from churnwell.plans.warehouse import build_star_schema_query

LANDED = dt.datetime(2026, 1, 31)


def subscriber(number: int, **changed) -> dict:
    row = dict.fromkeys(S.RAW_BUSINESS, "No") | {
        "customer_id": f"000{number}-AAAAA", "gender": "Female", "senior_citizen": "0", "tenure": "13",
        "contract": "One year", "payment_method": "Mailed check", "monthly_charges": "20.50",
        "total_charges": "266.50", "load_dttm": LANDED, "source_file": "subscribers_2026-01-31_s001.csv", "row_id": number}
    return row | changed


def write_tables(spark, folder: str, rows: list[dict]) -> None:
    columns = ", ".join(f"{c} string" for c in S.RAW_BUSINESS) + ", load_dttm timestamp, source_file string, row_id long"
    names = [c.split()[0] for c in columns.split(", ")]
    tables = {
        "telco_raw": spark.createDataFrame([tuple(r[n] for n in names) for r in rows], columns),
        "staging_customer": spark.createDataFrame([(7, "0001-AAAAA", "M", 1, 0, 0, 61, LANDED)], S.STAGING_CUSTOMER_SCHEMA),
        "contract_type": spark.createDataFrame([(1, "One year")], S.CONTRACT_TYPE_SCHEMA),
        "payment_method": spark.createDataFrame([(1, "Mailed check", 0)], S.PAYMENT_METHOD_SCHEMA),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_star_tables_hold_staged_values_and_are_replaced(spark, scratch):
    rows = [subscriber(1), subscriber(2, contract="Two year", payment_method="Credit card (automatic)", churn="Yes",
                                      partner="Yes", monthly_charges="99.9", total_charges=" ")]
    write_tables(spark, f"{scratch}/two", rows)
    report = {r.table_name: r for r in build_star_schema_query(spark, f"{scratch}/two").collect()}
    assert {n: r.rows for n, r in report.items()} == {
        "dim_customer": 2, "dim_contract": 2, "dim_payment": 2, "dim_service": 2, "fact_customer_churn": 2}
    assert all(r.key_duplicates == r.orphans == 0 for r in report.values())
    assert sorted(map(tuple, spark.table("dim_customer").collect())) == [
        (7, "0001-AAAAA", "M", 1, 0, 0, 61, "61+"), (8, "0002-AAAAA", "F", 0, 1, 0, 13, "13-24")]
    assert sorted(map(tuple, spark.table("dim_contract").collect())) == [(1, "One year"), (2, "Two year")]
    assert sorted(map(tuple, spark.table("dim_payment").collect())) == [
        (1, "Mailed check", 0), (2, "Credit card (automatic)", 1)]
    assert sorted(tuple(r)[:9] for r in spark.table("fact_customer_churn").collect()) == [
        ("0001-AAAAA", 7, 1, "One year", 1, "Mailed check", Decimal("20.50"), Decimal("266.50"), 0),
        ("0002-AAAAA", 8, 2, "Two year", 2, "Credit card (automatic)", Decimal("99.90"), None, 1)]
    write_tables(spark, f"{scratch}/one", rows[:1])
    build_star_schema_query(spark, f"{scratch}/one").collect()
    assert spark.table("dim_customer").count() == spark.table("fact_customer_churn").count() == 1
