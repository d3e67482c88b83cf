"""Catalog probe of the clean table written by the cleaning job."""

from churnwell import schemas as S
from churnwell.plans.catalog import table_columns
from churnwell.plans.clean import etl_clean


def test_clean_table_columns(spark, sf_small):
    etl_clean(spark, sf_small)
    rows = table_columns(spark, "TELCO_CLEAN").collect()
    assert [r.column_name for r in rows] == [*S.CLEAN_BUSINESS, "row_id"]
    assert [r.ordinal for r in rows] == list(range(1, 23))
    types = {r.column_name: r.data_type for r in rows}
    assert types["SeniorCitizen"] == "int" and types["tenure"] == "double"
    assert types["row_id"] == "bigint" and types["gender"] == "string"
    one = table_columns(spark, "telco_clean", "monthlycharges").collect()
    assert [(r.table_name, r.ordinal, r.column_name) for r in one] == [("telco_clean", 19, "MonthlyCharges")]
