"""Catalog probes: the columns and types of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwell.plans.clean import etl_clean


def table_columns(spark: SparkSession, table: str, column: str | None = None) -> DataFrame:
    """One row per column of ``table`` (or only ``column``): table_name, ordinal,
    column_name and simple type name.  Names match ignoring case."""
    name = next((t.name for t in spark.catalog.listTables() if t.name.lower() == table.lower()), table)
    rows = [(name, i + 1, c.name, c.dataType)
            for i, c in enumerate(spark.catalog.listColumns(name))
            if column is None or c.name.lower() == column.lower()]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")


def table_columns_query(spark: SparkSession, d: str) -> DataFrame:
    """Columns of the clean table that the cleaning job writes."""
    etl_clean(spark, d)
    return table_columns(spark, "telco_clean")
