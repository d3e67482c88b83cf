"""Profiling of landed and clean rows: shapes, nulls, summaries, plot data.

Every profile is one or two aggregate passes; results are small tables.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.functions.numbers import is_finite
from churnwell.functions.text import extract_date, match_key
from churnwell.operators.ordering import quantiles_from_counts, value_counts_long
from churnwell.operators.pick import any_null
from churnwell.plans.clean import CLEAN_ROWS_SQL, _EXTRACT_DATE_SQL, clean_frame
from churnwell.sources.tables import telco_raw

# Numeric clean columns described by describe_numeric, in this order.
DESCRIBED_COLUMNS = ["SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
                     "PaperlessBilling", "MonthlyCharges", "TotalCharges", "Churn"]


def _unpivot(df: DataFrame, names: list[str], value: str) -> DataFrame:
    """One-row frame with one column per name -> rows (column_name, value)."""
    return df.unpivot([], names, "column_name", value)


def null_counts(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls per column in one pass: (column_name, nulls)."""
    cols = columns or S.CLEAN_BUSINESS
    wide = clean.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    return _unpivot(wide, cols, "nulls")


def column_info(clean: DataFrame) -> DataFrame:
    """Position, name, declared type and non-null count of every column."""
    fields = clean.schema.fields
    wide = clean.agg(*[F.count(F.col(f.name)).alias(f.name) for f in fields])
    counts = _unpivot(wide, [f.name for f in fields], "non_null")
    meta = clean.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string")
    return meta.join(F.broadcast(counts), "column_name").select(
        "position", "column_name", "data_type", "non_null").orderBy("position")


def value_counts(clean: DataFrame, column: str = S.TARGET) -> DataFrame:
    """Rows per distinct non-null value, most frequent first, then by value."""
    v = F.col(column).cast("string").alias("value")
    return (clean.filter(F.col(column).isNotNull()).groupBy(v)
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc("value")))


def describe_numeric(clean: DataFrame, columns: list[str] = DESCRIBED_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles and max per column.

    The rows are read once, into (column, value, count) triples; the moments,
    extremes and exact quartiles are computed from those (the quartiles by the
    distributed rank operator), so no task holds all of a column's values.
    """
    counts = value_counts_long(clean, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = {r["column"]: r for r in counts.groupBy("column").agg(
            F.sum("n").alias("count"), (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"),
            F.min("v").alias("min"), F.max("v").alias("max")).collect()}
        mean = F.lit(None).cast("double")
        for c, r in first.items():
            mean = F.when(F.col("column") == c, F.lit(r["mean"])).otherwise(mean)
        squares = {r["column"]: r["ss"] for r in counts.groupBy("column").agg(
            F.sum(F.col("n") * (F.col("v") - mean) * (F.col("v") - mean)).alias("ss")).collect()}
        qs = quantiles_from_counts(counts, columns, [0.25, 0.5, 0.75])
    finally:
        counts.unpersist()
    rows = []
    for c in columns:
        r = first.get(c)
        if r is None:
            rows.append((c, 0, None, None, None, None, None, None, None))
            continue
        n = r["count"]
        std = math.sqrt(squares[c] / (n - 1)) if n >= 2 and not math.isnan(squares[c]) else (
            float("nan") if n >= 2 else None)
        rows.append((c, n, r["mean"], std, r["min"], *qs[c], r["max"]))
    return clean.sparkSession.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")


def approx_describe_numeric(clean: DataFrame, columns: list[str] = S.NUMERIC_COLUMNS,
                            accuracy: int = 1_000) -> DataFrame:
    """Exact count and approximate quartiles (values that occur; rank error <= 1/accuracy)."""
    aggs = []
    for c in columns:
        x = F.col(c)
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(x).alias("count"),
                             q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75")).alias(c))
    return clean.agg(*aggs).select(F.explode(F.array(*columns)).alias("s")).select("s.*")


def head_rows(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by customerID (byte order), then row_id: a distributed top-n."""
    return clean.orderBy(S.ID, "row_id").limit(n)


def rows_with_nulls(clean: DataFrame) -> DataFrame:
    return clean.filter(any_null(S.CLEAN_BUSINESS))


def drop_null_rows(clean: DataFrame) -> DataFrame:
    return clean.filter(~any_null(S.CLEAN_BUSINESS))


def scatter_points(clean: DataFrame, x: str = "SeniorCitizen", y: str = "MonthlyCharges") -> DataFrame:
    """Distinct (x, y) points with their row counts: the data behind a scatter plot."""
    return (clean.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(F.col(x).alias("senior_citizen"), F.col(y).alias("monthly_charges"))
            .agg(F.count(F.lit(1)).alias("rows")))


def hist2d(clean: DataFrame, x: str = "SeniorCitizen", y: str = "MonthlyCharges",
           bins: int = 10) -> DataFrame:
    """Two-dimensional histogram with ``bins`` equal-width bins per axis.

    One pass finds the ranges (four numbers read back), one pass counts bins.
    """
    pts = clean.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .filter(is_finite("x") & is_finite("y"))
    r = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if r[0] is None:
        return clean.sparkSession.createDataFrame(
            [], "x_bin int, y_bin int, x_low double, x_high double, y_low double, "
                "y_high double, rows bigint")

    def axis(v: str, lo: float, hi: float):
        width = (hi - lo) / bins
        if width == 0:
            return F.lit(0), lo, 0.0
        b = F.least(F.floor((F.col(v) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
        return b, lo, width

    bx, xlo, xw = axis("x", r[0], r[1])
    by, ylo, yw = axis("y", r[2], r[3])
    counts = pts.groupBy(bx.alias("x_bin"), by.alias("y_bin")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.col("x_bin").cast("int").alias("x_bin"), F.col("y_bin").cast("int").alias("y_bin"),
        (F.lit(xlo) + F.col("x_bin") * F.lit(xw)).alias("x_low"),
        (F.lit(xlo) + (F.col("x_bin") + 1) * F.lit(xw)).alias("x_high"),
        (F.lit(ylo) + F.col("y_bin") * F.lit(yw)).alias("y_low"),
        (F.lit(ylo) + (F.col("y_bin") + 1) * F.lit(yw)).alias("y_high"),
        "rows")


def shape(raw: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count of a table."""
    return raw.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(raw.columns)).cast("int").alias("columns"))


def extract_landing_lag(raw: DataFrame) -> DataFrame:
    """Per source file: extract date, rows, distinct rows, first/last load, lag in days."""
    per_row = raw.groupBy("source_file", "row_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("load_dttm").alias("lo"), F.max("load_dttm").alias("hi"))
    per_file = per_row.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min("lo").alias("first_load"), F.max("hi").alias("last_load"))
    ed = extract_date("source_file")
    return per_file.select(
        "source_file", ed.alias("extract_date"), "rows", "distinct_rows", "first_load",
        "last_load", F.datediff(F.to_date("first_load"), ed).cast("int").alias("lag_days"))


def approx_distinct_customers(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers per extract date (HyperLogLog++, mergeable)."""
    return raw.groupBy(extract_date("source_file").alias("extract_date")).agg(
        F.approx_count_distinct(match_key("customer_id"), rsd).cast("long").alias("customers_approx"))


# --- queries over a data folder --------------------------------------------------

def null_counts_query(spark: SparkSession, d: str) -> DataFrame:
    return null_counts(clean_frame(spark, d))


def column_info_query(spark: SparkSession, d: str) -> DataFrame:
    return column_info(clean_frame(spark, d))


def value_counts_query(spark: SparkSession, d: str, column: str = S.TARGET) -> DataFrame:
    return value_counts(clean_frame(spark, d), column)


def describe_numeric_query(spark: SparkSession, d: str) -> DataFrame:
    return describe_numeric(clean_frame(spark, d))


def approx_describe_numeric_query(spark: SparkSession, d: str) -> DataFrame:
    return approx_describe_numeric(clean_frame(spark, d))


def head_rows_query(spark: SparkSession, d: str) -> DataFrame:
    return head_rows(clean_frame(spark, d))


def rows_with_nulls_query(spark: SparkSession, d: str) -> DataFrame:
    return rows_with_nulls(clean_frame(spark, d))


def drop_null_rows_query(spark: SparkSession, d: str) -> DataFrame:
    return drop_null_rows(clean_frame(spark, d))


def scatter_points_query(spark: SparkSession, d: str) -> DataFrame:
    return scatter_points(clean_frame(spark, d))


def hist2d_query(spark: SparkSession, d: str, bins: int = 10) -> DataFrame:
    return hist2d(clean_frame(spark, d), bins=bins)


def shape_query(spark: SparkSession, d: str) -> DataFrame:
    return shape(telco_raw(spark, d))


def extract_landing_lag_query(spark: SparkSession, d: str) -> DataFrame:
    return extract_landing_lag(telco_raw(spark, d))


def approx_distinct_customers_query(spark: SparkSession, d: str) -> DataFrame:
    return approx_distinct_customers(telco_raw(spark, d))


# --- Oracle SQL (DuckDB) ------------------------------------------------------

_BUSINESS = ", ".join(S.CLEAN_BUSINESS)

NULL_COUNTS_SQL = f"""
unpivot (select {", ".join(f"cast(count(*) - count({c}) as bigint) as {c}" for c in S.CLEAN_BUSINESS)}
         from ({CLEAN_ROWS_SQL}))
on {_BUSINESS} into name column_name value nulls
"""

COLUMN_INFO_SQL = f"""
with c as ({CLEAN_ROWS_SQL}),
counts as (
  unpivot (select {", ".join(f"count({c}) as {c}" for c in [*S.CLEAN_BUSINESS, "row_id"])} from c)
  on {_BUSINESS}, row_id into name column_name value non_null),
meta(position, column_name, data_type) as (values
  {", ".join(f"({i + 1}, '{c}', '{('int' if c in S.CLEAN_TYPES and c not in S.NUMERIC_COLUMNS else 'double' if c in S.NUMERIC_COLUMNS else 'string')}')" for i, c in enumerate(S.CLEAN_BUSINESS))},
  (22, 'row_id', 'bigint'))
select meta.position, meta.column_name, meta.data_type, cast(counts.non_null as bigint) as non_null
from meta join counts using (column_name) order by position
"""

VALUE_COUNTS_SQL = f"""
select cast(Churn as varchar) as value, count(*) as rows from ({CLEAN_ROWS_SQL})
where Churn is not null group by 1 order by rows desc, value
"""

DESCRIBE_NUMERIC_SQL = "\nunion all\n".join(
    f"""select '{c}' as column_name, count(x) as count, avg(x) as mean, stddev_samp(x) as std,
  min(x) as min, quantile_cont(x, 0.25) as p25, quantile_cont(x, 0.5) as p50,
  quantile_cont(x, 0.75) as p75, max(x) as max
from (select cast({c} as double) as x from ({CLEAN_ROWS_SQL}))"""
    for c in DESCRIBED_COLUMNS)

HEAD_ROWS_SQL = f"""
select * from ({CLEAN_ROWS_SQL}) order by customerID, row_id limit 5
"""

ROWS_WITH_NULLS_SQL = f"""
select * from ({CLEAN_ROWS_SQL}) where {" or ".join(f"{c} is null" for c in S.CLEAN_BUSINESS)}
"""

DROP_NULL_ROWS_SQL = f"""
select * from ({CLEAN_ROWS_SQL}) where {" and ".join(f"{c} is not null" for c in S.CLEAN_BUSINESS)}
"""

SCATTER_POINTS_SQL = f"""
select SeniorCitizen as senior_citizen, MonthlyCharges as monthly_charges, count(*) as rows
from ({CLEAN_ROWS_SQL}) where SeniorCitizen is not null and MonthlyCharges is not null
group by 1, 2
"""

HIST2D_SQL = f"""
with p as (
  select cast(SeniorCitizen as double) as x, MonthlyCharges as y from ({CLEAN_ROWS_SQL})
  where SeniorCitizen is not null and MonthlyCharges is not null and isfinite(MonthlyCharges)),
r as (select min(x) as xlo, (max(x) - min(x)) / 10 as xw, min(y) as ylo, (max(y) - min(y)) / 10 as yw from p),
b as (
  select case when xw = 0 then 0 else least(floor((x - xlo) / xw), 9) end as x_bin,
         case when yw = 0 then 0 else least(floor((y - ylo) / yw), 9) end as y_bin,
         xlo, xw, ylo, yw
  from p, r)
select cast(x_bin as integer) as x_bin, cast(y_bin as integer) as y_bin,
  any_value(xlo) + x_bin * any_value(xw) as x_low, any_value(xlo) + (x_bin + 1) * any_value(xw) as x_high,
  any_value(ylo) + y_bin * any_value(yw) as y_low, any_value(ylo) + (y_bin + 1) * any_value(yw) as y_high,
  count(*) as rows
from b group by x_bin, y_bin
"""

SHAPE_SQL = "select count(*) as rows, 24 as columns from telco_raw"

EXTRACT_LANDING_LAG_SQL = f"""
select source_file, {_EXTRACT_DATE_SQL} as extract_date, count(*) as rows,
  count(distinct row_id) as distinct_rows, min(load_dttm) as first_load, max(load_dttm) as last_load,
  cast(cast(timezone('UTC', min(load_dttm)) as date) - {_EXTRACT_DATE_SQL} as integer) as lag_days
from telco_raw group by source_file
"""

