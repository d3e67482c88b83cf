"""Data-quality checks on landed rows: the constraints a staging load relies on.

Each check returns the offending rows (or values) so a loader can stop or
route them to a reject table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.functions.numbers import strict_int
from churnwell.functions.text import match_key
from churnwell.operators.joins import small_side
from churnwell.plans.clean import LATEST_CUSTOMER_SNAPSHOT_SQL, _KEY_SQL, latest_snapshot
from churnwell.sources.tables import read_table, telco_raw

# Landing columns that feed not-null columns of the staging targets.
NOT_NULL_SOURCES = ["customer_id", "contract", "payment_method"]


def cast_failures(raw: DataFrame, column: str = "tenure") -> DataFrame:
    """Rows whose ``column`` is present but is not an integer by the load's cast."""
    return raw.filter(F.col(column).isNotNull() & strict_int(F.col(column)).isNull())


def dq_duplicates(raw: DataFrame) -> DataFrame:
    """(customer_id, source_file) values held by more than one row (exact id text)."""
    per_row = raw.groupBy("customer_id", "source_file", "row_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("customer_id", "source_file")
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def dq_nulls(raw: DataFrame, columns: list[str] = NOT_NULL_SOURCES) -> DataFrame:
    """Distinct (row_id, column_name) where a not-null source column is null."""
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull())
    return (raw.select("row_id", F.explode(failing).alias("column_name"))
            .dropDuplicates(["row_id", "column_name"]))


def dq_width(raw: DataFrame, widths: dict[str, int] = S.RAW_WIDTHS) -> DataFrame:
    """Distinct (row_id, column_name, length) where a value is longer than its width."""
    failing = F.filter(
        F.array(*[F.when(F.length(c) > w, F.struct(F.lit(c).alias("column_name"),
                                                   F.length(c).alias("length")))
                  for c, w in widths.items()]),
        lambda x: x.isNotNull())
    return (raw.select("row_id", F.explode(failing).alias("f"))
            .select("row_id", "f.column_name", F.col("f.length").cast("int").alias("length"))
            .dropDuplicates(["row_id", "column_name"]))


def fk_orphans(snapshot: DataFrame, contract_type: DataFrame, payment_method: DataFrame) -> DataFrame:
    """Contract and payment texts of snapshot rows matching no lookup row.

    Matching ignores ASCII case and trailing spaces; null never matches.  Both
    columns are checked in one pass over the snapshot; the lookups are broadcast
    after a size check.
    """
    names = {"contract": (contract_type, "contract_name"), "payment_method": (payment_method, "payment_method")}
    known = reduce(DataFrame.union, [lookup.select(F.lit(c).alias("column_name"), match_key(name).alias("_k"))
                                     for c, (lookup, name) in names.items()])
    counts = (snapshot.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])).alias("x"))
        .groupBy("x.column_name", "x.value").agg(F.count(F.lit(1)).alias("rows")))
    return (counts.withColumn("_k", match_key("value"))
            .join(small_side(known.distinct()), ["column_name", "_k"], "left_anti")
            .select("column_name", "value", "rows"))


def cast_failures_query(spark: SparkSession, d: str) -> DataFrame:
    return cast_failures(telco_raw(spark, d))


def dq_duplicates_query(spark: SparkSession, d: str) -> DataFrame:
    return dq_duplicates(telco_raw(spark, d))


def dq_nulls_query(spark: SparkSession, d: str) -> DataFrame:
    return dq_nulls(telco_raw(spark, d))


def dq_width_query(spark: SparkSession, d: str) -> DataFrame:
    return dq_width(telco_raw(spark, d))


def fk_orphans_query(spark: SparkSession, d: str) -> DataFrame:
    return fk_orphans(latest_snapshot(telco_raw(spark, d)),
                      read_table(spark, d, "contract_type"), read_table(spark, d, "payment_method"))


# --- Oracle SQL (DuckDB) ------------------------------------------------------

CAST_FAILURES_SQL = r"""
select * from telco_raw
where tenure is not null and not coalesce(
  regexp_full_match(regexp_replace(tenure, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
  and try_cast(regexp_replace(tenure, '^\s+|\s+$', '', 'g') as integer) is not null, false)
"""

DQ_DUPLICATES_SQL = """
select customer_id, source_file, count(*) as rows, count(distinct row_id) as distinct_rows
from telco_raw group by customer_id, source_file having count(*) > 1
"""

DQ_NULLS_SQL = "\nunion\n".join(
    f"select row_id, '{c}' as column_name from telco_raw where {c} is null"
    for c in NOT_NULL_SOURCES)

DQ_WIDTH_SQL = "\nunion\n".join(
    f"select row_id, '{c}' as column_name, cast(length({c}) as integer) as length "
    f"from telco_raw where length({c}) > {w}"
    for c, w in S.RAW_WIDTHS.items())

FK_ORPHANS_SQL = f"""
with s as ({LATEST_CUSTOMER_SNAPSHOT_SQL})
select 'contract' as column_name, contract as value, count(*) as rows from s
where not exists (select 1 from contract_type t
                  where {_KEY_SQL.format(c='t.contract_name')} = {_KEY_SQL.format(c='s.contract')})
group by contract
union all
select 'payment_method', payment_method, count(*) from s
where not exists (select 1 from payment_method t
                  where {_KEY_SQL.format(c='t.payment_method')} = {_KEY_SQL.format(c='s.payment_method')})
group by payment_method
"""
