"""Churn analytics over subscribers and monthly extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.functions.numbers import is_finite, money_decimal
from churnwell.functions.text import extract_date, match_key
from churnwell.operators.pick import latest_per_key
from churnwell.plans.clean import (
    MODEL_ROWS_SQL, _EXTRACT_DATE_SQL, _KEY_SQL, model_rows_frame,
)
from churnwell.sources.tables import telco_raw

# Tenure bands (months): upper bounds, inclusive, and their labels.
TENURE_BANDS = [(12, "0-12"), (24, "13-24"), (48, "25-48"), (60, "49-60")]
TENURE_TOP_BAND = "61+"

# Payment methods in trimmed upper case, the form they are compared in.
PAYMENT_METHODS = ["ELECTRONIC CHECK", "MAILED CHECK", "BANK TRANSFER (AUTOMATIC)", "CREDIT CARD (AUTOMATIC)"]


def tenure_band(c: Column, unknown: str | None = "unknown") -> Column:
    """Band label of a tenure in months; null or negative gives ``unknown``."""
    expr = F.when(c.isNull() | (c < 0), F.lit(unknown))
    for hi, label in TENURE_BANDS:
        expr = expr.when(c <= hi, F.lit(label))
    return expr.otherwise(F.lit(TENURE_TOP_BAND))


def churn_rate_by_segment(model: DataFrame) -> DataFrame:
    """Subscribers, churned and churn rate per (contract, internet service, payment method)."""
    return (model.groupBy(F.col("Contract").alias("contract"),
                          F.col("InternetService").alias("internet_service"),
                          F.col("PaymentMethod").alias("payment_method"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("Churn") == 1).cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def churn_by_tenure_group(model: DataFrame) -> DataFrame:
    """Subscribers, churned, churn rate and mean monthly charge per tenure band."""
    mc = F.col("MonthlyCharges")
    return (model.groupBy(tenure_band(F.col("tenure")).alias("tenure_group"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("Churn") == 1).cast("long").alias("churned"),
                 F.avg(F.when(is_finite(mc), mc)).alias("avg_monthly_charges"))
            .select("tenure_group", "customers", "churned",
                    (F.col("churned") / F.col("customers")).alias("churn_rate"),
                    "avg_monthly_charges"))


def monthly_churn_trend(raw: DataFrame) -> DataFrame:
    """Per extract date: subscribers, leavers, churn rate and monthly charges lost.

    One row per (subscriber, extract date) is picked (latest load, then greatest
    row_id) with a partially aggregated max, so a hot placeholder id costs one
    row per map task.
    """
    keyed = raw.select(match_key("customer_id").alias("cid"),
                       extract_date("source_file").alias("extract_date"),
                       "load_dttm", "row_id", "churn", "monthly_charges")
    picked = latest_per_key(keyed, ["cid", "extract_date"], ["load_dttm", "row_id"],
                            ["churn", "monthly_charges"])
    left = F.col("churn") == "Yes"
    return (picked.groupBy("extract_date")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(left).cast("long").alias("churned"),
                 F.coalesce(F.sum(F.when(left, money_decimal("monthly_charges"))),
                            F.lit(0)).cast("decimal(18,2)").alias("lost_monthly_charges"))
            .select("extract_date", "customers", "churned",
                    (F.col("churned") / F.col("customers")).alias("churn_rate"),
                    "lost_monthly_charges"))


def presence(raw: DataFrame) -> DataFrame:
    """Distinct (subscriber, extract date) pairs; ids matched ignoring ASCII case and trailing spaces."""
    return raw.select(match_key("customer_id").alias("cid"),
                      extract_date("source_file").alias("extract_date")).distinct()


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Subscribers of each first-seen extract month still present in later extract months.

    cohort_month is a subscriber's first extract date; for every extract date
    at or after it: months_since (whole months), active (cohort members in
    that extract), cohort_size and retention = active / cohort_size.
    """
    seen = presence(raw)
    first = seen.groupBy("cid").agg(F.min("extract_date").alias("cohort_month"))
    joined = seen.join(first, "cid")
    active = joined.groupBy("cohort_month", "extract_date").agg(F.count(F.lit(1)).alias("active"))
    size = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(size, "cohort_month")
            .select("cohort_month", "extract_date",
                    F.months_between("extract_date", "cohort_month").cast("int").alias("months_since"),
                    "active", "cohort_size",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def payment_migration(raw: DataFrame) -> DataFrame:
    """Subscribers moving between payment methods from one extract date to their next.

    Per subscriber and extract date the row of the latest-row order is used;
    methods compare trimmed and ignoring ASCII case (output trimmed, upper-case).
    Dates with a null or damaged method are passed over, so they are no switch.
    Each subscriber's consecutive other dates form one transition; a row per
    (from, to) pair with a change counts transitions and subscribers.
    """
    from pyspark.sql import Window

    from churnwell.functions.text import ascii_upper, strip_ws

    keyed = raw.select(match_key("customer_id").alias("cid"),
                       extract_date("source_file").alias("extract_date"),
                       "load_dttm", "row_id", "payment_method")
    picked = latest_per_key(keyed, ["cid", "extract_date"], ["load_dttm", "row_id"], ["payment_method"])
    pm = ascii_upper(strip_ws("payment_method"))
    picked = picked.where(pm.isin(PAYMENT_METHODS))
    w = Window.partitionBy("cid").orderBy("extract_date")
    steps = picked.select("cid", F.lag(pm).over(w).alias("from_method"), pm.alias("to_method"),
                          F.row_number().over(w).alias("_n"))
    moved = steps.filter((F.col("_n") > 1) & ~F.col("from_method").eqNullSafe(F.col("to_method")))
    return moved.groupBy("from_method", "to_method").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("cid").alias("subscribers"))


def churn_rate_by_segment_query(spark: SparkSession, d: str) -> DataFrame:
    return churn_rate_by_segment(model_rows_frame(telco_raw(spark, d)))


def churn_by_tenure_group_query(spark: SparkSession, d: str) -> DataFrame:
    return churn_by_tenure_group(model_rows_frame(telco_raw(spark, d)))


def monthly_churn_trend_query(spark: SparkSession, d: str) -> DataFrame:
    return monthly_churn_trend(telco_raw(spark, d))


def cohort_retention_query(spark: SparkSession, d: str) -> DataFrame:
    return cohort_retention(telco_raw(spark, d))


def payment_migration_query(spark: SparkSession, d: str) -> DataFrame:
    return payment_migration(telco_raw(spark, d))


# --- Oracle SQL (DuckDB) ------------------------------------------------------

CHURN_RATE_BY_SEGMENT_SQL = f"""
select Contract as contract, InternetService as internet_service, PaymentMethod as payment_method,
  count(*) as customers, count(*) filter (where Churn = 1) as churned,
  count(*) filter (where Churn = 1) / count(*) as churn_rate
from ({MODEL_ROWS_SQL}) group by all
"""

CHURN_BY_TENURE_GROUP_SQL = f"""
select case when tenure is null or tenure < 0 then 'unknown' when tenure <= 12 then '0-12'
            when tenure <= 24 then '13-24' when tenure <= 48 then '25-48'
            when tenure <= 60 then '49-60' else '61+' end as tenure_group,
  count(*) as customers, count(*) filter (where Churn = 1) as churned,
  count(*) filter (where Churn = 1) / count(*) as churn_rate,
  avg(MonthlyCharges) filter (where isfinite(MonthlyCharges)) as avg_monthly_charges
from ({MODEL_ROWS_SQL}) group by 1
"""

_MONEY_SQL = ("case when regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
              "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') then try_cast(regexp_replace({c}, "
              "'^\\s+|\\s+$', '', 'g') as decimal(10,2)) end")

MONTHLY_CHURN_TREND_SQL = f"""
with k as (
  select {_KEY_SQL.format(c='customer_id')} as cid, {_EXTRACT_DATE_SQL} as extract_date,
    churn, monthly_charges,
    row_number() over (partition by {_KEY_SQL.format(c='customer_id')}, {_EXTRACT_DATE_SQL}
                       order by load_dttm desc, row_id desc) as rn
  from telco_raw)
select extract_date, count(*) as customers, count(*) filter (where churn = 'Yes') as churned,
  count(*) filter (where churn = 'Yes') / count(*) as churn_rate,
  cast(coalesce(sum({_MONEY_SQL.format(c='monthly_charges')}) filter (where churn = 'Yes'), 0)
       as decimal(18,2)) as lost_monthly_charges
from k where rn = 1 group by extract_date
"""


def churn_by_charge_change(raw: DataFrame, model: DataFrame) -> DataFrame:
    """Churn rate by how much a subscriber's monthly charge changed over their last three extracts.

    Rows reduce to one for each subscriber and extract date before they are
    gathered, so a placeholder id with very many rows stays small.
    """
    day = extract_date("source_file").alias("day")
    per_day = latest_per_key(raw.select(match_key("customer_id").alias("cid"), day, "load_dttm", "row_id",
                                        money_decimal("monthly_charges").alias("charge")),
                             ["cid", "day"], ["load_dttm", "row_id"], ["charge"])
    days = F.reverse(F.array_sort(F.collect_list(F.struct("day", "charge"))))  # one for each month at most
    change = per_day.groupBy("cid").agg(days.alias("days")).select(
        "cid", (F.get("days", F.lit(0)).charge - F.get("days", F.lit(2)).charge).alias("change"))
    band = (F.when(F.col("change") < -5, "down over 5").when(F.col("change") < 0, "down to 5")
            .when(F.col("change") == 0, "same").when(F.col("change") <= 5, "up to 5")
            .when(F.col("change") > 5, "up over 5").otherwise("unknown"))
    return (model.select(match_key(S.ID).alias("cid"), S.TARGET).join(change, "cid", "left")
            .groupBy(band.alias("charge_change"))
            .agg(F.count("*").alias("customers"), F.count_if(F.col(S.TARGET) == 1).cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def churn_by_charge_change_query(spark: SparkSession, d: str) -> DataFrame:
    raw = telco_raw(spark, d)
    return churn_by_charge_change(raw, model_rows_frame(raw))


COHORT_RETENTION_SQL = f"""
with seen as (select distinct {_KEY_SQL.format(c='customer_id')} as cid, {_EXTRACT_DATE_SQL} as extract_date
              from telco_raw),
first as (select cid, min(extract_date) as cohort_month from seen group by cid),
size as (select cohort_month, count(*) as cohort_size from first group by cohort_month)
select f.cohort_month, s.extract_date,
  cast(date_diff('month', f.cohort_month, s.extract_date) as integer) as months_since,
  count(*) as active, any_value(z.cohort_size) as cohort_size, count(*) / any_value(z.cohort_size) as retention
from seen s join first f using (cid) join size z on z.cohort_month = f.cohort_month
group by f.cohort_month, s.extract_date
"""

PAYMENT_MIGRATION_SQL = f"""
with k as (
  select {_KEY_SQL.format(c='customer_id')} as cid, {_EXTRACT_DATE_SQL} as d, payment_method,
    row_number() over (partition by {_KEY_SQL.format(c='customer_id')}, {_EXTRACT_DATE_SQL}
                       order by load_dttm desc, row_id desc) as rn
  from telco_raw),
p as (select cid, d, translate(regexp_replace(payment_method, '^\\s+|\\s+$', '', 'g'),
                               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') as m
      from k where rn = 1),
q as (select * from p where m in ({', '.join(f"'{m}'" for m in PAYMENT_METHODS)})),
s as (select cid, lag(m) over (partition by cid order by d) as from_method, m as to_method,
             row_number() over (partition by cid order by d) as n from q)
select from_method, to_method, count(*) as transitions, count(distinct cid) as subscribers
from s where n > 1 and from_method is distinct from to_method group by all
"""

CHURN_BY_CHARGE_CHANGE_SQL = f"""
with k as (
  select {_KEY_SQL.format(c='customer_id')} as cid, {_EXTRACT_DATE_SQL} as d,
    {_MONEY_SQL.format(c='monthly_charges')} as charge,
    row_number() over (partition by {_KEY_SQL.format(c='customer_id')}, {_EXTRACT_DATE_SQL}
                       order by load_dttm desc, row_id desc) as rn
  from telco_raw),
r as (select cid, charge, row_number() over (partition by cid order by d desc) as n from k where rn = 1),
c as (select a.cid, a.charge - b.charge as change from r a join r b on a.cid = b.cid and a.n = 1 and b.n = 3)
select case when change < -5 then 'down over 5' when change < 0 then 'down to 5' when change = 0 then 'same'
            when change <= 5 then 'up to 5' when change > 5 then 'up over 5' else 'unknown' end as charge_change,
  count(*) as customers, count(*) filter (where Churn = 1) as churned,
  count(*) filter (where Churn = 1) / count(*) as churn_rate
from ({MODEL_ROWS_SQL}) m left join c on c.cid = {_KEY_SQL.format(c='m.customerID')} group by 1
"""
