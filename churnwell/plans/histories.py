"""What subscribers' extracts show over time: how long they stay, and where their histories contradict themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.functions.numbers import is_finite, money_decimal, strict_int
from churnwell.functions.text import extract_date, match_key
from churnwell.operators.pick import latest_per_key
from churnwell.plans.analytics import _MONEY_SQL
from churnwell.plans.clean import MODEL_ROWS_SQL, _EXTRACT_DATE_SQL, _KEY_SQL, model_rows_frame
from churnwell.sources.tables import telco_raw


def tenure_survival(model: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per contract, of the share of subscribers still there after each tenure.

    Subscribers who haven't left count as at risk up to their tenure and not beyond.
    Rows are counted per contract and tenure first, so the windows see months, not subscribers.
    """
    counts = model.where(is_finite("tenure")).groupBy(F.col("Contract").alias("contract"), "tenure").agg(
        F.count("*").alias("n"), F.count_if(F.col(S.TARGET) == 1).cast("long").alias("churned"))
    by_tenure = Window.partitionBy("contract").orderBy("tenure")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(by_tenure.rowsBetween(0, Window.unboundedFollowing)))
    stayed = F.product(1 - F.col("churned") / F.col("at_risk"))
    return at_risk.select("contract", "tenure", "at_risk", "churned",
                          stayed.over(by_tenure.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))


def extract_history_breaks(raw: DataFrame) -> DataFrame:
    """(customer_id, extract_date, problem) where a subscriber's monthly extracts contradict each other.

    ``missing``: no row at an extract date between the first and the last one.  ``returned``: a
    row after one that says the subscriber left.  ``tenure``: it didn't grow by the months since
    the previous row.  ``total_charges``: lower than in the previous row.  Rows reduce to one per
    subscriber and extract date before the window, so a placeholder id stays small.
    """
    day = extract_date("source_file").alias("extract_date")
    picked = latest_per_key(
        raw.select(match_key("customer_id").alias("customer_id"), day, "load_dttm", "row_id", "churn",
                   strict_int("tenure").alias("tenure"), money_decimal("total_charges").alias("total")),
        ["customer_id", "extract_date"], ["load_dttm", "row_id"], ["churn", "tenure", "total"])
    history = Window.partitionBy("customer_id").orderBy("extract_date")
    before = history.rowsBetween(Window.unboundedPreceding, -1)
    rows = picked.select(
        "customer_id", "extract_date", "tenure", "total",
        F.lag("extract_date").over(history).alias("last_date"), F.lag("tenure").over(history).alias("last_tenure"),
        F.lag("total").over(history).alias("last_total"),
        F.max(F.when(F.col("churn") == "Yes", 1)).over(before).alias("left"))
    months = 12 * (F.year("extract_date") - F.year("last_date")) + F.month("extract_date") - F.month("last_date")
    problems = F.array_compact(F.array(
        F.when(F.col("left") == 1, "returned"),
        F.when(F.col("tenure") - F.col("last_tenure") != months, "tenure"),
        F.when(F.col("total") < F.col("last_total"), "total_charges")))
    found = rows.select("customer_id", "extract_date", F.explode(problems).alias("problem"))
    dates = raw.select(day).agg(F.collect_set("extract_date").alias("dates")).scalar()  # one for each month
    gaps = rows.where("last_date is not null").select(
        "customer_id", "extract_date", "last_date", F.explode(dates).alias("date")).where(
        "date > last_date and date < extract_date")
    return found.union(gaps.select("customer_id", "date", F.lit("missing")))


def tenure_survival_query(spark: SparkSession, d: str) -> DataFrame:
    return tenure_survival(model_rows_frame(telco_raw(spark, d)))


def extract_history_breaks_query(spark: SparkSession, d: str) -> DataFrame:
    return extract_history_breaks(telco_raw(spark, d))


TENURE_SURVIVAL_SQL = f"""
with m as (select Contract as contract, tenure, Churn from ({MODEL_ROWS_SQL}) where isfinite(tenure)),
g as (select contract, tenure, count(*) filter (where Churn = 1) as churned from m group by all),
r as (select g.*, (select count(*) from m where m.contract is not distinct from g.contract
                   and m.tenure >= g.tenure) as at_risk from g)
select contract, tenure, at_risk, churned,
  product(1 - churned / at_risk) over (partition by contract order by tenure) as survival from r
"""

EXTRACT_HISTORY_BREAKS_SQL = f"""
with k as (
  select {_KEY_SQL.format(c='customer_id')} as id, {_EXTRACT_DATE_SQL} as d, churn, tenure, total_charges,
    row_number() over (partition by {_KEY_SQL.format(c='customer_id')}, {_EXTRACT_DATE_SQL}
                       order by load_dttm desc, row_id desc) as rn
  from telco_raw),
p as (select id, d, churn, {_MONEY_SQL.format(c='total_charges')} as total,
  case when regexp_full_match(regexp_replace(tenure, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
       then try_cast(regexp_replace(tenure, '^\\s+|\\s+$', '', 'g') as integer) end as t from k where rn = 1),
w as (select *, lag(d) over h as pd, lag(t) over h as pt, lag(total) over h as ptotal
      from p window h as (partition by id order by d))
select id as customer_id, d as extract_date, 'returned' as problem from p
  where exists (select 1 from p q where q.id = p.id and q.d < p.d and q.churn = 'Yes')
union all select id, d, 'tenure' from w where t - pt <> date_diff('month', pd, d)
union all select id, d, 'total_charges' from w where total < ptotal
union all select w.id, a.d, 'missing' from w join (select distinct d from p) a on a.d > w.pd and a.d < w.d
"""
