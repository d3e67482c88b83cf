"""Evaluation of scores and rules against the churn label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.operators.metrics import classification_report, pr_curve, roc_auc
from churnwell.plans.clean import MODEL_ROWS_SQL, model_rows_frame
from churnwell.sources.tables import telco_raw


def contract_rule(model: DataFrame) -> DataFrame:
    """The rule prediction: 1 for a 'Month-to-month' contract (exact text), else 0."""
    return model.select(F.col(S.TARGET).alias("truth"),
                        F.when(F.col("Contract") == "Month-to-month", 1).otherwise(0).alias("pred"))


def roc_auc_query(spark: SparkSession, d: str) -> DataFrame:
    return roc_auc(model_rows_frame(telco_raw(spark, d)), "MonthlyCharges", S.TARGET)


def pr_curve_query(spark: SparkSession, d: str) -> DataFrame:
    return pr_curve(model_rows_frame(telco_raw(spark, d)), "MonthlyCharges", S.TARGET)


def classification_report_query(spark: SparkSession, d: str) -> DataFrame:
    return classification_report(contract_rule(model_rows_frame(telco_raw(spark, d))), "truth", "pred")


# --- Oracle SQL (DuckDB) ------------------------------------------------------

_SCORE_COUNTS_SQL = f"""
g as (select MonthlyCharges as s, count(*) filter (where Churn = 1) as pos,
             count(*) filter (where Churn = 0) as neg
      from ({MODEL_ROWS_SQL}) where MonthlyCharges is not null group by 1),
c as (select *, sum(neg) over (order by s rows between unbounded preceding and 1 preceding) as nb,
             sum(pos) over (order by s rows between unbounded preceding and 1 preceding) as pb
      from g)
"""

ROC_AUC_SQL = f"""
with {_SCORE_COUNTS_SQL}
select coalesce(sum(pos), 0)::bigint as positives, coalesce(sum(neg), 0)::bigint as negatives,
  case when sum(pos) > 0 and sum(neg) > 0
       then sum(pos * (coalesce(nb, 0) + neg / 2.0)) / (sum(pos) * sum(neg)) end as auc
from c
"""

PR_CURVE_SQL = f"""
with {_SCORE_COUNTS_SQL},
t as (select sum(pos) as P, sum(neg) as N from g)
select s as threshold, (P - coalesce(pb, 0))::bigint as tp, (N - coalesce(nb, 0))::bigint as fp,
  (P - coalesce(pb, 0)) / ((P - coalesce(pb, 0)) + (N - coalesce(nb, 0))) as precision,
  case when P > 0 then (P - coalesce(pb, 0)) / P end as recall
from c, t
"""

CLASSIFICATION_REPORT_SQL = f"""
with m as (select Churn as y, case when Contract = 'Month-to-month' then 1 else 0 end as p
           from ({MODEL_ROWS_SQL})),
k as (select c, count(*) filter (where y = c and p = c) as tp, count(*) filter (where p = c) as pr,
             count(*) filter (where y = c) as sup
      from m, (values (0), (1)) v(c) group by c),
r as (select c, case when pr = 0 then 0 else tp / pr end as precision,
             case when sup = 0 then 0 else tp / sup end as recall, sup from k),
f as (select *, case when precision + recall = 0 then 0
                     else 2 * precision * recall / (precision + recall) end as f1 from r),
n as (select count(*) as total, count(*) filter (where y = p) as correct from m)
select cast(c as varchar) as row_label, precision, recall, f1, sup::bigint as support from f
union all select 'accuracy', null, null, case when total = 0 then 0 else correct / total end, total from n
union all select 'macro avg', avg(precision), avg(recall), avg(f1), (select total from n) from f
union all select 'weighted avg', sum(precision * sup) / sum(sup), sum(recall * sup) / sum(sup),
  sum(f1 * sup) / sum(sup), sum(sup)::bigint from f
"""
