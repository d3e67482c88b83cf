"""What moves the subscriber base from month to month: charges gained and lost, and contract changes.

A subscriber's row at an extract date is the one landed last.  Rows reduce to one per
subscriber and date before any window, so a window partition holds at most one row per date,
also for a placeholder id that many accounts share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwell.functions.numbers import money_decimal, strict_int
from churnwell.functions.text import ascii_upper, extract_date, match_key, strip_ws
from churnwell.operators.pick import latest_per_key
from churnwell.plans.analytics import _MONEY_SQL, tenure_band
from churnwell.plans.clean import _EXTRACT_DATE_SQL, _KEY_SQL
from churnwell.sources.tables import telco_raw

# Extract dates over which a subscriber's stay is followed after a contract change.
FOLLOWED_DATES = 6


def numbered_rows(raw: DataFrame, columns: list[str]) -> tuple[DataFrame, list[dt.date]]:
    """One row per subscriber and extract date with ``n``, the date's number among all dates, and those dates."""
    keyed = raw.select(match_key("customer_id").alias("cid"), extract_date("source_file").alias("extract_date"),
                       "load_dttm", "row_id", *columns)
    dates = sorted(r[0] for r in keyed.select("extract_date").distinct().collect() if r[0])  # one for each month
    number = F.array_position(F.array(*map(F.lit, dates)).cast("array<date>"), F.col("extract_date")).cast("int")
    picked = latest_per_key(keyed, ["cid", "extract_date"], ["load_dttm", "row_id"], columns)
    return picked.withColumn("n", number), dates


def revenue_bridge(raw: DataFrame) -> DataFrame:
    """Per extract date, how the monthly charges billed came from those of the date before.

    Subscribers who left (churn 'Yes') are not billed.  An unreadable charge counts as the
    subscriber's last readable one, or 0.  opening + added + returned + raised - cut - lost = closing.
    """
    rows, _ = numbered_rows(raw, ["churn", "monthly_charges"])
    history = Window.partitionBy("cid").orderBy("n")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("cid", "n", "extract_date", (~F.col("churn").eqNullSafe("Yes")).alias("billed"),
                       F.coalesce(F.last(money_decimal("monthly_charges"), True).over(so_far), F.lit(0)).alias("charge"))
    before = F.lag(F.when(F.col("billed"), F.struct("n", "charge"))).over(history)
    rows = rows.select("*", before.alias("before"), F.lead(F.when(F.col("billed"), F.col("n"))).over(history).alias("next"),
                       F.max("billed").over(history.rowsBetween(Window.unboundedPreceding, -1)).alias("known"))
    stayed = F.coalesce(F.col("before.n") == F.col("n") - 1, F.lit(False))
    rise = F.col("charge") - F.col("before.charge")

    def total(which: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("billed") & which, amount)), F.lit(0)).cast("decimal(18,2)")

    charge, known = F.col("charge"), F.coalesce("known", F.lit(False))
    months = rows.groupBy("n", "extract_date").agg(
        total(~known, charge).alias("added"), total(known & ~stayed, charge).alias("returned"),
        total(stayed & (rise > 0), rise).alias("raised"), total(stayed & (rise < 0), -rise).alias("cut"),
        total(F.lit(True), charge).alias("closing"),
        total(~F.coalesce(F.col("next") == F.col("n") + 1, F.lit(False)), charge).alias("leaving"))
    earlier = months.select((F.col("n") + 1).alias("n"), F.col("closing").alias("opening"), F.col("leaving").alias("lost"))
    return months.join(earlier, "n", "left").fillna(0, ["opening", "lost"]).select(
        "extract_date", *[F.col(c).cast("decimal(18,2)").alias(c)
                          for c in ["opening", "added", "returned", "raised", "cut", "lost", "closing"]])


def contract_switch_effect(raw: DataFrame, followed: int = FOLLOWED_DATES) -> DataFrame:
    """Do subscribers who move from a monthly to a longer contract leave less often than similar ones who don't?

    Each switcher is compared with the subscribers who kept their monthly contract at that date
    and had the same internet service, payment method and tenure band at the date before.  Leaving
    means churn 'Yes' at one of the ``followed`` next extract dates.  Subscribers are counted per
    group of peers, so no pairs are formed.
    """
    rows, dates = numbered_rows(raw, ["churn", "contract", "internet_service", "payment_method", "tenure"])
    history = Window.partitionBy("cid").orderBy("n")
    at = {c: ascii_upper(strip_ws(c)) for c in ["contract", "internet_service", "payment_method"]}
    was = F.lag(F.struct("n", *[v.alias(c) for c, v in at.items()], tenure_band(strict_int("tenure"), None).alias("band")))
    cases = rows.select(
        "n", "churn", at["contract"].alias("now"), was.over(history).alias("was"),
        F.coalesce(F.max(F.col("churn") == "Yes").over(history.rangeBetween(1, followed)), F.lit(False)).alias("gone")
    ).where((F.col("churn") == "No") & (F.col("n") <= len(dates) - followed)
            & (F.col("was.n") == F.col("n") - 1) & (F.col("was.contract") == "MONTH-TO-MONTH"))

    def counts(contract: str) -> list[Column]:
        has = F.col("now") == contract.upper()
        return [F.count_if(has).alias("all"), F.count_if(has & F.col("gone")).alias("gone")]

    targets = ["One year", "Two year"]
    peers = cases.groupBy("n", "was.internet_service", "was.payment_method", "was.band").agg(
        F.struct(*counts("Month-to-month")).alias("kept"),
        F.array(*[F.struct(F.lit(t).alias("new_contract"), *counts(t)) for t in targets]).alias("moved"))
    moved = peers.select("kept", F.inline("moved")).where("all > 0")
    matched = F.when(F.col("kept.all") > 0, F.col("all"))
    return moved.groupBy("new_contract").agg(
        F.sum("all").alias("switchers"), F.coalesce(F.sum(matched), F.lit(0)).alias("matched"),
        (F.sum(F.when(matched.isNotNull(), F.col("gone"))) / F.sum(matched)).alias("leave_rate"),
        (F.sum(matched * F.col("kept.gone") / F.when(F.col("kept.all") > 0, F.col("kept.all"))) / F.sum(matched))
        .alias("peer_leave_rate"))


def revenue_bridge_query(spark: SparkSession, d: str) -> DataFrame:
    return revenue_bridge(telco_raw(spark, d))


def contract_switch_effect_query(spark: SparkSession, d: str) -> DataFrame:
    return contract_switch_effect(telco_raw(spark, d))


# --- Reference SQL (DuckDB) -----------------------------------------------------

_PICKED_SQL = f"""
k as (
  select *, {_KEY_SQL.format(c='customer_id')} as cid, {_EXTRACT_DATE_SQL} as d,
    row_number() over (partition by {_KEY_SQL.format(c='customer_id')}, {_EXTRACT_DATE_SQL}
                       order by load_dttm desc, row_id desc) as rn
  from telco_raw),
dates as (select d, row_number() over (order by d) as n from (select distinct d from k)),
p as (select k.*, n from k join dates using (d) where rn = 1)
"""

REVENUE_BRIDGE_SQL = f"""
with {_PICKED_SQL},
m as (select cid, n, churn, {_MONEY_SQL.format(c='monthly_charges')} as money from p),
b as (select cid, n, coalesce(money, (select arg_max(e.money, e.n) from m e
                                      where e.cid = m.cid and e.n < m.n and e.money is not null), 0) as charge
      from m where churn is distinct from 'Yes'),
s as (select cid, min(n) as since from b group by cid),
c as (select dates.n, d, now.charge as now, old.charge as old, s.since
      from dates join s on true left join b now on now.cid = s.cid and now.n = dates.n
      left join b old on old.cid = s.cid and old.n = dates.n - 1)
select d as extract_date, coalesce(sum(old), 0)::decimal(18,2) as opening,
  coalesce(sum(now) filter (since = n), 0)::decimal(18,2) as added,
  coalesce(sum(now) filter (since < n and old is null), 0)::decimal(18,2) as returned,
  coalesce(sum(now - old) filter (now > old), 0)::decimal(18,2) as raised,
  coalesce(sum(old - now) filter (now < old), 0)::decimal(18,2) as cut,
  coalesce(sum(old) filter (now is null), 0)::decimal(18,2) as lost,
  coalesce(sum(now), 0)::decimal(18,2) as closing
from c group by d
"""


def _plain(c: str) -> str:
    return _KEY_SQL.format(c=f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')")


CONTRACT_SWITCH_EFFECT_SQL = f"""
with {_PICKED_SQL},
t as (select cid, n, churn, {_plain('contract')} as contract, {_plain('internet_service')} as internet,
        {_plain('payment_method')} as payment,
        case when regexp_full_match(regexp_replace(tenure, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
             then try_cast(regexp_replace(tenure, '^\\s+|\\s+$', '', 'g') as int) end as months from p),
cases as (
  select now.cid, now.n, now.contract, old.internet, old.payment,
    case when old.months < 0 then null when old.months <= 12 then 1 when old.months <= 24 then 2
         when old.months <= 48 then 3 when old.months <= 60 then 4 when old.months > 60 then 5 end as band,
    exists (select 1 from t l where l.cid = now.cid and l.n between now.n + 1 and now.n + 6 and l.churn = 'Yes') as gone
  from t now join t old on old.cid = now.cid and old.n = now.n - 1
  where now.churn = 'No' and old.contract = 'MONTH-TO-MONTH' and now.n + 6 <= (select max(n) from dates)),
pairs as (
  select s.cid, s.n, s.contract, any_value(s.gone) as gone, count(q.cid) as peers, avg(q.gone::int) as peer_rate
  from cases s left join cases q on q.contract = 'MONTH-TO-MONTH' and q.n = s.n
    and q.internet is not distinct from s.internet and q.payment is not distinct from s.payment
    and q.band is not distinct from s.band
  where s.contract in ('ONE YEAR', 'TWO YEAR') group by s.cid, s.n, s.contract)
select case contract when 'ONE YEAR' then 'One year' else 'Two year' end as new_contract, count(*) as switchers,
  count(*) filter (peers > 0) as matched, avg(gone::int) filter (peers > 0) as leave_rate,
  avg(peer_rate) as peer_leave_rate
from pairs group by contract
"""
