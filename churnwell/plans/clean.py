"""Landing-table cleanup: verbatim-repeat removal, latest rows, typed clean rows.

The clean rules (the extract's own coercion rules):

* Partner, Dependents, PhoneService, PaperlessBilling, Churn: exactly 'Yes'
  is 1, exactly 'No' is 0, anything else null.
* SeniorCitizen: trimmed optional sign and digits is that int; any other row is
  quarantined, never output.
* tenure, MonthlyCharges, TotalCharges: trimmed decimal or exponent number, or
  an infinity; anything else ('NaN' too) is null.
* all other columns pass unchanged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.functions.numbers import coerce_double, strict_int
from churnwell.functions.text import exact_yes_no, extract_date, match_key
from churnwell.operators.pick import latest_per_key
from churnwell.session import work_dir
from churnwell.sources.tables import telco_raw, write_csv, write_table

log = logging.getLogger(__name__)

_TYPED = {
    **{c: exact_yes_no for c in S.YES_NO_COLUMNS},
    **{c: coerce_double for c in S.NUMERIC_COLUMNS},
    "SeniorCitizen": strict_int,
}


def _typed_columns(raw: DataFrame, id_col: str = "customer_id"):
    cols = []
    for rc, cc in S.RAW_TO_CLEAN.items():
        src = id_col if rc == "customer_id" else rc
        rule = _TYPED.get(cc)
        cols.append((rule(F.col(src)) if rule else F.col(src)).alias(cc))
    return cols


def clean_with_quarantine(raw: DataFrame) -> DataFrame:
    """Typed rows plus a ``_quarantined`` flag (SeniorCitizen not an integer)."""
    return raw.select(*_typed_columns(raw), "row_id").withColumn(
        "_quarantined", F.col("SeniorCitizen").isNull())


def clean_rows(raw: DataFrame) -> DataFrame:
    """The clean rows of landed rows: one per input row, quarantined ones left out."""
    return clean_with_quarantine(raw).filter(~F.col("_quarantined")).drop("_quarantined")


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Landed rows, unchanged, whose SeniorCitizen is not an integer."""
    return raw.filter(strict_int(F.col("senior_citizen")).isNull())


@dataclass
class EtlResult:
    clean: DataFrame
    quarantine: DataFrame
    null_counts: DataFrame


def run_etl(raw: DataFrame, out_dir: str, table: str = "telco_clean") -> EtlResult:
    """Clean landed rows, write the clean table and a CSV copy, report nulls.

    The clean table (``<out_dir>/<table>``) replaces an earlier one; the
    quarantined rows go to ``<out_dir>/<table>_quarantine``; the CSV copy with
    a header line goes to ``<out_dir>/<table>_csv``.
    """
    from churnwell.plans.profile import null_counts

    typed = clean_with_quarantine(raw)
    clean = write_table(typed.filter(~F.col("_quarantined")).drop("_quarantined"),
                        table, f"{out_dir}/{table}")
    quarantine = write_table(quarantined_rows(raw), f"{table}_quarantine",
                             f"{out_dir}/{table}_quarantine")
    write_csv(clean, f"{out_dir}/{table}_csv")
    nulls = null_counts(clean)
    for r in nulls.collect():  # one row per column: 21 rows
        log.info("nulls %s = %d", r["column_name"], r["nulls"])
    return EtlResult(clean, quarantine, nulls)


def etl_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every landed row (repeats included) into typed rows; writes telco_clean."""
    return run_etl(telco_raw(spark, data_dir), work_dir(spark, "etl")).clean


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows of the landing table, not written (for profiling)."""
    return clean_rows(telco_raw(spark, data_dir))


def dedupe_landing(raw: DataFrame) -> DataFrame:
    """One row per distinct row_id; rows sharing a row_id are verbatim copies.

    Rows with different row_id are all kept even if every other column agrees.
    """
    return raw.dropDuplicates(["row_id"]).select(*S.RAW_COLUMNS)


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Each subscriber's most recent extract row.

    Ids match ignoring ASCII case and trailing spaces (the output id is that
    upper-cased form).  The row with the latest extract date (from the file
    name), then latest load time, then greatest row_id wins, so a late-landed
    older extract never beats a newer one.
    """
    keyed = raw.select(
        match_key("customer_id").alias("_cid"),
        extract_date("source_file").alias("extract_date"),
        *[c for c in S.RAW_COLUMNS if c != "customer_id"],
    )
    payload = [c for c in S.RAW_COLUMNS if c not in ("customer_id", "load_dttm", "row_id")]
    picked = latest_per_key(keyed, ["_cid"], ["extract_date", "load_dttm", "row_id"], payload)
    return picked.select(
        F.col("_cid").alias("customer_id"), "extract_date",
        *[c for c in S.RAW_COLUMNS if c != "customer_id"])


def model_rows_frame(raw: DataFrame) -> DataFrame:
    """One labelled row per subscriber: the latest row, cleaned, Churn 0 or 1.

    A subscriber whose latest row is quarantined or has an unusable Churn is
    left out; no older row replaces it.
    """
    snap = latest_snapshot(raw)
    typed = snap.select(*_typed_columns(snap), "extract_date")
    cols = [S.ID, "extract_date", *S.CLEAN_BUSINESS[1:]]
    return typed.filter(F.col("SeniorCitizen").isNotNull() & F.col("Churn").isin(0, 1)) \
        .select(*cols)


def model_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the model table; returns it read back."""
    rows = model_rows_frame(telco_raw(spark, data_dir))
    return write_table(rows, "model_rows", f"{work_dir(spark, 'model')}/model_rows")


# --- Oracle SQL (DuckDB) ------------------------------------------------------

# Landed rows with every clean rule applied and the quarantine flag.
_TYPED_SQL = r"""
select {id} as customerID, gender,
  case when regexp_full_match(regexp_replace(senior_citizen, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
       then try_cast(regexp_replace(senior_citizen, '^\s+|\s+$', '', 'g') as integer) end as SeniorCitizen,
  {yn_partner} as Partner, {yn_dependents} as Dependents,
  {num_tenure} as tenure,
  {yn_phone_service} as PhoneService,
  multiple_lines as MultipleLines, internet_service as InternetService,
  online_security as OnlineSecurity, online_backup as OnlineBackup,
  device_protection as DeviceProtection, tech_support as TechSupport,
  streaming_tv as StreamingTV, streaming_movies as StreamingMovies, contract as Contract,
  {yn_paperless_billing} as PaperlessBilling, payment_method as PaymentMethod,
  {num_monthly_charges} as MonthlyCharges, {num_total_charges} as TotalCharges,
  {yn_churn} as Churn{extra}
from {source}
"""


def _yn(c: str) -> str:
    return f"case when {c} = 'Yes' then 1 when {c} = 'No' then 0 end"


def _num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"case when regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"then try_cast({t} as double) "
            f"when regexp_full_match({t}, '(?i)[+-]?(inf|infinity)') "
            f"then case when starts_with({t}, '-') then '-inf'::double else 'inf'::double end end")


def typed_sql(source: str, id_expr: str = "customer_id", extra: str = ", row_id") -> str:
    return _TYPED_SQL.format(
        id=id_expr, source=source, extra=extra,
        **{f"yn_{c}": _yn(c) for c in ["partner", "dependents", "phone_service",
                                       "paperless_billing", "churn"]},
        **{f"num_{c}": _num(c) for c in ["tenure", "monthly_charges", "total_charges"]},
    )


# The clean rows of telco_raw (quarantined rows left out).
CLEAN_ROWS_SQL = f"select * from ({typed_sql('telco_raw')}) t where SeniorCitizen is not null"
ETL_CLEAN_SQL = CLEAN_ROWS_SQL

# Upper-case ASCII letters and drop trailing spaces: the id matching key.
_KEY_SQL = ("translate(regexp_replace({c}, ' +$', ''), 'abcdefghijklmnopqrstuvwxyz', "
            "'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")
_EXTRACT_DATE_SQL = "cast(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) as date)"

DEDUPE_LANDING_SQL = """
select distinct * from telco_raw
"""

LATEST_CUSTOMER_SNAPSHOT_SQL = f"""
select * exclude (rn) from (
  select {_KEY_SQL.format(c='customer_id')} as customer_id, {_EXTRACT_DATE_SQL} as extract_date,
    * exclude (customer_id),
    row_number() over (partition by {_KEY_SQL.format(c='customer_id')}
                       order by {_EXTRACT_DATE_SQL} desc, load_dttm desc, row_id desc) as rn
  from telco_raw) where rn = 1
"""

MODEL_ROWS_SQL = f"""
select customerID, extract_date, * exclude (customerID, extract_date) from (
  {typed_sql('(' + LATEST_CUSTOMER_SNAPSHOT_SQL + ')', extra=', extract_date')}
) t where SeniorCitizen is not null and Churn in (0, 1)
"""


# --- queries over a data folder --------------------------------------------------

def etl_clean_query(spark: SparkSession, d: str) -> DataFrame:
    return etl_clean(spark, d)


def dedupe_landing_query(spark: SparkSession, d: str) -> DataFrame:
    return dedupe_landing(telco_raw(spark, d))


def latest_customer_snapshot_query(spark: SparkSession, d: str) -> DataFrame:
    return latest_snapshot(telco_raw(spark, d))


def model_rows_query(spark: SparkSession, d: str) -> DataFrame:
    return model_rows_table(spark, d)
