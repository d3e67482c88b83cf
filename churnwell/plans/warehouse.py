"""Insert-only staging load, surrogate keys, star schema, merge and history.

The staging area is five Parquet tables in one folder: contract_type,
payment_method, customer, service_profile and customer_contract.  Each load
reads the latest extract row per subscriber, keeps the source rows whose
business key is not yet in its target (a left anti join -- the NOT EXISTS of
the load), gives them new surrogate keys max+1 ... max+n, and appends them.
Running a load again with the same input adds nothing.

Business keys match ignoring ASCII case and trailing spaces.  Lookups are
broadcast after a size check; customer joins are shuffle joins, since the
customer table grows with the data.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwell import schemas as S
from churnwell.functions.numbers import money_decimal, senior_flag, strict_int
from churnwell.functions.text import ascii_upper, extract_date, flag, gender_code, match_key, strip_ws
from churnwell.operators.joins import broadcast_if_small
from churnwell.operators.ordering import hash_bucket, hash_order, ordinal
from churnwell.operators.pick import latest_per_key
from churnwell.plans.analytics import tenure_band
from churnwell.plans.clean import latest_snapshot
from churnwell.session import work_dir
from churnwell.streaming.batch_table import make_dirs
from churnwell.sources.tables import read_table, telco_raw, write_table

# Load time used by the queries, so reruns are reproducible.
DEFAULT_LOAD_TIME = dt.datetime(2027, 1, 1, 0, 0, 0)
DEFAULT_SNAPSHOT_TIME = dt.datetime(2027, 1, 1, 6, 0, 0)

# Width limits enforced on loaded keys.
CUSTOMER_ID_WIDTH = 20
PAYMENT_METHOD_WIDTH = 100

SCHEMAS = {
    "contract_type": S.CONTRACT_TYPE_SCHEMA,
    "payment_method": S.PAYMENT_METHOD_SCHEMA,
    "customer": S.STAGING_CUSTOMER_SCHEMA,
    "service_profile": S.SERVICE_PROFILE_SCHEMA,
    "customer_contract": S.CUSTOMER_CONTRACT_SCHEMA,
}
LOAD_ORDER = ["contract_type", "payment_method", "customer", "service_profile", "customer_contract"]


def new_keys(df: DataFrame, key_start: int, by: str, name: str, key_type: str = "long") -> DataFrame:
    """Give each row a distinct key key_start+1 ... key_start+n.

    Rows are ordered by a hash of ``by`` (ties by ``by``), so the same input
    gives the same keys on every run, and the ordinal never runs in one task.
    """
    h = hash_order(F.col(by), seed="keys")
    keyed = ordinal(df.withColumn("_h", h), ["_h", by], hash_bucket(F.col("_h")), name="_ord")
    return keyed.withColumn(name, (F.lit(key_start) + F.col("_ord")).cast(key_type)).drop("_h", "_ord")


def max_key(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def rows_and_max(df: DataFrame, col: str) -> tuple[int, int]:
    """Row count and largest key (0 when empty) in one pass."""
    r = df.agg(F.count(F.lit(1)), F.max(col)).first()
    return int(r[0]), int(r[1]) if r[1] is not None else 0


def new_load_id() -> str:
    return f"load-{uuid.uuid4().hex[:12]}"


@dataclass
class LoadResult:
    table: str
    rows_before: int
    rows_added: int
    rows_after: int
    rejects: DataFrame | None = None


@dataclass
class Staging:
    """The staging tables: given starting rows, read in place, plus the rows
    the loads appended under ``base`` (one Parquet folder per table).

    Rows appended through one object form one ``load_id`` partition, so what a load
    added can be counted and checked without reading the rest.  ``visible`` names the
    earlier loads whose rows count; None means all.
    """

    spark: SparkSession
    base: str
    given: dict[str, DataFrame] = field(default_factory=dict)
    results: list[LoadResult] = field(default_factory=list)
    load_id: str = field(default_factory=new_load_id)
    visible: list[str] | None = None

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def appended(self, name: str) -> DataFrame:
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("load_id", T.StringType())])
        rows = self.spark.read.schema(schema).parquet(self.path(name))
        if self.visible is not None:
            rows = rows.where(F.col("load_id").isin(*self.visible, self.load_id))
        return rows.drop("load_id")

    def added(self, name: str) -> DataFrame:
        """The rows that this object's loads appended to a table."""
        part = f"{self.path(name)}/load_id={self.load_id}"
        make_dirs(self.spark, part)
        return self.spark.read.schema(SCHEMAS[name]).parquet(part)

    def table(self, name: str) -> DataFrame:
        rows = self.appended(name)
        if name in self.given:
            rows = self.given[name].unionByName(rows)
        return rows

    def append(self, name: str, rows: DataFrame) -> int:
        """Append ``rows`` to a table; returns how many were added."""
        rows.select(*SCHEMAS[name].fieldNames()).write.mode("append").parquet(
            f"{self.path(name)}/load_id={self.load_id}")
        return self.added(name).count() - self.rows_added(name)

    def count(self, name: str) -> int:
        return self.table(name).count()

    @classmethod
    def start(cls, spark: SparkSession, base: str, customer: DataFrame, contract_type: DataFrame,
              payment_method: DataFrame) -> "Staging":
        """A staging area over the given tables (never rewritten), with empty
        service profile and customer contract tables."""
        given = {"customer": customer, "contract_type": contract_type,
                 "payment_method": payment_method}
        typed = {n: df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[n].fields])
                 for n, df in given.items()}
        st = cls(spark, base, typed)
        for name in SCHEMAS:
            make_dirs(spark, st.path(name))
        return st

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, base: str) -> "Staging":
        return cls.start(spark, base, read_table(spark, data_dir, "staging_customer"),
                         read_table(spark, data_dir, "contract_type"),
                         read_table(spark, data_dir, "payment_method"))

    # -- the five loads ---------------------------------------------------------------

    def _lookup_load(self, name: str, snapshot: DataFrame, src_col: str, name_col: str,
                     key_col: str, max_width: int | None) -> LoadResult:
        target = self.table(name)
        before, top = rows_and_max(target, key_col)
        bad = F.col(src_col).isNull()
        if max_width is not None:
            bad = bad | (F.length(src_col) > max_width)
        rejects = snapshot.filter(bad)
        existing = broadcast_if_small(target.select(match_key(name_col).alias("_k")), before)
        new = (snapshot.filter(~bad).select(F.col(src_col).alias("value")).withColumn("_k", match_key("value"))
               .join(existing, "_k", "left_anti")
               .groupBy("_k").agg(F.min("value").alias(name_col)))
        new = new_keys(new, top, "_k", key_col, "int")
        if name == "payment_method":
            new = new.withColumn("is_electronic",
                                 F.when(F.lower(name_col).contains("automatic"), 1).otherwise(0))
        added = self.append(name, new)
        return self._done(LoadResult(name, before, added, before + added, rejects))

    def load_contract_type(self, snapshot: DataFrame) -> LoadResult:
        return self._lookup_load("contract_type", snapshot, "contract", "contract_name",
                                 "contract_key", None)

    def load_payment_method(self, snapshot: DataFrame) -> LoadResult:
        return self._lookup_load("payment_method", snapshot, "payment_method", "payment_method",
                                 "payment_key", PAYMENT_METHOD_WIDTH)

    def load_customer(self, snapshot: DataFrame, load_time: dt.datetime) -> LoadResult:
        target = self.table("customer")
        before, top = rows_and_max(target, "customer_key")
        rejects = snapshot.filter(F.length("customer_id") > CUSTOMER_ID_WIDTH)
        existing = target.select(match_key("customer_id").alias("customer_id"))
        src = snapshot.filter(F.length("customer_id") <= CUSTOMER_ID_WIDTH) \
            .join(existing, "customer_id", "left_anti")
        new = new_keys(customer_attributes(src, load_time), top, "customer_id", "customer_key")
        added = self.append("customer", new)
        return self._done(LoadResult("customer", before, added, before + added, rejects))

    def _matched_customers(self, snapshot: DataFrame) -> DataFrame:
        """The snapshot with customer keys (as it is when it already has them)."""
        if "customer_key" in snapshot.columns:
            return snapshot
        cust = self.table("customer").select(match_key("customer_id").alias("_cid"), "customer_key")
        return snapshot.join(cust, snapshot["customer_id"] == cust["_cid"]).drop("_cid")

    def load_service_profile(self, snapshot: DataFrame) -> LoadResult:
        before = self.last_rows("service_profile")
        done = self.table("service_profile").select("customer_key")
        src = self._matched_customers(snapshot).join(done, "customer_key", "left_anti")
        flags = ["phone_service", "multiple_lines", "online_security", "online_backup",
                 "device_protection", "tech_support", "streaming_tv", "streaming_movies"]
        new = src.select("customer_key", *[flag(c).alias(c) for c in flags], "internet_service")
        added = self.append("service_profile", new)
        return self._done(LoadResult("service_profile", before, added, before + added))

    def load_customer_contract(self, snapshot: DataFrame, load_time: dt.datetime) -> LoadResult:
        before = self.last_rows("customer_contract")
        done = self.table("customer_contract").select("customer_key")
        ct = broadcast_if_small(self.table("contract_type").select(
            match_key("contract_name").alias("_ck"), "contract_key"), self.last_rows("contract_type"))
        pm = broadcast_if_small(self.table("payment_method").select(
            match_key("payment_method").alias("_pk"), "payment_key"), self.last_rows("payment_method"))
        src = (self._matched_customers(snapshot).join(done, "customer_key", "left_anti")
               .withColumn("_ck", match_key("contract")).withColumn("_pk", match_key("payment_method"))
               .join(ct, "_ck").join(pm, "_pk"))
        new = src.select(
            "customer_key", "contract_key", "payment_key",
            flag("paperless_billing").alias("paperless_billing"),
            money_decimal("monthly_charges").alias("monthly_charges"),
            money_decimal("total_charges").alias("total_charges"),
            flag("churn").alias("churn"), F.lit(load_time).cast("timestamp").alias("contract_dttm"))
        added = self.append("customer_contract", new)
        return self._done(LoadResult("customer_contract", before, added, before + added))

    def _done(self, r: LoadResult) -> LoadResult:
        if r.rejects is not None:
            r.rejects.write.mode("append").parquet(f"{self.base}/quarantine/{r.table}/load_id={self.load_id}")
        self.results.append(r)
        return r

    def verify(self, added_only: bool = False) -> None:
        """Stop when a primary or unique key repeats or a foreign key has no parent."""
        bad = {k: v for k, v in self.check_keys(added_only).items() if v}
        if bad:
            raise ValueError(f"staging keys violated: {bad}")

    def last_rows(self, name: str) -> int:
        """Row count of a table as of its latest load (counted when not loaded yet)."""
        for r in reversed(self.results):
            if r.table == name:
                return r.rows_after
        return self.count(name)

    def load_all(self, snapshot: DataFrame, load_time: dt.datetime) -> list[LoadResult]:
        """The five loads in dependency order over one snapshot and load time."""
        snapshot = snapshot.cache()
        done = [self.load_contract_type(snapshot), self.load_payment_method(snapshot),
                self.load_customer(snapshot, load_time)]
        matched = self._matched_customers(snapshot).cache()  # both remaining loads need the keys
        done += [self.load_service_profile(matched), self.load_customer_contract(matched, load_time)]
        matched.unpersist()
        snapshot.unpersist()
        return done

    # -- views with identification columns ------------------------------------------

    def customer_ids(self) -> DataFrame:
        return self.table("customer").select("customer_key", "customer_id")

    def service_profile_view(self) -> DataFrame:
        return self.table("service_profile").join(self.customer_ids(), "customer_key") \
            .select("customer_id", *S.SERVICE_PROFILE_SCHEMA.fieldNames())

    def customer_contract_view(self) -> DataFrame:
        ct = broadcast_if_small(self.table("contract_type"), self.last_rows("contract_type"))
        pm = broadcast_if_small(self.table("payment_method").drop("is_electronic"),
                                self.last_rows("payment_method"))
        return (self.table("customer_contract").join(self.customer_ids(), "customer_key")
                .join(ct, "contract_key").join(pm, "payment_key")
                .select("customer_id", "customer_key", "contract_key", "contract_name",
                        "payment_key", "payment_method", "paperless_billing", "monthly_charges",
                        "total_charges", "churn", "contract_dttm"))

    def check_keys(self, added_only: bool = False) -> dict[str, int]:
        """Repeated primary and unique keys and orphan foreign keys per staging table.

        With ``added_only`` the earlier rows are trusted: of them only those that share a
        key with an appended row are looked at, after a scan of the key column.
        """
        by_key = ["customer", "service_profile", "customer_contract"]
        keys = {n: self.table(n).select("customer_key") for n in by_key}
        ids = self.table("customer").select(match_key("customer_id").alias("key"))
        contracts = self.table("customer_contract")
        if added_only:
            touched = reduce(DataFrame.unionByName, [self.added(n).select("customer_key") for n in by_key]).distinct()
            touched = broadcast_if_small(touched, sum(r.rows_added for r in self.results if r.table in by_key))
            keys = {n: k.join(touched, "customer_key", "left_semi") for n, k in keys.items()}
            new_ids = self.added("customer").select(match_key("customer_id").alias("key"))
            ids = ids.join(broadcast_if_small(new_ids, self.rows_added("customer")), "key", "left_semi")
            contracts = self.added("customer_contract")
        # One shuffle brings the rows of all three tables together by customer key.
        tagged = reduce(DataFrame.unionByName, [k.select("customer_key", F.lit(n).alias("t")) for n, k in keys.items()])
        held = tagged.groupBy("customer_key").agg(*[F.count_if(F.col("t") == n).alias(n) for n in by_key])
        sums = [F.count_if(F.col(n) > 1).alias(f"{n}.duplicates") for n in by_key] + [
            F.sum(F.when(F.col("customer") == 0, F.col(n)).otherwise(0)).alias(f"{n}.orphans") for n in by_key[1:]]
        out = {k: int(v or 0) for k, v in held.agg(*sums).first().asDict().items()}
        # Lookups are small, so all their keys and names are checked.
        lookups = {"contract_type": ("contract_key", "contract_name"), "payment_method": ("payment_key", "payment_method")}
        values = [ids.select(F.lit("customer.repeated_names").alias("t"), "key")]
        for n, (key, name) in lookups.items():
            values += [self.table(n).select(F.lit(f"{n}.duplicates").alias("t"), F.col(key).cast("string").alias("key")),
                       self.table(n).select(F.lit(f"{n}.repeated_names").alias("t"), match_key(name).alias("key"))]
        repeated = reduce(DataFrame.unionByName, values).groupBy("t", "key").count().where("count > 1")
        out |= {r["t"]: r["n"] for r in repeated.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
        for n, (key, _) in lookups.items():
            parents = broadcast_if_small(self.table(n).select(key, F.lit(1).alias(f"_{key}")).distinct(), self.last_rows(n))
            contracts = contracts.join(parents, key, "left")
        out["customer_contract.orphans"] += contracts.select(
            *[F.col(f"_{key}").isNull().cast("int").alias(key) for key, _ in lookups.values()]
        ).agg(F.coalesce(F.sum(F.col("contract_key") + F.col("payment_key")), F.lit(0))).first()[0]
        return out

    def rows_added(self, name: str) -> int:
        return sum(r.rows_added for r in self.results if r.table == name)


def customer_attributes(src: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Typed customer attributes of snapshot rows by the staging rules."""
    return src.select(
        "customer_id", gender_code("gender").alias("gender"),
        senior_flag("senior_citizen").alias("senior_citizen"),
        flag("partner").alias("partner"), flag("dependents").alias("dependents"),
        strict_int("tenure").alias("tenure_months"),
        F.lit(load_time).cast("timestamp").alias("record_dttm"))


def staging_report(results: list[LoadResult]) -> list[tuple]:
    return [(r.table, r.rows_before, r.rows_added, r.rows_after) for r in results]


REPORT_SCHEMA = "table_name string, rows_before bigint, rows_added bigint, rows_after bigint"


def run_staging_load(spark: SparkSession, data_dir: str, base: str | None = None,
                     load_time: dt.datetime = DEFAULT_LOAD_TIME) -> Staging:
    """Start a staging area from the given tables and run the five loads once."""
    st = Staging.from_folder(spark, data_dir, base or work_dir(spark, "staging"))
    st.load_all(latest_snapshot(telco_raw(spark, data_dir)), load_time)
    return st


# --- star schema -------------------------------------------------------------------

def dim_customer(st: Staging) -> DataFrame:
    c = st.table("customer")
    return c.select("customer_key", "customer_id", "gender", "senior_citizen", "partner",
                    "dependents", "tenure_months",
                    tenure_band(F.col("tenure_months"), unknown=None).alias("tenure_group"))


def dim_contract(st: Staging) -> DataFrame:
    return st.table("contract_type").select("contract_key", "contract_name")


def dim_payment(st: Staging) -> DataFrame:
    return st.table("payment_method").select("payment_key", "payment_method", "is_electronic")


def dim_service(st: Staging) -> DataFrame:
    return st.service_profile_view()


def fact_customer_churn(st: Staging, snapshot_time: dt.datetime = DEFAULT_SNAPSHOT_TIME) -> DataFrame:
    return st.customer_contract_view().select(
        "customer_id", "customer_key", "contract_key", "contract_name", "payment_key",
        "payment_method", "monthly_charges", "total_charges", "churn",
        F.lit(snapshot_time).cast("timestamp").alias("snapshot_dttm"))


STAR_KEYS = {"dim_customer": "customer_key", "dim_contract": "contract_key",
             "dim_payment": "payment_key", "dim_service": "customer_key",
             "fact_customer_churn": "customer_key"}


def star_frames(st: Staging, snapshot_time: dt.datetime = DEFAULT_SNAPSHOT_TIME) -> dict[str, DataFrame]:
    """The four dimensions and the fact over the staging tables."""
    return {"dim_customer": dim_customer(st), "dim_contract": dim_contract(st),
            "dim_payment": dim_payment(st), "dim_service": dim_service(st),
            "fact_customer_churn": fact_customer_churn(st, snapshot_time)}


def write_star(st: Staging, out: str, snapshot_time: dt.datetime = DEFAULT_SNAPSHOT_TIME) -> dict[str, DataFrame]:
    """Write the four dimensions and the fact as named tables, replacing earlier ones."""
    return {name: write_table(df, name, f"{out}/{name}") for name, df in star_frames(st, snapshot_time).items()}


def key_profile(df: DataFrame, key: str) -> tuple[int, int]:
    """Row count and number of key values held by more than one row, in one pass."""
    r = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
         .agg(F.sum("n"), F.count_if(F.col("n") > 1)).first())
    return int(r[0] or 0), int(r[1] or 0)


def fact_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> int:
    """Fact rows whose customer, contract or payment key has no dimension row,
    counted once per row and key, in one pass over the fact."""
    f = fact.select("customer_key", "contract_key", "payment_key")
    for key, dim in dims.items():
        f = f.join(dim.select(key, F.lit(1).alias(f"_ok_{key}")).dropDuplicates([key]), key, "left")
    missing = sum(F.when(F.col(f"_ok_{k}").isNull(), 1).otherwise(0) for k in dims)
    return int(f.agg(F.sum(missing)).first()[0] or 0)


def star_report(spark: SparkSession, t: dict[str, DataFrame]) -> DataFrame:
    """rows, duplicate keys and orphan foreign keys of each written star table."""
    prof = {n: key_profile(df, STAR_KEYS[n]) for n, df in t.items()}
    orphans = fact_orphans(t["fact_customer_churn"], {
        "customer_key": t["dim_customer"],
        "contract_key": broadcast_if_small(t["dim_contract"], prof["dim_contract"][0]),
        "payment_key": broadcast_if_small(t["dim_payment"], prof["dim_payment"][0]),
    })
    rows = [(n, count, dups, orphans if n == "fact_customer_churn" else 0)
            for n, (count, dups) in prof.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint, key_duplicates bigint, orphans bigint")


# --- merge (upsert) and history -------------------------------------------------------

def merge_customers(existing: DataFrame, snapshot: DataFrame, merge_time: dt.datetime) -> DataFrame:
    """The customer table after upserting the snapshot.

    Known subscribers take the snapshot's attributes; record_dttm moves to the
    merge time only when one of them changed (null equals null).  Keys and ids
    never change.  New subscribers are inserted with new keys; ids over 20
    characters are not inserted.  Rows absent from the snapshot stay as they are.
    """
    attrs = ["gender", "senior_citizen", "partner", "dependents", "tenure_months"]
    incoming = customer_attributes(snapshot, merge_time).withColumnRenamed("customer_id", "_cid")
    old = existing.withColumn("_cid", match_key("customer_id"))
    j = old.join(incoming.select("_cid", *[F.col(a).alias(f"_n_{a}") for a in attrs]), "_cid", "left")
    matched = F.col("_n_gender").isNotNull() | F.col("_n_partner").isNotNull()
    changed = F.lit(False)
    for a in attrs:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"_n_{a}"))
    updated = j.select(
        "customer_key", "customer_id",
        *[F.when(matched, F.col(f"_n_{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        F.when(matched & changed, F.lit(merge_time).cast("timestamp"))
        .otherwise(F.col("record_dttm")).alias("record_dttm"))
    new = (incoming.filter(F.length("_cid") <= CUSTOMER_ID_WIDTH)
           .join(old.select("_cid"), "_cid", "left_anti").withColumnRenamed("_cid", "customer_id"))
    new = new_keys(new, max_key(existing, "customer_key"), "customer_id", "customer_key")
    return updated.unionByName(new.select(*S.STAGING_CUSTOMER_SCHEMA.fieldNames()))


def customer_history(raw: DataFrame) -> DataFrame:
    """Versions of (contract, payment method, monthly charge) per subscriber.

    One row per subscriber and extract date is picked first (a partially
    aggregated max), so each window partition holds at most one row per
    extract date: bounded by the time span, whatever the row count.
    """
    from pyspark.sql import Window

    keyed = raw.select(match_key("customer_id").alias("customer_id"),
                       extract_date("source_file").alias("extract_date"),
                       "load_dttm", "row_id", "contract", "payment_method", "monthly_charges")
    picked = latest_per_key(keyed, ["customer_id", "extract_date"], ["load_dttm", "row_id"],
                            ["contract", "payment_method", "monthly_charges"])
    v = picked.select(
        "customer_id", "extract_date",
        strip_ws("contract").alias("contract"), strip_ws("payment_method").alias("payment_method"),
        money_decimal("monthly_charges").alias("monthly_charges"))
    w = Window.partitionBy("customer_id").orderBy("extract_date")
    prev_same = (ascii_upper("contract").eqNullSafe(F.lag(ascii_upper("contract")).over(w))
                 & ascii_upper("payment_method").eqNullSafe(F.lag(ascii_upper("payment_method")).over(w))
                 & F.col("monthly_charges").eqNullSafe(F.lag("monthly_charges").over(w)))
    starts = (v.withColumn("_start", (F.row_number().over(w) == 1) | ~prev_same)
              .filter(F.col("_start")).drop("_start"))
    return starts.select(
        "customer_id", F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(w).alias("valid_to"),
        "contract", "payment_method", "monthly_charges",
        F.lead("extract_date").over(w).isNull().alias("is_current"))


# --- queries over a data folder --------------------------------------------------------

def _staging_through(spark: SparkSession, d: str, last: str) -> Staging:
    st = Staging.from_folder(spark, d, work_dir(spark, "staging"))
    snap = latest_snapshot(telco_raw(spark, d)).cache()
    steps = {
        "contract_type": lambda: st.load_contract_type(snap),
        "payment_method": lambda: st.load_payment_method(snap),
        "customer": lambda: st.load_customer(snap, DEFAULT_LOAD_TIME),
        "service_profile": lambda: st.load_service_profile(snap),
        "customer_contract": lambda: st.load_customer_contract(snap, DEFAULT_LOAD_TIME),
    }
    needs = {"contract_type": ["contract_type"], "payment_method": ["payment_method"],
             "customer": ["customer"], "service_profile": ["customer", "service_profile"],
             "customer_contract": LOAD_ORDER}
    for step in needs[last]:
        steps[step]()
    snap.unpersist()
    if last in ("service_profile", "customer_contract"):
        st.verify()
    return st


def load_contract_type_query(spark: SparkSession, d: str) -> DataFrame:
    return _staging_through(spark, d, "contract_type").table("contract_type")


def load_payment_method_query(spark: SparkSession, d: str) -> DataFrame:
    return _staging_through(spark, d, "payment_method").table("payment_method")


def load_customer_query(spark: SparkSession, d: str) -> DataFrame:
    return _staging_through(spark, d, "customer").table("customer")


def load_service_profile_query(spark: SparkSession, d: str) -> DataFrame:
    return _staging_through(spark, d, "service_profile").service_profile_view()


def load_customer_contract_query(spark: SparkSession, d: str) -> DataFrame:
    return _staging_through(spark, d, "customer_contract").customer_contract_view()


def load_staging_query(spark: SparkSession, d: str) -> DataFrame:
    st = run_staging_load(spark, d)
    st.verify()
    return spark.createDataFrame(staging_report(st.results), REPORT_SCHEMA)


def ordinal_keys_query(spark: SparkSession, d: str) -> DataFrame:
    existing = read_table(spark, d, "staging_customer")
    snap = latest_snapshot(telco_raw(spark, d)).select("customer_id")
    new = snap.join(existing.select(match_key("customer_id").alias("customer_id")),
                    "customer_id", "left_anti")
    return new_keys(new, max_key(existing, "customer_key"), "customer_id", "customer_key")


def merge_customer_changes_query(spark: SparkSession, d: str) -> DataFrame:
    existing = read_table(spark, d, "staging_customer").select(
        *[F.col(f.name).cast(f.dataType) for f in S.STAGING_CUSTOMER_SCHEMA.fields])
    merged = merge_customers(existing, latest_snapshot(telco_raw(spark, d)), DEFAULT_LOAD_TIME)
    return write_table(merged, "merged_customer", f"{work_dir(spark, 'merge')}/customer")


def customer_history_scd2_query(spark: SparkSession, d: str) -> DataFrame:
    return write_table(customer_history(telco_raw(spark, d)), "customer_history",
                       f"{work_dir(spark, 'history')}/customer_history")


def build_star_schema_query(spark: SparkSession, d: str) -> DataFrame:
    return star_report(spark, write_star(run_staging_load(spark, d), work_dir(spark, "star")))


def dim_customer_query(spark: SparkSession, d: str) -> DataFrame:
    st = _staging_through(spark, d, "customer")
    return write_table(dim_customer(st), "dim_customer", f"{work_dir(spark, 'star')}/dim_customer")


def dim_contract_query(spark: SparkSession, d: str) -> DataFrame:
    st = _staging_through(spark, d, "contract_type")
    return write_table(dim_contract(st), "dim_contract", f"{work_dir(spark, 'star')}/dim_contract")


def dim_payment_query(spark: SparkSession, d: str) -> DataFrame:
    st = _staging_through(spark, d, "payment_method")
    return write_table(dim_payment(st), "dim_payment", f"{work_dir(spark, 'star')}/dim_payment")


def dim_service_query(spark: SparkSession, d: str) -> DataFrame:
    st = _staging_through(spark, d, "service_profile")
    return write_table(dim_service(st), "dim_service", f"{work_dir(spark, 'star')}/dim_service")


def fact_customer_churn_query(spark: SparkSession, d: str) -> DataFrame:
    st = _staging_through(spark, d, "customer_contract")
    fact = write_table(fact_customer_churn(st), "fact_customer_churn", f"{work_dir(spark, 'star')}/fact_customer_churn")
    orphans = fact_orphans(fact, {
        "customer_key": dim_customer(st),
        "contract_key": broadcast_if_small(dim_contract(st), st.last_rows("contract_type")),
        "payment_key": broadcast_if_small(dim_payment(st), st.last_rows("payment_method")),
    })
    if orphans:
        raise ValueError(f"{orphans} fact keys have no dimension row")
    return fact



# --- Oracle SQL (DuckDB) ------------------------------------------------------

def _oracle_sql():
    from churnwell.plans.analytics import _MONEY_SQL
    from churnwell.plans.clean import _EXTRACT_DATE_SQL, _KEY_SQL, LATEST_CUSTOMER_SNAPSHOT_SQL

    def key(c: str) -> str:
        return _KEY_SQL.format(c=c)

    def ws(c: str) -> str:
        return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

    def up(c: str) -> str:
        return (f"translate({c}, 'abcdefghijklmnopqrstuvwxyz', "
                "'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")

    counts = f"""
with s as ({LATEST_CUSTOMER_SNAPSHOT_SQL}),
ct_new as (select distinct {key('contract')} as k from s where contract is not null
           and {key('contract')} not in (select {key('contract_name')} from contract_type)),
pm_new as (select distinct {key('payment_method')} as k from s where payment_method is not null
           and length(payment_method) <= 100
           and {key('payment_method')} not in (select {key('payment_method')} from payment_method)),
ct_keys as (select {key('contract_name')} as k from contract_type union select k from ct_new),
pm_keys as (select {key('payment_method')} as k from payment_method union select k from pm_new),
c_new as (select customer_id from s where length(customer_id) <= 20
          and customer_id not in (select {key('customer_id')} from staging_customer)),
cust as (select customer_key::varchar as ck, {key('customer_id')} as k from staging_customer
         union all select 'new:' || customer_id, customer_id from c_new),
sp as (select distinct cust.ck from s join cust on cust.k = s.customer_id),
cc as (select distinct cust.ck from s join cust on cust.k = s.customer_id
       where {key('s.contract')} in (select k from ct_keys)
         and {key('s.payment_method')} in (select k from pm_keys)),
n(table_name, rows_before, rows_added, pos) as (
  select 'contract_type', (select count(*) from contract_type), (select count(*) from ct_new), 1
  union all select 'payment_method', (select count(*) from payment_method), (select count(*) from pm_new), 2
  union all select 'customer', (select count(*) from staging_customer), (select count(*) from c_new), 3
  union all select 'service_profile', 0, (select count(*) from sp), 4
  union all select 'customer_contract', 0, (select count(*) from cc), 5)
"""
    load = counts + """
select table_name, rows_before::bigint as rows_before, rows_added::bigint as rows_added,
  (rows_before + rows_added)::bigint as rows_after from n
"""
    star = counts + """
select case table_name when 'contract_type' then 'dim_contract' when 'payment_method' then 'dim_payment'
  when 'customer' then 'dim_customer' when 'service_profile' then 'dim_service'
  else 'fact_customer_churn' end as table_name,
  (rows_before + rows_added)::bigint as rows, 0::bigint as key_duplicates, 0::bigint as orphans from n
"""
    history = f"""
with k as (
  select {key('customer_id')} as cid, {_EXTRACT_DATE_SQL} as d, contract, payment_method, monthly_charges,
    row_number() over (partition by {key('customer_id')}, {_EXTRACT_DATE_SQL}
                       order by load_dttm desc, row_id desc) as rn
  from telco_raw),
p as (select cid, d, {ws('contract')} as c, {ws('payment_method')} as pm,
             {_MONEY_SQL.format(c='monthly_charges')} as mc from k where rn = 1),
q as (select *, row_number() over w as r, lag({up('c')}) over w as pc, lag({up('pm')}) over w as ppm,
             lag(mc) over w as pmc
      from p window w as (partition by cid order by d)),
v as (select * from q where r = 1 or not ({up('c')} is not distinct from pc
      and {up('pm')} is not distinct from ppm and mc is not distinct from pmc))
select cid as customer_id, d as valid_from, lead(d) over (partition by cid order by d) as valid_to,
  c as contract, pm as payment_method, mc as monthly_charges,
  lead(d) over (partition by cid order by d) is null as is_current
from v
"""
    return load, star, history


LOAD_STAGING_SQL, BUILD_STAR_SCHEMA_SQL, CUSTOMER_HISTORY_SCD2_SQL = _oracle_sql()
