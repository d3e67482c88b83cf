"""Staging loads: dense new keys, idempotent reruns, key checks, merge and stream load."""

import datetime as dt

from pyspark.sql import functions as F

from churnwell.functions.text import match_key
from churnwell.plans.clean import latest_snapshot
from churnwell.plans.warehouse import (
    Staging, customer_history, merge_customers, ordinal_keys_query, run_staging_load,
)
from churnwell.sources.tables import read_table, telco_raw
from churnwell.streaming.staging import StagingStream, landing_stream

T0 = dt.datetime(2027, 1, 1)


def test_load_adds_dense_keys_and_rerun_adds_nothing(spark, sf_small, scratch):
    st = run_staging_load(spark, sf_small, f"{scratch}/staging", T0)
    given = read_table(spark, sf_small, "staging_customer")
    old_max = given.agg(F.max("customer_key")).first()[0]
    cust = st.table("customer")
    new = cust.filter(F.col("customer_key") > old_max)
    n_new = new.count()
    assert n_new > 0
    assert sorted(r[0] for r in new.select("customer_key").collect()) == \
        list(range(old_max + 1, old_max + n_new + 1))
    ct = st.table("contract_type")
    assert sorted(r[0] for r in ct.select("contract_key").collect()) == list(range(1, ct.count() + 1))
    assert all(v == 0 for v in st.check_keys().values())
    before = {r.table: r.rows_after for r in st.results}
    again = st.load_all(latest_snapshot(telco_raw(spark, sf_small)), T0)
    assert all(r.rows_added == 0 for r in again)
    assert {r.table: r.rows_after for r in again} == before


def test_every_snapshot_id_is_staged_once(spark, sf_small, scratch):
    st = run_staging_load(spark, sf_small, f"{scratch}/staging", T0)
    snap = latest_snapshot(telco_raw(spark, sf_small)).filter(F.length("customer_id") <= 20)
    staged = st.table("customer").select(match_key("customer_id").alias("customer_id"))
    assert snap.select("customer_id").join(staged, "customer_id", "left_anti").count() == 0
    assert staged.groupBy("customer_id").count().filter("count > 1").count() == 0


def test_ordinal_keys_are_dense_and_stable(spark, sf_small):
    a = {r.customer_id: r.customer_key for r in ordinal_keys_query(spark, sf_small).collect()}
    b = {r.customer_id: r.customer_key for r in ordinal_keys_query(spark, sf_small).collect()}
    assert a == b
    old_max = read_table(spark, sf_small, "staging_customer").agg(F.max("customer_key")).first()[0]
    assert sorted(a.values()) == list(range(old_max + 1, old_max + len(a) + 1))


def test_merge_is_idempotent_and_keeps_keys(spark, sf_small):
    existing = read_table(spark, sf_small, "staging_customer")
    snap = latest_snapshot(telco_raw(spark, sf_small))
    once = merge_customers(existing, snap, T0)
    twice = merge_customers(once, snap, T0)
    assert sorted(once.collect()) == sorted(twice.collect())
    kept = existing.select("customer_key", "customer_id").join(
        once.select("customer_key", "customer_id"), ["customer_key", "customer_id"], "left_anti")
    assert kept.count() == 0


def test_history_versions_cover_each_customer_once_current(spark, sf_small):
    h = customer_history(telco_raw(spark, sf_small))
    per = h.groupBy("customer_id").agg(F.count_if("is_current").alias("c"))
    assert per.filter("c != 1").count() == 0
    assert h.filter(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0


def test_stream_load_matches_batch_ids_and_survives_replay(spark, sf_small, scratch):
    # the landing table cut into four files by row_id, landed one after another
    src = f"{scratch}/landing"
    raw = telco_raw(spark, sf_small)
    bounds = raw.approxQuantile("row_id", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *bounds, None]
    for i in range(4):
        part = raw
        if edges[i] is not None:
            part = part.filter(F.col("row_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("row_id") <= edges[i + 1])
        part.coalesce(1).write.mode("append").parquet(src)
    st = Staging.from_folder(spark, sf_small, f"{scratch}/staging")
    job = StagingStream(st)
    job.run(landing_stream(spark, src, files_per_batch=1), f"{scratch}/ck")
    first = sorted(st.table("customer").select("customer_id", "customer_key").collect())
    job.run(landing_stream(spark, src, files_per_batch=1), f"{scratch}/ck")  # restart
    job.process(raw, 99)  # a replayed batch
    assert sorted(st.table("customer").select("customer_id", "customer_key").collect()) == first
    batch = run_staging_load(spark, sf_small, f"{scratch}/batch", T0)
    ids = {r[0] for r in batch.table("customer").select(match_key("customer_id")).collect()}
    assert {r[0] for r in st.table("customer").select(match_key("customer_id")).collect()} == ids
    keys = [k for _, k in first]
    assert len(keys) == len(set(keys))


def test_merge_moves_record_time_only_on_change(spark):
    from churnwell import schemas as S

    old_t = dt.datetime(2024, 10, 1)
    existing = spark.createDataFrame([
        (1, "1111-AAAAA", "M", 0, 1, 0, 5, old_t),      # unchanged by the snapshot
        (2, "2222-bbbbb ", "F", 0, 0, 0, None, old_t),  # matches '2222-BBBBB', tenure changes
        (3, "3333-CCCCC", None, None, 0, 0, 7, old_t),  # not in the snapshot
    ], S.STAGING_CUSTOMER_SCHEMA)
    base = dict(zip(S.RAW_BUSINESS, ["x"] * len(S.RAW_BUSINESS)))

    def snap_row(cid, gender, senior, partner, dependents, tenure):
        r = dict(base, customer_id=cid, gender=gender, senior_citizen=senior, partner=partner,
                 dependents=dependents, tenure=tenure)
        return tuple(r[c] for c in S.RAW_BUSINESS)

    snapshot = spark.createDataFrame([
        snap_row("1111-AAAAA", "Male", "0", "Yes", "No", "5"),
        snap_row("2222-BBBBB", "female", " 0", "No", "no", "9"),
        snap_row("4444-DDDDD", "Male", "1", "No", "No", "1"),
        snap_row("5555-EEEEE-TOO-LONG-ID", "Male", "1", "No", "No", "1"),
    ], ", ".join(f"{c} string" for c in S.RAW_BUSINESS))
    out = {r.customer_id: r for r in merge_customers(existing, snapshot, T0).collect()}
    assert out["1111-AAAAA"].record_dttm == old_t and out["1111-AAAAA"].customer_key == 1
    assert out["2222-bbbbb "].tenure_months == 9 and out["2222-bbbbb "].record_dttm == T0
    assert out["3333-CCCCC"].record_dttm == old_t
    assert out["4444-DDDDD"].customer_key == 4 and out["4444-DDDDD"].record_dttm == T0
    assert "5555-EEEEE-TOO-LONG-ID" not in out and len(out) == 4
