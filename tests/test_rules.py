"""Coercion, matching and metric rules on small hand-built rows, odd ones included."""

import datetime as dt
import math

import pytest

from churnwell import schemas as S
from churnwell.functions.numbers import coerce_double, money_decimal, senior_flag, strict_int
from churnwell.functions.text import exact_yes_no, flag, gender_code, match_key
from churnwell.operators.metrics import classification_report_rows, pr_curve, roc_auc
from churnwell.plans.clean import clean_rows, latest_snapshot


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_exact_yes_no(spark):
    vals = ["Yes", "No", "yes", " Yes", "No ", "Maybe", "", None, "Y", "1"]
    got = [r[0] for r in one_col(spark, vals).select(exact_yes_no("x")).collect()]
    assert got == [1, 0] + [None] * 8


def test_coerce_double(spark):
    vals = ["12", " 12.5 ", "1e3", "-5.00", ".5", "5.", "+7", "inf", "-Infinity", "NaN", "abc",
            "12d", "70,35", "$65.10", " ", "", None, "1.2.3", "e5"]
    got = [r[0] for r in one_col(spark, vals).select(coerce_double("x")).collect()]
    assert got[:7] == [12.0, 12.5, 1000.0, -5.0, 0.5, 5.0, 7.0]
    assert got[7] == math.inf and got[8] == -math.inf
    assert got[9:] == [None] * 10


def test_strict_int_and_senior_flag(spark):
    vals = [" 12 ", "-1", "007", "12.0", "1.5", "abc", "NaN", "7 months", "", None, "2", "0.0",
            "Y", " 1", "99999999999"]
    df = one_col(spark, vals).select(strict_int("x").alias("i"), senior_flag("x").alias("s"))
    rows = df.collect()
    assert [r.i for r in rows] == [12, -1, 7] + [None] * 7 + [2, None, None, 1, None]
    assert [r.s for r in rows] == [1, 1, 1] + [None] * 7 + [1, None, None, 1, 1]


def test_money_decimal(spark):
    vals = ["1.005", "12", " 65.10 ", "123456789.1", "99999999.99", "1e3", "NaN", " ", "-5.00",
            "0.125", "-0.125"]
    got = [r[0] for r in one_col(spark, vals).select(money_decimal("x")).collect()]
    as_text = [None if v is None else str(v) for v in got]
    assert as_text == ["1.01", "12.00", "65.10", None, "99999999.99", None, None, None, "-5.00",
                       "0.13", "-0.13"]


def test_matching_rules(spark):
    df = one_col(spark, ["Yes", "yes  ", " Yes", "YES", "No internet service", None, "Y"])
    assert [r[0] for r in df.select(flag("x")).collect()] == [1, 1, 0, 1, 0, 0, 0]
    g = one_col(spark, ["Male", "male", "FEMALE ", "X", None, " Male"])
    assert [r[0] for r in g.select(gender_code("x")).collect()] == ["M", "M", "F", None, None, None]
    k = one_col(spark, ["ab-é ", " ab", "AB"])
    assert [r[0] for r in k.select(match_key("x")).collect()] == ["AB-é", " AB", "AB"]


def raw_row(cid="1111-AAAAA", senior="0", churn="No", tenure="5", source="subscribers_2024-01-31_s000.csv",
            load="2024-02-01 00:00:00", row_id=1, contract="Month-to-month", monthly="10.00"):
    base = {c: "x" for c in S.RAW_BUSINESS}
    base.update(customer_id=cid, senior_citizen=senior, churn=churn, tenure=tenure,
                contract=contract, monthly_charges=monthly, partner="Yes", dependents="No",
                phone_service="Yes", paperless_billing="No", total_charges=" ")
    return ([base[c] for c in S.RAW_BUSINESS]
            + [dt.datetime.fromisoformat(load), source, row_id])


def test_clean_quarantines_non_integer_senior(spark):
    rows = [raw_row(senior=" 1"), raw_row(senior="Y", row_id=2), raw_row(senior=None, row_id=3)]
    out = clean_rows(spark.createDataFrame(rows, S.RAW_SCHEMA)).collect()
    assert [r.row_id for r in out] == [1]
    assert out[0].SeniorCitizen == 1 and out[0].TotalCharges is None and out[0].Partner == 1


def test_latest_snapshot_orders_by_extract_date_not_load(spark):
    rows = [
        raw_row(cid="1111-aaaaa ", source="subscribers_2024-03-31_s000.csv",
                load="2024-04-01 00:00:00", row_id=1, tenure="3"),
        # an older extract landed late must not win
        raw_row(cid="1111-AAAAA", source="subscribers_2024-02-29_s001.csv",
                load="2024-06-01 00:00:00", row_id=2, tenure="2"),
        raw_row(cid=" 1111-AAAAA", source="subscribers_2024-01-31_s000.csv", row_id=3, tenure="1"),
    ]
    snap = latest_snapshot(spark.createDataFrame(rows, S.RAW_SCHEMA)).collect()
    got = {r.customer_id: r.tenure for r in snap}
    assert got == {"1111-AAAAA": "3", " 1111-AAAAA": "1"}


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.1, 0), (0.5, 1), (0.5, 0), (0.8, 1)], "s double, y int")
    r = roc_auc(df, "s", "y").first()
    assert (r.positives, r.negatives) == (2, 2)
    assert r.auc == pytest.approx(0.875)


def test_roc_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "s double, y int")
    assert roc_auc(df, "s", "y").first().auc is None


def test_roc_auc_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    data = [(float(rnd.randint(0, 20)), rnd.randint(0, 1)) for _ in range(300)]
    pos = [s for s, y in data if y == 1]
    neg = [s for s, y in data if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    df = spark.createDataFrame(data, "s double, y int")
    assert roc_auc(df, "s", "y").first().auc == pytest.approx(pairs / (len(pos) * len(neg)))


def test_pr_curve_brute_force(spark):
    data = [(0.1, 0), (0.5, 1), (0.5, 0), (0.8, 1), (0.9, 0)]
    got = {r.threshold: (r.tp, r.fp) for r in pr_curve(
        spark.createDataFrame(data, "s double, y int"), "s", "y").collect()}
    for t in {s for s, _ in data}:
        tp = sum(1 for s, y in data if s >= t and y == 1)
        fp = sum(1 for s, y in data if s >= t and y == 0)
        assert got[t] == (tp, fp)


def test_classification_report_zero_division():
    rows = {r[0]: r for r in classification_report_rows({(0, 0): 3, (1, 0): 2})}
    assert rows["1"][1:] == (0.0, 0.0, 0.0, 2)
    assert rows["0"][1] == pytest.approx(0.6) and rows["0"][2] == 1.0
    assert rows["accuracy"][1:] == (None, None, 0.6, 5)
    assert rows["weighted avg"][4] == 5


def test_median_and_mode_rules(spark):
    from churnwell.models.features import exact_medians, modes
    nums = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_medians(nums, ["v"])["v"] == 2.5
    texts = one_col(spark, ["b", "a", "b", "a", None, ""])
    assert modes(texts, ["x"])["x"] == "a"
    empty_wins = one_col(spark, ["", "", "a"])
    assert modes(empty_wins, ["x"])["x"] == ""
