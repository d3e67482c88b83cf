"""Approximate queries stay within their stated error bounds of exact answers."""

import numpy as np
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.plans.analytics import monthly_churn_trend
from churnwell.plans.clean import clean_rows, model_rows_frame
from churnwell.plans.features import approx_median_impute
from churnwell.plans.profile import approx_describe_numeric, approx_distinct_customers
from churnwell.sources.tables import telco_raw


def rank_ok(values: np.ndarray, v: float, q: float, tol: float) -> bool:
    below = (values < v).sum()
    at_or_below = (values <= v).sum()
    target = q * len(values)
    return below - tol * len(values) <= target <= at_or_below + tol * len(values)


def test_approx_distinct_within_five_percent(spark, sf_mid):
    raw = telco_raw(spark, sf_mid)
    exact = {r.extract_date: r.customers for r in monthly_churn_trend(raw).collect()}
    got = {r.extract_date: r.customers_approx for r in approx_distinct_customers(raw).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_quartiles_bracket_rank(spark, sf_mid):
    clean = clean_rows(telco_raw(spark, sf_mid))
    out = {r.column_name: r for r in approx_describe_numeric(clean).collect()}
    for c in S.NUMERIC_COLUMNS:
        values = np.array([r[0] for r in clean.select(c).dropna().collect()])
        assert out[c]["count"] == len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = out[c][name]
            assert v in set(values.tolist())
            assert rank_ok(values, v, q, 0.01)


def test_approx_median_fill(spark, sf_small):
    model = model_rows_frame(telco_raw(spark, sf_small))
    filled = approx_median_impute(model).join(
        model.select(S.ID, *[F.col(c).alias(f"o_{c}") for c in S.NUMERICAL_FEATURES]), S.ID)
    for c in S.NUMERICAL_FEATURES:
        values = np.array([r[0] for r in model.select(c).dropna().collect()])
        fills = {r[0] for r in filled.filter(F.col(f"o_{c}").isNull()).select(c).collect()}
        assert len(fills) <= 1
        for v in fills:
            assert rank_ok(values, v, 0.5, 0.01)
        kept = filled.filter(F.col(f"o_{c}").isNotNull() & (F.col(c) != F.col(f"o_{c}"))).count()
        assert kept == 0
