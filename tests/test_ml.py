"""Model fits: the logistic optimum, save/load, probability laws, split properties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.operators.metrics import roc_auc
from churnwell.plans.clean import model_rows_frame
from churnwell.plans.training import train_baseline_query, train_gbt_query, train_rf_query
from churnwell.sources.tables import telco_raw


@pytest.fixture(scope="module")
def model_rows(spark, sf_small):
    return model_rows_frame(telco_raw(spark, sf_small)).cache()


def newton_logistic(X, y, C):
    """Minimise C * sum w_i logloss_i + |beta|^2 / 2 (intercept free) by Newton's method."""
    n = len(y)
    w = np.where(y == 1, n / (2.0 * y.sum()), n / (2.0 * (n - y.sum())))
    Xb = np.hstack([np.ones((n, 1)), X])
    theta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ theta))
        grad = C * Xb.T @ (w * (p - y)) + reg @ theta
        hess = C * (Xb.T * (w * p * (1 - p))) @ Xb + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_unseen_category_is_zero_block_or_error(spark, model_rows):
    from churnwell.models.features import ChurnFeatures, UnseenCategoryError
    fm = ChurnFeatures().fit(model_rows)
    odd = model_rows.limit(1).withColumn("Contract", F.lit("Month-to-Month"))
    names = fm.feature_names()
    vec = fm.transform(odd).first().features.toArray()
    block = [v for n, v in zip(names, vec) if n.startswith("Contract=")]
    assert block and all(v == 0.0 for v in block)
    strict = ChurnFeatures(handleUnknown="error").fit(model_rows)
    with pytest.raises(UnseenCategoryError, match="Contract"):
        strict.transform(odd)


@pytest.mark.parametrize("job", [train_rf_query, train_gbt_query])
def test_tree_jobs_rank_test_rows_well(spark, sf_mid, job):
    truth = model_rows_frame(telco_raw(spark, sf_mid)).select(S.ID, S.TARGET)
    assert roc_auc(job(spark, sf_mid).join(truth, S.ID), "churn_probability", S.TARGET).first().auc >= 0.7


def test_baseline_reports_every_test_row(spark, sf_small, model_rows):
    report = {r.row_label: r for r in train_baseline_query(spark, sf_small).collect()}
    assert list(report) == ["0", "1", "accuracy", "macro avg", "weighted avg"]
    whole = model_rows.dropna(subset=S.NUMERICAL_FEATURES).count()
    assert report["0"].support + report["1"].support == report["accuracy"].support == -(-whole // 5)
    assert 0.5 < report["accuracy"].f1 <= 1
