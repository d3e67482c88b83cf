"""Feature queries: one-hot blocks, unseen values, vectors and linear scores."""

import math

import numpy as np

from churnwell import schemas as S
from churnwell.models.features import levels
from churnwell.plans.clean import model_rows_frame
from churnwell.plans.features import (
    feature_vector, impute_mode, score_linear,
)
from churnwell.sources.tables import telco_raw


def test_feature_vector_layout_and_linear_scores(spark, sf_small):
    model = model_rows_frame(telco_raw(spark, sf_small))
    vec = feature_vector(model).cache()
    lv = levels(impute_mode(model), S.CATEGORICAL_FEATURES)
    width = 3 + sum(len(v) for v in lv.values())
    rows = vec.collect()
    assert all(len(r.features) == width for r in rows)
    for r in rows:
        start = 3
        for f in S.CATEGORICAL_FEATURES:
            block = r.features[start:start + len(lv[f])]
            assert sum(block) == 1.0
            start += len(lv[f])
    w = [0.1 * ((-1) ** i) for i in range(width)]
    scores = {r.customerID: r for r in score_linear(vec, 0.3, w).collect()}
    for r in rows[:50]:
        p = 1 / (1 + math.exp(-(0.3 + float(np.dot(w, r.features)))))
        assert abs(scores[r.customerID].churn_probability - p) < 1e-12
        assert scores[r.customerID].prediction == int(p > 0.5)
