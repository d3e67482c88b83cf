"""Early-warning rows and model, request drift."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from churnwell.operators.metrics import roc_auc
from churnwell.operators.ordering import quantile_cuts
from churnwell.sources.tables import telco_raw


def test_areas_of_groups_equal_those_of_each_alone(spark):
    rows = spark.range(500).select((F.col("id") % 3).alias("g"), (F.xxhash64("id") % 20).alias("s"), (F.xxhash64("id", "id") % 2 == 0).cast("int").alias("y"))
    for r in roc_auc(rows, "s", "y", by=["g"]).collect():
        assert r.auc == roc_auc(rows.where(F.col("g") == r.g), "s", "y").first().auc


@pytest.mark.parametrize("n,parts", [(1, 10), (7, 10), (10, 10), (103, 10), (50, 4)])
def test_cuts_are_the_least_values_that_reach_each_share(spark, n, parts):
    values = [float((i * 7) % 23) for i in range(n)]
    found = quantile_cuts(spark.createDataFrame([(v,) for v in values] + [(None,)], "x double"), ["x"], parts)["x"]
    assert found == [min(v for v in values if sum(w <= v for w in values) * parts >= k * n) for k in range(1, parts)]
