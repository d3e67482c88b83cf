"""The bucketed ordinal and running sum equal the single-task window they replace."""

import random

import pandas as pd
from pyspark.sql import functions as F

from churnwell.operators.ordering import hash_bucket, hash_order, ordinal, running_sum, value_buckets


def test_ordinal_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [(f"id{i:05d}", rnd.randint(0, 1)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id string, g int").repartition(7)
    h = hash_order("id", seed=9)
    out = ordinal(df.withColumn("h", h), ["h", "id"], hash_bucket(F.col("h")), ["g"]).toPandas()
    expect = out.sort_values(["g", "h", "id"]).groupby("g").cumcount() + 1
    assert (out.loc[expect.index, "ordinal"] == expect).all()
    for _, grp in out.groupby("g"):
        assert sorted(grp["ordinal"]) == list(range(1, len(grp) + 1))


def test_running_sum_equals_cumsum(spark):
    rnd = random.Random(5)
    rows = [(float(i), rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, v long")
    out = running_sum(df, "s", ["v"], (F.col("s") / 37).cast("int")).toPandas().sort_values("s")
    assert list(out["cum_v"]) == list(pd.Series([v for _, v in rows]).cumsum())


def test_value_buckets_single_bucket_for_small_input(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "s double")
    assert df.select(value_buckets(df, "s").alias("b")).distinct().count() == 1


def test_exact_quantiles_match_numpy(spark, monkeypatch):
    import numpy as np

    from churnwell.operators import ordering

    rnd = random.Random(1)
    rows = [(float(rnd.randint(0, 50)) if rnd.random() > 0.1 else None, rnd.random() * 100)
            for _ in range(3000)] + [(1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.33]
    for per_bucket in (1_000_000, 100):  # one bucket, then many
        monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", per_bucket)
        got = ordering.exact_quantiles(df, ["a", "b"], probs)
        for c, i in (("a", 0), ("b", 1)):
            vals = np.array([r[i] for r in rows if r[i] is not None])
            assert np.allclose(got[c], [float(np.quantile(vals, q)) for q in probs], rtol=1e-12)
    empty = spark.createDataFrame([(None,)], "a double")
    assert ordering.exact_quantiles(empty, ["a"], [0.5]) == {"a": [None]}
