"""Feature preparation jobs: imputation, scaling, one-hot encoding, vectors, linear scores.

Statistics are read in one aggregate pass and applied as column expressions;
the one-hot levels are the distinct texts of the mode-filled training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.models.features import (
    ChurnFeatures, approx_medians, exact_medians, impute, levels, mean_std, modes, scale,
)
from churnwell.operators.joins import small_side
from churnwell.plans.clean import MODEL_ROWS_SQL, model_rows_frame
from churnwell.plans.requests import valid_requests
from churnwell.session import cut_lineage
from churnwell.sources.tables import score_requests, telco_raw


def impute_median(model: DataFrame) -> DataFrame:
    fills = exact_medians(model, S.NUMERICAL_FEATURES)
    return impute(model, fills).select(S.ID, *S.NUMERICAL_FEATURES)


def approx_median_impute(model: DataFrame, accuracy: int = 10_000) -> DataFrame:
    fills = approx_medians(model, S.NUMERICAL_FEATURES, accuracy)
    return impute(model, fills).select(S.ID, *S.NUMERICAL_FEATURES)


def impute_mode(model: DataFrame) -> DataFrame:
    fills = modes(model, S.CATEGORICAL_FEATURES)
    return impute(model, fills).select(S.ID, *S.CATEGORICAL_FEATURES)


def standard_scale(filled: DataFrame) -> DataFrame:
    stats = mean_std(filled, S.NUMERICAL_FEATURES)
    return scale(filled, stats).select(S.ID, *S.NUMERICAL_FEATURES)


def level_table(spark: SparkSession, lvls: dict[str, list]) -> DataFrame:
    """(feature, level) rows of fitted levels."""
    return spark.createDataFrame([(f, v) for f, vs in lvls.items() for v in vs],
                                 "feature string, level string")


def one_hot(requests: DataFrame, lvls: DataFrame, fields: Sequence[str] = S.CATEGORICAL_FEATURES) -> DataFrame:
    """One row per (request, feature, level) with value 1 on an exact text match, else 0.

    The level table is broadcast after a size check; a request text seen in no
    level gives 0 for every level of that feature.
    """
    texts = requests.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("text")) for f in fields])).alias("x")) \
        .select("request_id", "x.feature", "x.text")
    return (texts.join(small_side(lvls), "feature")
            .select("request_id", "feature", "level",
                    F.when(F.col("text") == F.col("level"), 1).otherwise(0).alias("value")))


def unseen_category_report(requests: DataFrame, lvls: DataFrame,
                           fields: Sequence[str] = S.CATEGORICAL_FEATURES) -> DataFrame:
    """(field, value, requests) for request texts that match no fitted level."""
    texts = requests.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("x")) \
        .select("x.field", "x.value")
    known = small_side(lvls.select(F.col("feature").alias("field"), F.col("level").alias("value")))
    return (texts.join(known, ["field", "value"], "left_anti")
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("requests")))


def feature_vector(model: DataFrame) -> DataFrame:
    """customerID, features (scaled numbers, then one-hot blocks), label."""
    fm = ChurnFeatures().fit(model)
    return fm.transform(model).select(S.ID, vector_to_array("features").alias("features"),
                                      F.col(S.TARGET).alias("label"))


def score_linear(vectors: DataFrame, intercept: float, weights: Sequence[float]) -> DataFrame:
    """Logistic scores of feature vectors with fixed coefficients."""
    margin = F.lit(float(intercept))
    for i, w in enumerate(weights):
        margin = margin + F.lit(float(w)) * F.col("features")[i]
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return vectors.select(S.ID, p.alias("churn_probability"),
                          F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


# Fixed coefficients used by the linear scoring query: a small intercept and
# alternating weights, one per vector position.
def demo_weights(n: int) -> tuple[float, list[float]]:
    return -0.5, [round(0.25 * ((-1) ** i) * (1 + i % 3), 4) for i in range(n)]


# --- queries over a data folder --------------------------------------------------

def _model(spark: SparkSession, d: str) -> DataFrame:
    """Model rows, computed once for the several passes that fitting statistics takes."""
    return cut_lineage(model_rows_frame(telco_raw(spark, d)))


def impute_median_query(spark: SparkSession, d: str) -> DataFrame:
    return impute_median(_model(spark, d))


def approx_median_impute_query(spark: SparkSession, d: str) -> DataFrame:
    return approx_median_impute(_model(spark, d))


def impute_mode_query(spark: SparkSession, d: str) -> DataFrame:
    return impute_mode(_model(spark, d))


def standard_scale_query(spark: SparkSession, d: str) -> DataFrame:
    return standard_scale(impute_median(_model(spark, d)))


def _request_levels(spark: SparkSession, d: str) -> DataFrame:
    filled = impute_mode(_model(spark, d))
    return level_table(spark, levels(filled, S.CATEGORICAL_FEATURES))


def one_hot_query(spark: SparkSession, d: str) -> DataFrame:
    return one_hot(valid_requests(score_requests(spark, d)), _request_levels(spark, d))


def unseen_category_report_query(spark: SparkSession, d: str) -> DataFrame:
    return unseen_category_report(valid_requests(score_requests(spark, d)),
                                  _request_levels(spark, d))


def feature_vector_query(spark: SparkSession, d: str) -> DataFrame:
    return feature_vector(_model(spark, d))


def score_linear_query(spark: SparkSession, d: str) -> DataFrame:
    vectors = feature_vector(_model(spark, d)).cache()
    width = vectors.select(F.size("features")).first()[0]
    b, w = demo_weights(width)
    return score_linear(vectors, b, w)


# --- Oracle SQL (DuckDB) ------------------------------------------------------

IMPUTE_MEDIAN_SQL = f"""
with m as ({MODEL_ROWS_SQL})
select customerID, {", ".join(f"coalesce({c}, (select median({c}) from m)) as {c}" for c in S.NUMERICAL_FEATURES)}
from m
"""

IMPUTE_MODE_SQL = f"""
with m as ({MODEL_ROWS_SQL})
select customerID, {", ".join(
    f"coalesce({c}, (select {c} from m where {c} is not null group by {c} order by count(*) desc, {c} limit 1)) as {c}"
    for c in S.CATEGORICAL_FEATURES)}
from m
"""

STANDARD_SCALE_SQL = f"""
with f as ({IMPUTE_MEDIAN_SQL}),
s as (select {", ".join(f"avg({c}) as m_{c}, case when stddev_pop({c}) = 0 or stddev_pop({c}) is null then 1 else stddev_pop({c}) end as s_{c}" for c in S.NUMERICAL_FEATURES)} from f)
select customerID, {", ".join(f"({c} - m_{c}) / s_{c} as {c}" for c in S.NUMERICAL_FEATURES)}
from f, s
"""
