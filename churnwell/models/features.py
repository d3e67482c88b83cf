"""The feature stage: imputation, scaling and one-hot encoding as one ML Estimator.

``ChurnFeatures.fit`` reads a handful of statistics from the training rows in
one aggregate pass per kind (exact medians, modes with ties to the smallest
value, population mean and standard deviation, sorted levels) and keeps them as
plain params, so the fitted ``ChurnFeaturesModel`` saves and loads with the
pipeline.  ``transform`` is pure column expressions, evaluated on the executors
inside whole-stage code generation:

    features = [scaled numbers..., one-hot block per categorical feature...]

A categorical value seen in no level gives an all-zero block (``ignore``) or
stops the job naming the column and value (``error``).
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.operators.ordering import exact_quantiles


class UnseenCategoryError(ValueError):
    """A categorical value that the fitted levels do not contain."""


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the two middle ones),
    computed by the distributed rank operator."""
    qs = exact_quantiles(df, cols, [0.5])
    return {c: qs[c][0] for c in cols}


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """A value of each column whose rank is within count/accuracy of the middle."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                   for c in cols]).first()
    return {c: row[c] for c in cols}


def modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column, ties to the smallest (byte order)."""
    row = df.agg(*[F.mode(F.col(c), deterministic=True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def mean_std(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and population standard deviation (0 taken as 1) of each column."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if not sd else sd)
    return out


def levels(df: DataFrame, cols: list[str], keep_null: bool = False) -> dict[str, list]:
    """Sorted distinct values of each column (categorical, so the lists are short)."""
    per = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in cols
    ])).alias("x")).select("x.f", "x.v").distinct()
    if not keep_null:
        per = per.filter(F.col("v").isNotNull())
    out: dict[str, list] = {c: [] for c in cols}
    for r in per.collect():  # one row per (feature, level)
        out[r["f"]].append(r["v"])
    for c in cols:
        out[c] = sorted(out[c], key=lambda v: (v is not None, (v or "").encode("utf-8")))
    return out


def impute(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace nulls of each column by its fill value (a column without one stays null)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fills.items()
                           if v is not None})


def scale(df: DataFrame, stats: dict[str, tuple[float | None, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(sd) for c, (m, sd) in stats.items()})


class _FeatureParams(Params):
    numeric = Param(Params._dummy(), "numeric", "numeric input columns", TypeConverters.toListString)
    categorical = Param(Params._dummy(), "categorical", "categorical input columns",
                        TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", TypeConverters.toString)
    impute = Param(Params._dummy(), "impute", "fill nulls (median / mode) before encoding",
                   TypeConverters.toBoolean)
    handleUnknown = Param(Params._dummy(), "handleUnknown",
                          "'ignore' (all-zero block) or 'error' for unseen categories",
                          TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numeric=S.NUMERICAL_FEATURES, categorical=S.CATEGORICAL_FEATURES,
                         outputCol="features", impute=True, handleUnknown="ignore")


class ChurnFeatures(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation, scaling and one-hot statistics on the rows it is given."""

    @keyword_only
    def __init__(self, numeric=None, categorical=None, outputCol=None, impute=None,
                 handleUnknown=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ChurnFeaturesModel":
        num, cat = self.getOrDefault("numeric"), self.getOrDefault("categorical")
        do_impute = self.getOrDefault("impute")
        medians = exact_medians(df, num) if do_impute else {}
        mode_values = modes(df, cat) if do_impute else {}
        filled = impute(impute(df, medians), mode_values)
        stats = mean_std(filled, num)
        lvls = levels(filled, cat, keep_null=not do_impute)
        state = {"medians": medians, "modes": mode_values,
                 "stats": {c: list(v) for c, v in stats.items()}, "levels": lvls}
        model = ChurnFeaturesModel(state=json.dumps(state))
        return self._copyValues(model)


class ChurnFeaturesModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the fitted statistics; all work is column expressions."""

    state = Param(Params._dummy(), "state", "fitted statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault("state"))

    def feature_names(self) -> list[str]:
        st = self.fitted
        names = list(self.getOrDefault("numeric"))
        for c in self.getOrDefault("categorical"):
            names += [f"{c}={v}" for v in st["levels"][c]]
        return names

    def _filled(self, c: str, kind: str) -> Column:
        st = self.fitted
        fill = st["medians" if kind == "num" else "modes"].get(c)
        if self.getOrDefault("impute") and fill is not None:
            return F.coalesce(F.col(c), F.lit(fill))
        return F.col(c)

    def unseen(self, df: DataFrame) -> DataFrame:
        """(field, value) of ``df`` rows whose categorical value matches no fitted level."""
        st = self.fitted
        parts = []
        for c in self.getOrDefault("categorical"):
            v = self._filled(c, "cat")
            lv = [x for x in st["levels"][c] if x is not None]
            known = F.coalesce(v.isin(lv), F.lit(False)) if lv else F.lit(False)
            if None in st["levels"][c]:
                known = known | v.isNull()
            parts.append(F.when(~known, F.struct(F.lit(c).alias("field"), v.alias("value"))))
        return (df.select(F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("u"))
                .select("u.field", "u.value"))

    def vector_entries(self) -> list[Column]:
        """The feature vector as a list of double expressions over the input columns."""
        st = self.fitted
        entries = [(self._filled(c, "num").cast("double") - F.lit(st["stats"][c][0]))
                   / F.lit(st["stats"][c][1]) for c in self.getOrDefault("numeric")]
        for c in self.getOrDefault("categorical"):
            v = self._filled(c, "cat")
            entries += [F.when(v.eqNullSafe(F.lit(x)), F.lit(1.0)).otherwise(F.lit(0.0))
                        for x in st["levels"][c]]
        return entries

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.getOrDefault("handleUnknown") == "error":
            bad = self.unseen(df).limit(1).collect()
            if bad:
                raise UnseenCategoryError(
                    f"unseen category in column {bad[0]['field']}: {bad[0]['value']!r}")
        return df.withColumn(self.getOrDefault("outputCol"),
                             array_to_vector(F.array(*self.vector_entries())))
