"""Exact classifier metrics as distributed aggregates.

Scores are first reduced to one row per distinct score (class counts), so a
score shared by a third of the rows is one row; running sums over the sorted
scores use the bucketed operator, never a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwell.operators.ordering import running_sum, value_buckets
from churnwell.session import cut_lineage


def score_counts(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """(s, pos, neg): positives and negatives per distinct non-null score, for each ``by`` group."""
    return (df.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1))
            .groupBy(*by, F.col(score).cast("double").alias("s"))
            .agg(F.count_if(F.col(label) == 1).cast("long").alias("pos"),
                 F.count_if(F.col(label) == 0).cast("long").alias("neg")))


def _with_running(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    # One row per distinct score, written once to the checkpoint folder: the
    # bucket cut points and the running sums then read it instead of
    # recomputing the scores.
    counts = cut_lineage(score_counts(df, score, label, by))
    return running_sum(counts, "s", ["pos", "neg"], value_buckets(counts, "s"), partition_by=by)


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """One row for each ``by`` group: positives, negatives and exact ROC AUC (ties count one half).

    AUC = sum over scores of pos(s) * (neg below s + neg(s)/2), over P * N,
    computed in exact decimals.  Groups must be few; their columns hold no nulls.
    """
    r = _with_running(df, score, label, by)
    below = F.col("cum_neg") - F.col("neg")
    twice = (F.col("pos").cast("decimal(38,0)") * (below * 2 + F.col("neg")).cast("decimal(38,0)"))
    agg = r.groupBy(*by).agg(F.sum("pos").cast("long").alias("positives"),
                             F.sum("neg").cast("long").alias("negatives"),
                             F.sum(twice).alias("_twice"))
    p, n = F.col("positives"), F.col("negatives")
    return agg.select(
        *by, F.coalesce(p, F.lit(0)).alias("positives"), F.coalesce(n, F.lit(0)).alias("negatives"),
        F.when((p > 0) & (n > 0),
               F.col("_twice").cast("double") / (p.cast("double") * n.cast("double") * 2))
        .alias("auc"))


def pr_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Precision and recall at every distinct score threshold t (predict 1 when score >= t)."""
    r = _with_running(df, score, label)
    totals = r.agg(F.sum("pos"), F.sum("neg")).first()  # two numbers
    P, N = int(totals[0] or 0), int(totals[1] or 0)
    tp = F.lit(P) - F.col("cum_pos") + F.col("pos")
    fp = F.lit(N) - F.col("cum_neg") + F.col("neg")
    return r.select(
        F.col("s").alias("threshold"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        (tp / F.lit(P) if P > 0 else F.lit(None).cast("double")).alias("recall"))


def confusion_counts(df: DataFrame, truth: str, pred: str) -> dict[tuple[int, int], int]:
    """Counts per (truth, prediction) for 0/1 columns: at most four numbers."""
    rows = df.groupBy(truth, pred).agg(F.count(F.lit(1)).alias("n")).collect()
    return {(r[truth], r[pred]): r["n"] for r in rows}


def classification_report_rows(cm: dict[tuple[int, int], int]) -> list[tuple]:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' from a confusion matrix."""
    total = sum(cm.values())

    def div(a, b):
        return a / b if b else 0.0

    per = {}
    for c in (0, 1):
        tp = cm.get((c, c), 0)
        predicted = sum(v for (t, p), v in cm.items() if p == c)
        support = sum(v for (t, p), v in cm.items() if t == c)
        prec, rec = div(tp, predicted), div(tp, support)
        f1 = div(2 * prec * rec, prec + rec)
        per[c] = (prec, rec, f1, support)
    rows = [(str(c), *per[c]) for c in (0, 1)]
    correct = cm.get((0, 0), 0) + cm.get((1, 1), 0)
    rows.append(("accuracy", None, None, div(correct, total), total))
    rows.append(("macro avg", *[(per[0][i] + per[1][i]) / 2 for i in range(3)], total))
    rows.append(("weighted avg",
                 *[div(per[0][i] * per[0][3] + per[1][i] * per[1][3], total) for i in range(3)],
                 total))
    return rows


REPORT_SCHEMA = "row_label string, precision double, recall double, f1 double, support bigint"


def classification_report(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted rows."""
    rows = classification_report_rows(confusion_counts(df, truth, pred))
    return df.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
