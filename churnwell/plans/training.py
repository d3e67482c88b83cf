"""Training jobs: single fits, grid search with stratified folds, model selection.

The model rows are split once (stratified, seeded).  The grid search fits every
candidate on every fold's other rows and takes the exact ROC AUC of the held-out
ones.  Tree fits on small training sets run side by side, one task each; on larger
ones each fit spreads over the cluster.  The selected pipeline is saved with Spark
ML persistence, reloaded, and checked to reproduce its scores.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from threading import Lock

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell import schemas as S
from churnwell.models.classifiers import (
    FAMILIES, Candidate, class_counts, coefficients, converged, fit, full_grid, growth, label_weights, logistic_optimum,
    make_classifier, score, with_weights,
)
from churnwell.models.features import ChurnFeatures
from churnwell.models.trees import (
    BLOCK_ROWS, TREES_TOGETHER, Growth, OneBlock, TreeLearner, block, fit_trees, packed, unpacked, value_cuts,
)
from churnwell.operators.metrics import classification_report, roc_auc
from churnwell.plans.clean import model_rows_frame
from churnwell.plans.splits import class_ratio, random_split, stratified_folds, stratified_split
from churnwell.session import cut_lineage, shared_dir, work_dir
from churnwell.sources.tables import telco_raw, write_table

log = logging.getLogger(__name__)

MAX_PARALLELISM = 8
# Forests on many rows use the whole cluster, and their trees the driver's memory.
FOREST_AT_A_TIME = Lock()


def sized(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in partitions of about BLOCK_ROWS rows.

    Small training sets sit in a single partition, so the many small jobs of a
    logistic fit run as one task each and concurrent fits fill the cores.
    """
    return df.repartition(max(1, -(-rows // BLOCK_ROWS)))


def default_parallelism(spark: SparkSession) -> int:
    """Concurrent fits: two per core, as each fit is a row of small jobs with pauses between them."""
    return 2 * spark.sparkContext.defaultParallelism


def auc_of(scored: DataFrame) -> float | None:
    return roc_auc(scored, "churn_probability", S.TARGET).first()["auc"]


@dataclass
class SplitData:
    train: DataFrame
    test: DataFrame
    scale_pos_weight: float | None
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def split_data(model: DataFrame, seed: int = 42) -> SplitData:
    split = stratified_split(model, seed)
    s = sized(split, split.count()).persist(StorageLevel.MEMORY_AND_DISK)
    train = s.filter(F.col("split") == "train").drop("split")
    test = s.filter(F.col("split") == "test").drop("split")
    spw = class_ratio(train).first()["scale_pos_weight"]
    return SplitData(train, test, spw, s)


def fit_and_score(data: SplitData, c: Candidate, out_dir: str | None = None) -> DataFrame:
    """Fit a candidate on the train split, score the test split, optionally save the model."""
    m = fit(data.train, c, data.scale_pos_weight)
    if out_dir:
        m.write().overwrite().save(out_dir)
    return score(m, data.test, [S.ID])


def fit_cost(c: Candidate) -> float:
    """Rough relative cost of a fit, used only to order the work."""
    if c.family == "boosted":
        return c.get("n_estimators") * c.get("max_depth") * 3
    return c.get("n_estimators") * (c.get("max_depth") or 20) if c.family == "forest" else 0


def shared_fits(candidates: list[Candidate]) -> list[tuple[Candidate, list[Candidate]]]:
    """(what to fit, the candidates that this fit serves).

    A model of fewer trees equals the first trees of a larger one, and a forest whose nodes are split less
    equals the top of a deeper one, so a single fit serves all forests.
    """
    groups: dict[object, list[Candidate]] = {}
    for c in candidates:
        key = (c.family, *(p for p in c.params if p[0] != "n_estimators" and c.family != "forest"))
        groups.setdefault(key, []).append(c)
    return [(largest(g), g) for g in groups.values()]


def largest(group: list[Candidate]) -> Candidate:
    """The least candidate of which all of ``group`` are parts."""
    if group[0].family == "logistic":
        return group[0]
    most = {"n_estimators": max(c.get("n_estimators") for c in group)}
    if group[0].family == "forest":
        depths = [c.get("max_depth") for c in group]
        most |= {"max_depth": None if None in depths else max(depths),
                 "min_samples_split": min(c.get("min_samples_split") for c in group)}
    return Candidate(group[0].family, tuple((k, most.get(k, v)) for k, v in group[0].params))


@dataclass
class Fold:
    rows: DataFrame
    counts: dict[int, int]


def prepare_fold(folded: DataFrame, fold: int, rows: int) -> Fold:
    """Feature vectors of all rows by what is fitted without the fold, with the fold marked ``held``."""
    train = folded.filter(F.col("fold") != fold)
    vectors = ChurnFeatures().fit(train).transform(folded).select(
        S.ID, "features", S.TARGET, (F.col("fold") == fold).alias("held"))
    return Fold(sized(vectors, rows).persist(StorageLevel.MEMORY_AND_DISK), class_counts(train))


def held_out_aucs(fold: Fold, whole: Candidate, group: list[Candidate], scale_pos_weight: float | None) -> list[float]:
    """Exact AUC on the held rows of each candidate that the fit of ``whole`` serves."""
    train = with_weights(fold.rows.filter("not held"), whole.family, fold.counts, scale_pos_weight)
    learner, held = make_classifier(whole, sum(fold.counts.values())), fold.rows.filter("held")
    if whole.family == "forest":
        return forest_aucs(learner, train, held, group)
    model = converged(learner.fit(train))
    models = [model] if whole.family == "logistic" else [model.smaller(growth(c)) for c in group]
    area = BinaryClassificationEvaluator(labelCol=S.TARGET, rawPredictionCol="probability", numBins=0)
    return [area.evaluate(m.transform(held)) for m in models]


def forest_aucs(learner: TreeLearner, train: DataFrame, held: DataFrame, group: list[Candidate]) -> list[float]:
    """Exact AUC on ``held`` of each forest in ``group``, all parts of the one that ``learner`` fits.

    The held rows carry each candidate's sum over the trees grown so far, so the driver
    never has more than a few trees.
    """
    sums = held.select("features", S.TARGET, F.array(*[F.lit(0.0)] * len(group)).alias("sums"))
    with FOREST_AT_A_TIME:
        for numbers, model in learner.parts(train):
            own = shares(group, numbers)
            column = {g: f"sum_{i}" for i, g in enumerate({g for g in own if g})}
            scored = sums
            for g, name in column.items():
                scored = model.smaller(g).transform(scored).withColumn(
                    name, vector_to_array("probability")[1] * g.trees).drop("probability")
            sums = cut_lineage(scored.select("features", S.TARGET, F.array(*[
                F.col("sums")[i] + (F.col(column[g]) if g else F.lit(0.0)) for i, g in enumerate(own)]).alias("sums")))
    area = BinaryClassificationEvaluator(labelCol=S.TARGET, rawPredictionCol="score", numBins=0)
    return [area.evaluate(sums.select(S.TARGET, F.col("sums")[i].alias("score"))) for i in range(len(group))]


def shares(group: list[Candidate], numbers: range) -> list[Growth | None]:
    """How much of the trees of these numbers belongs to each forest; None if nothing."""
    counts = [min(c.get("n_estimators") - numbers.start, len(numbers)) for c in group]
    return [replace(growth(c), trees=n) if n > 0 else None for c, n in zip(group, counts)]


def area_under(y: np.ndarray, score: np.ndarray) -> float:
    """Exact ROC AUC of a block's scores, ties counted as half."""
    _, at = np.unique(score, return_inverse=True)
    positive, negative = np.bincount(at, y), np.bincount(at, 1 - y)
    return float(positive @ (np.cumsum(negative) - negative / 2) / (positive.sum() * negative.sum()))


def block_aucs(folds: dict[int, Fold], groups: list[tuple[Candidate, list[Candidate]]], scale_pos_weight: float | None) -> dict:
    """(candidate, fold) -> held-out AUC for training sets of at most BLOCK_ROWS rows.

    A fit is one task, a forest one for each TREES_TOGETHER trees, whose sums on the held rows are then added up.
    """
    continuous = len(S.NUMERICAL_FEATURES)

    def share(f):
        rows = folds[f].rows
        cuts = value_cuts(rows.filter("not held"), "features", continuous)
        arrays = unpacked(packed(rows, cuts, "features", continuous, S.ID, [S.TARGET, "held"]).collect(), len(cuts))
        width = np.array([len(c) + 1 for c in cuts])
        return f, rows.sparkSession.sparkContext.broadcast((arrays, width, folds[f].counts))

    with ThreadPoolExecutor(max_workers=MAX_PARALLELISM) as pool:
        shared = dict(pool.map(share, folds))

    def run(job):
        f, whole, group, numbers = job
        arrays, width, counts = shared[f].value
        weight = np.array(label_weights(whole.family, counts, scale_pos_weight))[arrays[S.TARGET].astype(int)]
        train, held = ({c: v[arrays["held"] == side] for c, v in (arrays | {"w": weight}).items()} for side in (0, 1))
        if whole.family == "logistic":
            x, new = (np.column_stack([a["z"], a["x"][:, continuous:]]) for a in (train, held))
            beta = logistic_optimum(x, train[S.TARGET], train["w"], whole.get("C"))
            return [((f, whole), (0, beta[0] + new @ beta[1:]))]
        trees = fit_trees(OneBlock(block(train, S.TARGET, "w")), width, growth(whole), numbers)
        if whole.family == "boosted":
            return [((f, c), (0, trees.sums(held["x"], c.get("n_estimators")))) for c in group]
        own = shares(group, numbers)
        sums = {g: trees.pruned(g).sums(held["x"]) for g in set(own) if g}
        return [((f, c), (numbers.start, sums[g])) for c, g in zip(group, own) if g]

    def area(found):
        (f, c), parts = found
        arrays = shared[f].value[0]
        return (c, f), area_under(arrays[S.TARGET][arrays["held"] == 1], sum(s for _, s in sorted(parts, key=lambda p: p[0])))

    jobs = [(f, whole, group, numbers) for whole, group in groups for f in folds for numbers in (
        [range(at, min(at + TREES_TOGETHER, whole.get("n_estimators"))) for at in range(0, whole.get("n_estimators"), TREES_TOGETHER)]
        if whole.family == "forest" else [None])]
    jobs.sort(key=lambda job: -fit_cost(job[1]) / (8 if job[3] else 1))  # no long tail
    context = SparkSession.active().sparkContext
    return dict(context.parallelize(jobs, len(jobs)).flatMap(run).groupByKey(len(folds) * len(groups)).map(area).collect()) if jobs else {}


def grid_search(train: DataFrame, scale_pos_weight: float | None,
                grid: dict[str, list[Candidate]] | None = None, k: int = 5, seed: int = 42,
                parallelism: int | None = None) -> list[tuple]:
    """Mean held-out ROC AUC of every candidate over k stratified folds.

    Returns (family, params, mean_cv_auc, rank) rows; rank 1 is the best of
    its family, ties going to the earlier candidate.  A fold without both
    classes has no AUC and is left out of the means.
    """
    grid = grid or full_grid()
    folds = stratified_folds(train, k, seed)
    rows = folds.count()
    folded = sized(folds, rows).persist(StorageLevel.MEMORY_AND_DISK)
    both = {r["fold"] for r in folded.groupBy("fold").agg(F.count_distinct(S.TARGET).alias("n")).collect() if r["n"] > 1}
    with ThreadPoolExecutor(max_workers=parallelism or default_parallelism(train.sparkSession)) as pool:
        prepared = dict(zip(sorted(both), pool.map(lambda f: prepare_fold(folded, f, rows), sorted(both))))
        groups = [group for fam in FAMILIES for group in shared_fits(grid.get(fam, []))]
        if rows <= BLOCK_ROWS:
            results = block_aucs(prepared, groups, scale_pos_weight)
        else:
            jobs = [(whole, group, f) for whole, group in groups for f in prepared]
            found = pool.map(lambda job: held_out_aucs(prepared[job[2]], job[0], job[1], scale_pos_weight), jobs)
            results = {(c, f): auc for (_, group, f), aucs in zip(jobs, found) for c, auc in zip(group, aucs)}
    for fold in prepared.values():
        fold.rows.unpersist()
    folded.unpersist()
    rows = []
    for fam in FAMILIES:
        cands = grid.get(fam, [])
        means = []
        for c in cands:
            means.append(sum(results[(c, f)] for f in prepared) / max(1, len(prepared)))
        order = sorted(range(len(cands)), key=lambda i: (-means[i], i))
        rank = {i: r + 1 for r, i in enumerate(order)}
        rows += [(fam, c.text, means[i], rank[i]) for i, c in enumerate(cands)]
    return rows


GRID_SCHEMA = "family string, params string, mean_cv_auc double, rank int"
SELECT_SCHEMA = "family string, best_params string, cv_auc double, test_auc double, selected boolean"


@dataclass
class Selection:
    rows: list[tuple]
    model_path: str
    family: str


def train_select_model(model: DataFrame, out_dir: str, grid: dict[str, list[Candidate]] | None = None,
                       k: int = 5, seed: int = 42, parallelism: int | None = None,
                       select_by: str = "test", data: SplitData | None = None) -> Selection:
    """Split, grid-search each family, refit the best, pick a family, save and verify.

    The family with the highest test AUC is picked (``select_by='test'``, ties
    to the earlier of logistic, forest, boosted); ``select_by='cv'`` picks by
    mean cross-validated AUC instead, which keeps the test AUC an unbiased
    estimate.
    """
    data = data or split_data(model, seed)
    grid = grid or full_grid()
    ranked = grid_search(data.train, data.scale_pos_weight, grid, k, seed, parallelism)
    best = {}
    for fam, text, mean, rank in ranked:
        if rank == 1:
            best[fam] = (next(c for c in grid[fam] if c.text == text), mean)

    def refit(fam):
        c, mean = best[fam]
        path = f"{out_dir}/{fam}"
        scored = fit_and_score(data, c, path)
        return fam, (c, mean, auc_of(scored.join(data.test.select(S.ID, S.TARGET), S.ID)), path)

    with ThreadPoolExecutor(max_workers=len(best) or 1) as pool:
        refits = dict(pool.map(refit, [f for f in FAMILIES if f in best]))
    pick = 2 if select_by == "test" else 1
    chosen = None
    for fam in FAMILIES:
        if fam in refits and (chosen is None
                              or (refits[fam][pick] or -1) > (refits[chosen][pick] or -1)):
            chosen = fam
    selected_path = f"{out_dir}/selected"
    PipelineModel.load(refits[chosen][3]).write().overwrite().save(selected_path)
    verify_reload(refits[chosen][3], selected_path, data.test)
    rows = [(fam, refits[fam][0].text, refits[fam][1], refits[fam][2], fam == chosen)
            for fam in FAMILIES if fam in refits]
    data.release()
    return Selection(rows, selected_path, chosen)


def verify_reload(saved: str, reloaded: str, rows: DataFrame) -> None:
    """Scores of the reloaded model must equal the saved one's, row for row."""
    a = score(PipelineModel.load(saved), rows, [S.ID]).withColumnRenamed("churn_probability", "a")
    b = score(PipelineModel.load(reloaded), rows, [S.ID]).withColumnRenamed("churn_probability", "b")
    diff = a.join(b, S.ID, "full_outer").filter(~F.col("a").eqNullSafe(F.col("b"))).count()
    if diff:
        raise RuntimeError(f"reloaded model scores differ on {diff} rows")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of a table's files."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return f"{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}"


def model_store(spark: SparkSession, data_dir: str) -> str:
    """Folder of the models trained from ``data_dir`` under the shared folder.

    Keyed by the folder and a fingerprint of its landing table, so changed
    data gets a new store while reruns on the same data find earlier results.
    """
    d = data_dir.rstrip("/")
    key = f"{d}|{fingerprint(spark, f'{d}/telco_raw.parquet')}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/churnwell/models/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def selected_model(spark: SparkSession, data_dir: str) -> str:
    """Path of the selected model for ``data_dir``, training it when none is saved yet."""
    store = model_store(spark, data_dir)
    if not path_exists(spark, f"{store}/selection/_SUCCESS"):  # written last, once the model is saved
        log.info("no selected model in %s; training", store)
        _select_and_save(spark, data_dir)
    return f"{store}/selected"


def _select_and_save(spark: SparkSession, d: str) -> DataFrame:
    store = model_store(spark, d)
    model = model_rows_frame(telco_raw(spark, d))
    data = split_data(model)
    sel = train_select_model(model, store, data=data)
    spark.createDataFrame(sel.rows, SELECT_SCHEMA).write.mode("overwrite").parquet(f"{store}/selection")
    return spark.read.parquet(f"{store}/selection")


def train_baseline(model: DataFrame, seed: int = 42, handle_unknown: str = "error") -> DataFrame:
    """Plain split, scaling, one-hot with all levels, logistic C = 1; test classification report.

    With ``handle_unknown='error'`` a test category unseen in training stops the
    job naming the column and value; ``'ignore'`` encodes it as an all-zero block.
    """
    rows = model.filter(F.col("tenure").isNotNull() & F.col("MonthlyCharges").isNotNull()
                        & F.col("TotalCharges").isNotNull())
    s = random_split(rows, seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = s.filter(F.col("split") == "train").drop("split")
    test = s.filter(F.col("split") == "test").drop("split")
    m = fit(train, Candidate("logistic", (("C", 1),)), handle_unknown=handle_unknown, impute=False)
    scored = score(m, test, [S.ID, S.TARGET])
    return classification_report(scored, S.TARGET, "prediction")


# --- queries over a data folder --------------------------------------------------------

def train_lr_query(spark: SparkSession, d: str, C: float = 1.0) -> DataFrame:
    m = fit(cut_lineage(model_rows_frame(telco_raw(spark, d))), Candidate("logistic", (("C", C),)))
    return spark.createDataFrame(coefficients(m), "index int, coefficient double")


def _train_one(spark: SparkSession, d: str, c: Candidate, name: str) -> DataFrame:
    data = split_data(model_rows_frame(telco_raw(spark, d)))
    out = work_dir(spark, name)
    scored = fit_and_score(data, c, f"{out}/model")
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    data.release()
    return spark.read.parquet(f"{out}/scores")


def train_rf_query(spark: SparkSession, d: str, trees: int = 100) -> DataFrame:
    c = Candidate("forest", (("n_estimators", trees), ("max_depth", None), ("min_samples_split", 2)))
    return _train_one(spark, d, c, "forest")


def train_gbt_query(spark: SparkSession, d: str, rounds: int = 100, depth: int = 3,
                    rate: float = 0.1) -> DataFrame:
    c = Candidate("boosted", (("n_estimators", rounds), ("max_depth", depth), ("learning_rate", rate)))
    return _train_one(spark, d, c, "boosted")


def grid_search_query(spark: SparkSession, d: str) -> DataFrame:
    data = split_data(model_rows_frame(telco_raw(spark, d)))
    rows = grid_search(data.train, data.scale_pos_weight)
    data.release()
    return spark.createDataFrame(rows, GRID_SCHEMA)


def train_select_model_query(spark: SparkSession, d: str) -> DataFrame:
    return _select_and_save(spark, d)


def train_baseline_query(spark: SparkSession, d: str) -> DataFrame:
    """The baseline report; unseen test categories (dirty spellings) give all-zero blocks."""
    return train_baseline(model_rows_frame(telco_raw(spark, d)), handle_unknown="ignore")


def score_customer_base_query(spark: SparkSession, d: str) -> DataFrame:
    model = PipelineModel.load(selected_model(spark, d))
    scores = score(model, model_rows_frame(telco_raw(spark, d)), [S.ID])
    return write_table(scores, "customer_scores", f"{work_dir(spark, 'scores')}/customer_scores")

