"""Document quality rules: text statistics, two fixed rules and an isolation forest."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.llm.tables import bounded_sample, read, written
from churnwell.llm.trees import values
from churnwell.operators.metrics import pr_curve

MIN_WORDS = 50
TREES = 100
TREE_ROWS = 256
FIT_ROWS = TREES * TREE_ROWS  # as many as all trees draw
BAD_ROWS = 6  # of each tree's rows: common junk must stay rare in a tree to be isolated early
GOOD_LOSS = 0.01
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHAPES = ["n_upper", "n_digits", "n_distinct", "n_marked", "n_stops"]
SYMBOLS = [c.encode() for c in "#*$%&|<>"]
MARKED = re.compile(rb"[#*$%&|<>]\S*")  # once for each word with a symbol
STOP = re.compile(rb"[.!?](?!\S)")


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a three-word window that occurs at least twice among ``words``."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + (h[1:-1] ^ (h[1:-1] >> np.uint64(29))) * np.uint64(
        0xBF58476D1CE4E5B9) + (h[2:] ^ (h[2:] >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    return len(np.unique(np.concatenate([starts, starts + 1, starts + 2])))


def statistics(text: str | None) -> list[int]:
    """COUNTS then SHAPES of a text; all 0 for a null text.

    Words are runs between ASCII white space.  A line repeats if it has a word and
    equals an earlier line.
    """
    data = (text or "").encode()
    words = data.split()
    joined = b"".join(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    codes = np.frombuffer(joined, np.uint8)
    return [len(words), int(((codes & 0xC0) != 0x80).sum()), sum(map(data.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), int(((codes >= 65) & (codes <= 90)).sum()), int(((codes >= 48) & (codes <= 57)).sum()),
            len(set(words)), len(MARKED.findall(data)), len(STOP.findall(data))]


def ratios(stats: np.ndarray) -> np.ndarray:
    """Size-free features of statistics rows: what share of words, characters or lines each count is."""
    n, chars, symbols, dup_lines, repeats, upper, digits, distinct, marked, stops = np.maximum(stats, 0).T.astype(float)
    words, letters = np.maximum(n, 1), np.maximum(chars, 1)
    return np.column_stack([letters / words, symbols / words, dup_lines / words, repeats / words, upper / letters,
                            digits / letters, np.log(np.maximum(distinct, 1)) / np.log(words + 1),
                            marked / words, stops / words])


def grow_tree(rows: np.ndarray, rng: np.random.Generator, depth: int = 0) -> tuple:
    """A random isolation tree: (feature, cut, below, above), or a leaf's (path length,)."""
    spread = np.ptp(rows, axis=0) if len(rows) else np.zeros(1)
    if depth >= np.log2(TREE_ROWS) or len(rows) < 2 or not spread.any():
        return (depth + average_path(len(rows)),)
    feature = rng.choice(np.flatnonzero(spread))
    cut = rng.uniform(rows[:, feature].min(), rows[:, feature].max())
    below = rows[:, feature] <= cut
    return feature, cut, grow_tree(rows[below], rng, depth + 1), grow_tree(rows[~below], rng, depth + 1)


def average_path(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def anomaly(forest: list[tuple], rows: np.ndarray) -> np.ndarray:
    """Isolation score of each row in (0, 1); higher is odder."""
    mean = sum(values(tree, rows) for tree in forest) / len(forest)
    return 2 ** (-mean / average_path(TREE_ROWS))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, COUNTS and SHAPES of every document."""
    names = ["doc_id", *COUNTS, *SHAPES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array([statistics(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS + SHAPES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, stats.T)], names)

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{c} long" for c in names))


def with_anomaly(found: DataFrame, forest: list[tuple]) -> DataFrame:
    """Rows with statistics and their ``anomaly``."""
    @F.pandas_udf("double")
    def score(stats: pd.DataFrame) -> pd.Series:
        return pd.Series(anomaly(forest, ratios(stats.to_numpy())), dtype=float)

    return found.withColumn("anomaly", score(F.struct(*COUNTS, *SHAPES)))


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, seed: int = 7) -> tuple[list[tuple], float]:
    """An isolation forest and the score from which a document is rejected; see ``fit_on_statistics``."""
    return fit_on_statistics(with_statistics(docs), labels, rows, seed)


def fit_on_statistics(found: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, seed: int = 7) -> tuple[list[tuple], float]:
    """An isolation forest and the score from which a document is rejected.

    ``labels`` (doc_id, quality 0/1) sets the threshold: the cut that best separates good
    from bad rows among those that reject at most GOOD_LOSS of the good ones.  All labelled
    rows count, save those that the fixed rules reject.  An isolation tree grows on TREE_ROWS
    random rows by its nature; they are drawn from about ``rows`` good ones and BAD_ROWS bad ones
    where there are TREE_ROWS good ones, else from any documents.  Without good or without bad
    labelled rows nothing is rejected.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    passed = found.where(~fails(F.col("n_words"), F.col("n_repeat_words"))).join(marks, "doc_id", "left").persist()
    try:
        good, bad = (passed.where(F.col("quality") == side) for side in (1, 0))
        n_good, n_bad = good.count(), bad.count()
        if not n_good or not n_bad:
            return [(0.0,)], np.inf
        rng = np.random.default_rng(seed)

        def pool(group: DataFrame) -> np.ndarray:
            some = bounded_sample(group, "doc_id", rows, seed).orderBy("doc_id").select(*COUNTS, *SHAPES)
            return ratios(some.toPandas().to_numpy())

        def some(rows: np.ndarray, n: int) -> np.ndarray:
            return rows[rng.choice(len(rows), min(n, len(rows)), False)]

        if n_good >= TREE_ROWS:
            usual, odd = pool(good), pool(bad)
            drawn = (np.concatenate([some(usual, TREE_ROWS - BAD_ROWS), some(odd, BAD_ROWS)]) for _ in range(TREES))
        else:
            usual = pool(passed)
            drawn = (some(usual, TREE_ROWS) for _ in range(TREES))
        forest = [grow_tree(rows, rng) for rows in drawn]
        scored = with_anomaly(passed.where(F.col("quality").isin(0, 1)), forest).select("anomaly", (1 - F.col("quality")).alias("bad"))
        lost = F.col("fp") / n_good
        gain = F.col("tp") / n_bad - lost
        best = pr_curve(scored, "anomaly", "bad").where((lost <= GOOD_LOSS) & (gain > 0)).orderBy(
            gain.desc(), F.desc("threshold")).first()
        return forest, best["threshold"] if best else scored.agg(F.max("anomaly")).first()[0] + 1e-9
    finally:
        passed.unpersist()


def fails(n_words, n_repeat_words):
    """The two fixed rules, on columns of Spark or pandas."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > 50 * n_words)


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document: COUNTS, SHAPES, anomaly, base_failed, kept.

    ``base_failed`` marks texts with under MIN_WORDS words or more than half of their words
    in repeated three-word windows; ``kept`` is false for these and for what the forest
    finds too odd.  Null and empty texts fail.  Rows with null or repeated ids are kept apart.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counted = written(with_statistics(rows), "quality")
    forest, limit = fit_on_statistics(counted, labels)
    found = with_anomaly(counted, forest)
    failed = fails(F.col("n_words"), F.col("n_repeat_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("anomaly") < F.lit(limit)))


def judge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "anomaly")
