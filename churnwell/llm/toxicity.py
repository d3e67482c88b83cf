"""Toxic documents by a gapped-subsequence string kernel and a support vector machine."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.llm.tables import bounded_sample, read

# Places of the second and third letter of a subsequence after its first; each further letter costs DECAY.
GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
DECAY = 0.7
SLOTS = 1 << 13
LANDMARKS = 256
FIT_DOCS = 1_000
CLEAN_WORDS = 12_000
HARD_WORDS = 1_500
ROUNDS = 6
PART_BYTES = 1 << 20


def subsequences(data: np.ndarray, word: np.ndarray, reach: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Start and hashed letters of every three-letter subsequence with these gaps inside one word."""
    n = len(data) - reach[1]
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.flatnonzero(word[:n] == word[reach[1]:])
    a, b, c = (data[at + gap].astype(np.uint32) for gap in (0, *reach))
    return at, ((a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77) ^ c * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
                ).astype(np.int64)


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of the texts' words end to end, the word of each byte, and the text of each word."""
    words = [text.lower().split() for text in texts]
    flat = [w for ws in words for w in ws]
    sizes = np.fromiter(map(len, flat), np.int64, len(flat))
    return (np.frombuffer(b"".join(flat), np.uint8), np.repeat(np.arange(len(flat)), sizes),
            np.repeat(np.arange(len(texts)), list(map(len, words))))


def project(data: np.ndarray, word: np.ndarray, n_words: int, table: np.ndarray) -> np.ndarray:
    """Inner product of each word's normalised kernel features with the columns of ``table``."""
    out = np.zeros((n_words, table.shape[1]), np.float32)
    norm = np.full(n_words, 1e-6, np.float32)
    for reach in GAPS:
        at, slot = subsequences(data, word, reach)
        weight, owner = DECAY ** reach[1], word[at]
        norm += weight ** 2 * np.bincount(owner, minlength=n_words)
        for column in range(table.shape[1]):
            out[:, column] += weight * np.bincount(owner, table[slot, column], n_words)
    return out / np.sqrt(norm)[:, None]


def kernel_features(words: list[bytes]) -> np.ndarray:
    """Normalised kernel features of single words, one row of SLOTS values each."""
    data, word, _ = lay_out([b" ".join(words)])
    out = np.zeros((len(words), SLOTS), np.float32)
    for reach in GAPS:
        at, slot = subsequences(data, word, reach)
        np.add.at(out, (word[at], slot), DECAY ** reach[1])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-6)


def support_vectors(rows: np.ndarray, sides: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last one is the bias."""
    rows = np.column_stack([rows, np.ones(len(rows), np.float32)])
    w = np.zeros(rows.shape[1])
    for _ in range(20):
        inside = sides * (rows @ w) < 1
        x, c = rows[inside], costs[inside]
        new = np.linalg.solve((x * c[:, None]).T @ x + np.eye(len(w)), x.T @ (c * sides[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_DOCS, seed: int = 5) -> dict:
    """Learn from at most about ``rows`` toxic and as many clean labelled documents."""
    marked = docs.join(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    sides = [bounded_sample(marked.where(F.col("toxic") == side), "doc_id", rows, seed).select("doc_id", "text")
             .orderBy("doc_id").toPandas()["text"].fillna("").map(str.encode).tolist() for side in (0, 1)]
    return learn(*(sorted(set(texts)) for texts in sides), seed)  # a text counts once, however often it was copied


def learn(clean: list[bytes], toxic: list[bytes], seed: int = 5) -> dict:
    """A model from clean and toxic texts; one that finds nothing toxic if either list gives no example.

    Every word of a clean text is clean.  A toxic text has toxic words, not known which: the
    search starts from the words of ``first_words``, and then alternates between fitting the
    machine and taking each toxic text's worst words by it.  Clean words that score high join
    the examples for the next round.
    """
    nothing = {"table": np.zeros((SLOTS, 1), np.float32), "bias": 0.0, "scale": [0.0, 0.0, 0.0, -3.0]}
    rng = np.random.default_rng(seed)
    seen = Counter(w for text in clean for w in set(text.lower().split()))
    lists = [sorted(set(text.lower().split()) - seen.keys()) for text in toxic]
    found = first_words(lists)
    if not clean or not found:
        return nothing
    plain = by_use(seen)[:CLEAN_WORDS // 3]
    rest = sorted(seen.keys() - set(plain))
    plain += [rest[i] for i in rng.permutation(len(rest))[:CLEAN_WORDS - len(plain)]]
    known = set(plain)
    pools = [sorted({w for ws in lists for w in ws}), rest]
    laid = [lay_out([b" ".join(pool)])[:2] for pool in pools]
    base = kernel_features(found[:LANDMARKS // 2] + [plain[i] for i in rng.permutation(len(plain))[:LANDMARKS // 2]])
    values, vectors = np.linalg.eigh(base @ base.T)
    root = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])

    def landmark_features(words: list[bytes]) -> np.ndarray:
        return np.vstack([kernel_features(words[i:i + 1000]) @ base.T @ root for i in range(0, len(words), 1000)])

    clean_rows = landmark_features(plain)
    for _ in range(ROUNDS):
        x = np.vstack([landmark_features(found), clean_rows])
        sides = np.repeat([1.0, -1.0], [len(found), len(clean_rows)])
        w = support_vectors(x, sides, np.where(sides > 0, max(1.0, 0.2 * len(clean_rows) / len(found)), 1.0))
        model = {"table": (base.T @ (root @ w[:-1])).astype(np.float32)[:, None], "bias": float(w[-1])}
        worst, clean_scores = (dict(zip(pool, project(*where, len(pool), model["table"])[:, 0] + model["bias"]))
                               for pool, where in zip(pools, laid))
        found = sorted({w for ws in lists for w in sorted(ws, key=worst.get)[-3:] if worst[w] > 0})
        if not found:
            return nothing
        hard = [w for w in sorted(clean_scores, key=clean_scores.get)[-HARD_WORDS:]
                if clean_scores[w] > -1 and w not in known]
        if hard:
            known.update(hard)
            clean_rows = np.vstack([clean_rows, landmark_features(hard)])
    truth = np.repeat([0.0, 1.0], [len(clean), len(toxic)])
    return model | {"scale": logistic(worst_words(clean + toxic, model), truth).tolist()}


def first_words(lists: list[list[bytes]]) -> list[bytes]:
    """Words that over 2% of the toxic texts share, then those that over 2% of the texts without any of these share, ...

    So a language with few toxic texts gives words too.  After the first step a word must be in three texts, as rare
    harmless words are often in two.  ``lists`` holds each text's words that no clean text has.
    """
    found, left = [], lists
    while left:
        used = Counter(w for words in left for w in words)
        new = [w for w in by_use(used) if used[w] > max(2 if found else 0, 0.02 * len(left))]
        if not new:
            break
        found += new
        left = [words for words in left if not set(new) & set(words)]
    return found


def by_use(counts: Counter) -> list[bytes]:
    """Words from the most used to the least, ties in the order of their bytes."""
    return sorted(counts, key=lambda w: (-counts[w], w))


def logistic(rows: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the bias."""
    x, w = np.column_stack([rows, np.ones(len(rows))]), np.zeros(rows.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (truth - p) - 0.1 * w)
    return w


def worst_words(texts: list[bytes], model: dict) -> np.ndarray:
    """The three highest word scores of each text, each clipped to [-1, 1]; -1 where there are fewer words."""
    out, at = np.full((len(texts), 3), -1.0), 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (size < PART_BYTES or end == at):
            size, end = size + len(texts[end]), end + 1
        data, word, owner = lay_out(texts[at:end])
        if len(owner):
            score = np.clip(project(data, word, len(owner), model["table"])[:, 0] + model["bias"], -1, 1)
            order = np.lexsort((-score, owner))
            rank = np.arange(len(order)) - np.searchsorted(owner, owner[order])
            keep = rank < 3
            out[at + owner[order][keep], rank[keep]] = score[order][keep]
        at = end
    return out


def chances(texts: list[str | None], model: dict) -> np.ndarray:
    """The chance, 0 to 1, that each whole text is toxic: a text is as toxic as its three worst words."""
    top = worst_words([(t or "").encode() for t in texts], model)
    return 1 / (1 + np.exp(-(top @ np.array(model["scale"][:3]) + model["scale"][3])))


def score(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every document; null and empty texts all get the same low score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = chances(batch.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, score double")


def clean(docs: DataFrame, model: dict, limit: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose ``text`` scores ``limit`` or more."""
    @F.pandas_udf("boolean")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series(chances(texts.tolist(), model) >= limit)

    return docs.where(~toxic("text"))


def is_held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def score_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return score(docs, fit(docs, labels.where(~is_held_out()))).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
