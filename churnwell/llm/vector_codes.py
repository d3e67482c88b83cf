"""Short codes for vectors: each part becomes the number of its nearest codebook entry, found with pivots (LAESA)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.llm.tables import read, written
from churnwell.llm.vectors import is_usable, matrix, member_sums, pieces, rows_as_bytes, unpacked, whole
from churnwell.operators.joins import small_side

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
PIVOTS = 6
# Entries compared exactly before the next look at what the bounds still allow.
STEPS = [0, 1, 4, 16, 64]
# Distances to pivots are kept as 32-bit floats; bounds give way by this share of them, so none is too high.
SLACK = 1e-6


@dataclass
class Codes:
    """``rows``: vec_id, label, code (hex), error.  ``codebooks``: parts x entries x components."""

    rows: DataFrame
    codebooks: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two integer matrices."""
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2).astype(float))


def spread_out(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` entries, each the farthest from those chosen before."""
    chosen = [0]
    near = distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of each row (the lower of equally near ones) and the squared distance.

    |d(x, pivot) - d(entry, pivot)| is never above d(x, entry).  Entries are compared exactly in
    the order of their highest such bound, and only while it allows a distance no worse than the best.
    """
    bound = np.zeros((len(x), len(entries)), np.float32)
    for own, theirs in zip(to_pivots.T, distances(pivots, entries).astype(np.float32)):
        np.maximum(bound, np.abs(own[:, None] - theirs) - SLACK * (own[:, None] + theirs), out=bound)
    order = np.argsort(bound, 1)
    bound = np.take_along_axis(bound, order, 1).astype(float)
    best = np.full(len(x), np.iinfo(np.int64).max)
    entry = np.zeros(len(x), np.int64)
    for low, high in zip(STEPS, [*STEPS[1:], len(entries)]):
        row, at = np.nonzero(bound[:, low:high] ** 2 * (1 - SLACK) <= best[:, None])
        if not len(row):
            continue
        tried = order[row, low + at]
        exact = ((x[row] - entries[tried]) ** 2).sum(1)
        rank = np.lexsort((tried, exact, row))
        firsts = rank[np.unique(row[rank], return_index=True)[1]]
        r, e, d = row[firsts], tried[firsts], exact[firsts]
        better = (d < best[r]) | (d == best[r]) & (e < entry[r])
        best[r[better]], entry[r[better]] = d[better], e[better]
    return entry, best


def encode(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
           parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE, pivots: int = PIVOTS) -> Codes:
    """Learn a codebook for each part position in ``rounds`` rounds and code all vectors with them.

    Vectors count as whole numbers, floor(scale * x).  A codebook starts as that part of the vectors
    with the smallest ids; equal ids are told apart by their vectors.  Left out are vectors that are
    null, have a component that is null, not finite or of 2^27 and more as a whole number, or aren't
    of the commonest length (the shorter of equally common ones) that ``parts`` divides.  Repeated
    rows count each.  Without usable vectors the result is empty.
    """
    v = F.col(vector_col)
    usable = vectors.where(is_usable(v, scale) & (F.size(v) > 0) & (F.size(v) % parts == 0)).select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), whole(v, scale).alias("v"))
    common = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = f"vec_id {dict(usable.dtypes)['vec_id']}, label {dict(usable.dtypes)['label']}"
    if common is None:
        return Codes(vectors.sparkSession.createDataFrame([], f"{schema}, code string, error long"), np.zeros((parts, 0, 0), int))
    usable = usable.where(F.size("v") == common["size"])
    start = np.array([r["v"] for r in usable.orderBy("vec_id", "v").limit(entries).collect()], np.int64)
    books = np.stack(np.split(start, parts, 1))
    fixed = [spread_out(book, pivots) for book in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            x = matrix(batch.column(2))
            to_pivots = np.hstack([distances(p, f) for p, f in zip(np.split(x, parts, 1), fixed)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), rows_as_bytes(x.astype(np.int32)), rows_as_bytes(to_pivots.astype(np.float32))],
                ["vec_id", "label", "v", "pivots"])

    rows = written(usable.mapInArrow(measure, f"{schema}, v binary, pivots binary"), "vector-parts")

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple]:
        """For each part position: the parts, their entries and squared distances."""
        x = np.split(unpacked(batch["v"], np.int32).astype(np.int64), parts, 1)
        to_pivots = np.split(unpacked(batch["pivots"], np.float32), parts, 1)
        for part, near, book, pivot in zip(x, to_pivots, books, fixed):
            yield part, *nearest(part, near, book, pivot)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            total = np.zeros((*books.shape[:2], 1 + books.shape[2]), np.int64)
            for batch in pieces(batches):
                total += np.stack([member_sums(entry, part, books.shape[1]) for part, entry, _ in assigned(batch, books)])
            flat = total.reshape(-1, total.shape[2])
            used = np.flatnonzero(flat[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, flat[used].T)], ["entry", "n", *names])

        names = [f"s{i}" for i in range(books.shape[2])]
        found = rows.select("v", "pivots").mapInArrow(sums, ", ".join(f"{c} long" for c in ["entry", "n", *names]))
        flat = books.reshape(-1, books.shape[2]).copy()
        for entry, n, *total in found.groupBy("entry").agg(*[F.sum(c) for c in ["n", *names]]).collect():  # one per entry
            flat[entry] = [s // n for s in total]
        books = flat.reshape(books.shape)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            _, numbers, errors = zip(*assigned(batch, books))
            codes = [row.tobytes().hex() for row in np.stack(numbers, 1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes), pa.array(sum(errors))],
                                             ["vec_id", "label", "code", "error"])

    return Codes(rows.mapInArrow(code, f"{schema}, code string, error long"), books)


def codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code all embeddings; with each row the error summed over its label and a digest of the codebooks."""
    found = encode(read(spark, data_dir, "embeddings"))
    rows = written(found.rows, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel())).encode()).hexdigest()
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(small_side(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
