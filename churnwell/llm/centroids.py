"""Clustering around centroids with a vector-approximation file: most centroids are ruled out by a few bits per dimension."""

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

SCALE = 64
DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
SEED = 1
# Cells per dimension: four bits.
CELLS = 16


@dataclass
class Clusters:
    """``rows``: vec_id, cluster, distance (squared).  ``centroids``: one row each."""

    rows: DataFrame
    centroids: np.ndarray


def cell_edges(vectors: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest value of each dimension's cells, which hold about equally many values."""
    probs = [i / CELLS for i in range(1, CELLS)]
    found = vectors.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(
        F.min("x"), F.max("x"), F.percentile_approx("x", probs, 1000)).collect()  # one row per dimension
    low, high = np.zeros((2, dimensions, CELLS), np.int64)
    for at, least, most, cuts in found:
        low[at], high[at] = [least, *[c + 1 for c in cuts]], [*cuts, most]
    return low, high


def distance_tables(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared difference between each cell and each centroid (dimension x cell x centroid)."""
    c = centroids.T[:, None]
    below, above = low[:, :, None] - c, c - high[:, :, None]
    return np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(np.abs(below), np.abs(above)) ** 2


def nearest(cells: np.ndarray, vectors: np.ndarray | pa.Array, centroids: np.ndarray, tables: tuple) -> np.ndarray:
    """The nearest centroid of each row, the lower number of equally near ones.

    Tables turn cells into an interval for each distance.  A row's vector is fetched only if
    more than one centroid's interval reaches below the least upper end, and then compared with those alone.
    """
    least, most = (np.zeros((len(cells), len(centroids)), np.int64) for _ in range(2))
    for column, low, high in zip(cells.T, *tables):
        least += low[column]
        most += high[column]
    possible = least <= most.min(1, keepdims=True)
    found = possible.argmax(1)
    open_rows = np.flatnonzero(possible.sum(1) > 1)
    if len(open_rows):
        x = unpacked(vectors.take(pa.array(open_rows)), np.int32).astype(np.int64)
        at, centroid = np.nonzero(possible[open_rows])
        exact = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
        exact[at, centroid] = ((x[at] - centroids[centroid]) ** 2).sum(1)
        found[open_rows] = exact.argmin(1)
    return found


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS,
            centroids: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = SEED) -> Clusters:
    """Move ``centroids`` centroids for ``rounds`` rounds and assign every vector to the nearest one.

    Vectors count as whole numbers, floor(scale * x).  The first centroids are the vectors whose ids
    have the smallest seeded hashes; equal ids are told apart by their vectors.  Left out are vectors
    that are null, of another length, or have a component that is null, not finite or of 2^27 and more
    as a whole number.  Repeated rows count each.  Without usable vectors the result is empty.
    """
    v = F.col(vector_col)
    usable = vectors.where(is_usable(v, scale) & (F.size(v) == dimensions)).select(
        F.col(id_col).alias("vec_id"), whole(v, scale).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = [r["v"] for r in usable.orderBy(order, "v").limit(centroids).collect()]
    schema = f"vec_id {dict(usable.dtypes)['vec_id']}"
    if not start:
        return Clusters(vectors.sparkSession.createDataFrame([], f"{schema}, cluster int, distance long"), np.zeros((0, dimensions), int))
    centers = np.array(start, np.int64)
    low, high = cell_edges(usable, dimensions)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            x = matrix(batch.column(1))
            cells = np.stack([np.searchsorted(edges[:-1], column) for edges, column in zip(high, x.T)], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), rows_as_bytes(cells[:, ::2] << 4 | np.pad(cells[:, 1::2], ((0, 0), (0, dimensions % 2)))),
                 rows_as_bytes(x.astype(np.int32))], ["vec_id", "cells", "v"])

    rows = written(usable.mapInArrow(approximate, f"{schema}, cells binary, v binary"), "vector-cells")

    def assigned(batch: pa.RecordBatch, centers: np.ndarray, tables: tuple) -> np.ndarray:
        pairs = unpacked(batch["cells"], np.uint8)
        cells = np.stack([pairs >> 4, pairs & 15], 2).reshape(len(pairs), -1)[:, :dimensions]
        return nearest(cells, batch["v"], centers, tables)

    names = [f"s{i}" for i in range(dimensions)]
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], centers=centers) -> Iterator[pa.RecordBatch]:
            tables, total = distance_tables(low, high, centers), np.zeros((len(centers), 1 + dimensions), np.int64)
            for batch in pieces(batches):
                x = unpacked(batch["v"], np.int32).astype(np.int64)
                total += member_sums(assigned(batch, centers, tables), x, len(centers))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T)], ["cluster", "n", *names])

        found = rows.select("cells", "v").mapInArrow(sums, ", ".join(f"{c} long" for c in ["cluster", "n", *names]))
        centers = centers.copy()
        for number, n, *total in found.groupBy("cluster").agg(*[F.sum(c) for c in ["n", *names]]).collect():
            if n:
                centers[number] = [s // n for s in total]

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = distance_tables(low, high, centers)
        for batch in pieces(batches):
            number = assigned(batch, centers, tables)
            distance = ((unpacked(batch["v"], np.int32) - centers[number]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(number.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return Clusters(rows.mapInArrow(final, f"{schema}, cluster int, distance long"), centers)


def clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings; with each row the inertia of its cluster and of all, and a digest of its centroid."""
    found = cluster(read(spark, data_dir, "embeddings"))
    rows = written(found.rows, "clusters")
    sums = {r["cluster"]: r["s"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    about = spark.createDataFrame([(c, s, sum(sums.values()), digests[c]) for c, s in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
