"""Vectors as integers: the common first step of the operators on embeddings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Components beyond this size as integers would overflow a 64-bit sum of squares.
LARGEST = 1 << 27


def is_usable(vector: Column, scale: int) -> Column:
    """Whether a vector is there and all its components are finite and small enough for whole-number distances."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.coalesce(fits, F.lit(False))


def whole(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component x; null beyond 32 bits, which ``is_usable`` rules out."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).try_cast("int"))


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows, none empty: what is worked out for one stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow column of lists of one length, as a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """Rows of an Arrow column of byte strings of one length, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def rows_as_bytes(values: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def member_sums(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Per group the number of members and the sum of each component."""
    order = np.argsort(group, kind="stable")
    present, first = np.unique(group[order], return_index=True)
    out = np.zeros((groups, 1 + values.shape[1]), np.int64)
    if len(group):
        out[present, 1:] = np.add.reduceat(values[order], first)
        out[:, 0] = np.bincount(group, minlength=groups)
    return out
