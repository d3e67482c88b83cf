"""Decision trees as nested tuples: (feature, cut, below, above), or (value,) for a leaf."""

from __future__ import annotations

import numpy as np


def values(tree: tuple, rows: np.ndarray) -> np.ndarray:
    """The leaf value of each row; a row goes below if its feature is at most the cut."""
    if len(tree) == 1:
        return np.full(len(rows), tree[0], float)
    feature, cut, below, above = tree
    low, out = rows[:, feature] <= cut, np.empty(len(rows))
    out[low], out[~low] = values(below, rows[low]), values(above, rows[~low])
    return out


def from_spark(node) -> tuple:
    """The tuple form of a fitted Spark ML regression tree, from its root node."""
    if node.subtreeDepth() == 0:
        return (node.prediction(),)
    split = node.split()
    return split.featureIndex(), split.threshold(), from_spark(node.leftChild()), from_spark(node.rightChild())
