"""Picking one row per key, skew-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Expressed as ``max(struct(order..., payload...))``: the aggregate runs
    partially on each map task before the shuffle, so a key holding a third of
    all rows still sends one row per task, never one giant group.  Rows equal in
    the whole order tuple must agree on the payload (they are copies).
    """
    rest = [c for c in payload if c not in order and c not in keys]
    picked = F.max(F.struct(*order, *rest)).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(
        *keys, *[F.col(f"_pick.{c}").alias(c) for c in [*order, *rest]])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is least (see latest_per_key)."""
    rest = [c for c in payload if c not in order and c not in keys]
    picked = F.min(F.struct(*order, *rest)).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(
        *keys, *[F.col(f"_pick.{c}").alias(c) for c in [*order, *rest]])


def any_null(cols: Sequence[str]) -> Column:
    """True when at least one of ``cols`` is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond
