"""Join helpers: broadcast only a side whose size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is one cheap job over a lookup; beyond the limit the side is
    left to a shuffle join, which Adaptive Query Execution may still turn
    into a broadcast from measured sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its known row count is at most ``max_rows``."""
    return F.broadcast(df) if rows <= max_rows else df
