"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows. Each task sends one number."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven to be small.

    Otherwise ``df`` is returned unchanged and the planner keeps a shuffle
    join (adaptive execution may still broadcast it at run time by size).
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
