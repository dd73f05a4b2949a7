"""Broadcast only behind a measured size.

The roster is a bounded dimension (one row per agent), so the tables built from
it are broadcast to avoid shuffling the large side of a join.  The bound is
checked at run time on the materialised input; above it the join is left to the
planner, which shuffles both sides instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast without asking the planner.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its measured size is within bound, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
