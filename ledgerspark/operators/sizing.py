"""Size-checked broadcast hints.

A hint is only given after the side is counted and found within a bound;
beyond the bound the join is left to the planner (sort-merge, or a runtime
broadcast chosen by adaptive execution from measured shuffle sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is within the bound, else ``df``."""
    return F.broadcast(df) if is_small(df, max_rows) else df

