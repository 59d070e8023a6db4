"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row limit for sides that are broadcast: registry rows, one row per chain scope, and
# similar configuration-sized tables. Beyond it the join is left to the planner.
BROADCAST_ROW_LIMIT = 100_000


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a count shows at most ``limit`` rows; otherwise return it
    unchanged so the planner picks a shuffle join."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
