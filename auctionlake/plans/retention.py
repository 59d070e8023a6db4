"""Work-item retention: drop every version of keys that finished before a cutoff.

Plain Parquet has no delete, so the work table is rewritten as a new generation
without those keys. Keys still open are kept whatever their age, and an expired key
can be registered afresh later, starting from ``pending`` again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from auctionlake.operators import work as WK
from auctionlake.plans.lake import Lake


def expire_work_items(lake: Lake, outcomes: DataFrame, cutoff: datetime) -> DataFrame:
    """Rewrite ``work_items`` without the keys whose terminal state is older than
    ``cutoff``; returns the expired keys."""
    expired = WK.expire_finished_keys(outcomes, cutoff).checkpoint(eager=True)
    versions = lake.read("work_items")
    kept = versions.join(expired.select("work_id"), "work_id", "left_anti")
    lake.rewrite("work_items", kept)
    return expired
