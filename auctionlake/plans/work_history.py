"""Keeping the history of looked-up keys, and those given up on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.operators import work as WK
from auctionlake.plans.lake import Lake
from auctionlake.session import fixed
from auctionlake.sources.tables import SCOPE


def record_work_history(lake: Lake, attempts: DataFrame) -> DataFrame:
    """Append the versions that ``attempts`` imply to ``work_history`` and a row for each key
    that ends dead to ``dead_letters``; what is there already is not written again. Returns
    the history."""
    history = fixed(WK.work_item_history(attempts))
    lake.append_new("work_history", history.drop("is_current"))
    dead = history.where("is_current and status = 'dead'")
    lake.append_new("dead_letters", dead.select(
        "work_id", *SCOPE, "kind", "key", "attempts", "error", F.col("observed_at").alias("failed_at")
    ))
    return history
