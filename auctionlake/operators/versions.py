"""Resolving append-only version history to current state.

Every versioned table is written by appending; the current row of a key is the one
with the highest version. ``row_number() == 1`` over the key lets Spark plan a partial
``WindowGroupLimit`` before the shuffle, so even a key with very many versions sends
one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The whole row with the greatest ``order`` per key (order columns are given
    already with their direction, most significant first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
