"""Lake tables: how appends lay out their files."""

from __future__ import annotations

from pyspark.sql import functions as F

from auctionlake.plans.lake import Lake


def test_an_append_writes_few_files_however_many_tasks_it_has(spark):
    rows = spark.range(0, 6_000, 1, 20).select(
        F.lit("production").alias("environment"), (F.col("id") % 3).alias("chain_id"), (F.col("id") * 100).alias("block_number")
    )
    lake = Lake.fresh(spark, "layout")
    lake.append("heights", rows)
    stored = spark.read.parquet(lake.path("heights"))
    assert stored.count() == 6_000
    assert len(stored.inputFiles()) == 3
    assert sorted(lake.read("heights", rows).collect()) == sorted(rows.collect())
