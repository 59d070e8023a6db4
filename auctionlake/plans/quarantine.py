"""Keeping every record that intake refuses, and counting both sides."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.plans.lake import Lake
from auctionlake.session import fixed
from auctionlake.sources.tables import SCOPE, Split


def quarantine(lake: Lake, stages: Mapping[str, Split]) -> DataFrame:
    """Store the refused records of each stage in the table ``quarantine``, as JSON of their input
    with stage, scope and reason, and return seen, accepted and rejected records per scope and
    stage. Records that the table holds are not stored again."""
    refused = [
        split.rejected.select(
            *SCOPE, F.lit(stage).alias("stage"), "reason",
            F.to_json(F.struct(*[c for c in split.rejected.columns if c != "reason"]), {"ignoreNullFields": "false"}).alias("record"),
        )
        for stage, split in stages.items()
    ]
    refused = fixed(reduce(DataFrame.unionByName, refused))
    lake.append_new("quarantine", refused)
    count = F.count(F.lit(1)).alias("n")
    taken = [split.accepted.groupBy(*SCOPE).agg(count).select(*SCOPE, F.lit(stage).alias("stage"), "n", F.lit(True).alias("ok")) for stage, split in stages.items()]
    both = reduce(DataFrame.unionByName, taken).unionByName(refused.groupBy(*SCOPE, "stage").agg(count).withColumn("ok", F.lit(False)))
    side = lambda ok: F.coalesce(F.sum(F.when(F.col("ok") == ok, F.col("n"))), F.lit(0).cast("long"))
    return both.groupBy(*SCOPE, "stage").agg(F.sum("n").alias("seen"), side(True).alias("accepted"), side(False).alias("rejected"))
