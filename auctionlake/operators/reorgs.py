"""What chain reorganizations replaced, how deep it lay and which trades were lost with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.operators.joins import small
from auctionlake.sources.tables import SCOPE

BLOCK = SCOPE + ["block_number", "block_hash"]
HOUR = SCOPE + ["__hour"]


def replaced_blocks(headers: DataFrame) -> DataFrame:
    """Every (height, hash) that a later header took the place of: the ``current_hash`` there and
    ``replaced_at``, when the first header after its last one was observed."""
    seen = Window.partitionBy(*SCOPE, "block_number").orderBy("observed_at", "block_hash")
    whole = seen.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = headers.select(
        *BLOCK, F.last("block_hash").over(whole).alias("current_hash"), F.lead("observed_at").over(seen).alias("next_at")
    )
    # Of a hash seen several times, the last header has the latest successor.
    return rows.where("block_hash != current_hash").groupBy(*BLOCK, "current_hash").agg(F.max("next_at").alias("replaced_at"))


def with_head_as_of(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """``blocks`` with ``head``: the highest block of the scope observed up to ``replaced_at``.

    Blocks and headers meet by hour, each hour starting from the highest block of the hours before
    it, so that a chain with most of the headers is still dealt over many tasks.
    """
    heads = headers.groupBy(*SCOPE, "observed_at").agg(F.max("block_number").alias("head"))
    heads = heads.withColumn("__hour", F.date_trunc("hour", "observed_at"))
    blocks = blocks.withColumn("__hour", F.date_trunc("hour", "replaced_at"))
    own = F.struct(*[c for c in blocks.columns if c not in HOUR])
    nothing = F.lit(None).cast(blocks.select(own.alias("own")).schema["own"].dataType)
    # Every replaced_at is the time of some header, so its hour is among these.
    earlier = Window.partitionBy(*SCOPE).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = heads.groupBy(*HOUR).agg(F.max("head").alias("head")).select(*HOUR, F.max("head").over(earlier).alias("head"))
    events = (
        opening.select(*HOUR, F.col("__hour").alias("at"), "head", nothing.alias("own"))
        .unionByName(heads.select(*HOUR, F.col("observed_at").alias("at"), "head", nothing.alias("own")))
        .unionByName(blocks.select(*HOUR, F.col("replaced_at").alias("at"), F.lit(None).cast("long").alias("head"), own.alias("own")))
    )
    # Ordered by time alone, rows of the same moment count together.
    so_far = Window.partitionBy(*HOUR).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("head", F.max("head").over(so_far)).where("own is not null").select(*SCOPE, "own.*", "head")


def trace_reorgs(deployments: DataFrame, headers: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per replaced block of the scopes in ``deployments``, enabled or not.

    ``depth`` is how far it lay below the chain's head when it was replaced; ``was_final`` says that
    this was at least the finality depth, so that the block had already counted as final.
    ``trades`` counts the contract trades it held and ``lost_trades`` those that no current block
    of the scope holds, at whatever height.
    """
    finality = small(deployments.groupBy(*SCOPE).agg(F.max("finality_blocks").alias("finality_blocks")))
    replaced = replaced_blocks(headers)
    traced = with_head_as_of(replaced, headers).join(finality, SCOPE).withColumn("depth", F.col("head") - F.col("block_number"))
    # Placed once: the same rows tell what a replaced block held and whether it is found elsewhere.
    held = trades.select(*BLOCK, "transaction_hash", "order_uid").distinct()
    current = headers.groupBy(*SCOPE, "block_number").agg(F.max(F.struct("observed_at", "block_hash"))["block_hash"].alias("current_hash"))
    held = held.join(current, SCOPE + ["block_number"]).withColumn("kept", F.col("block_hash") == F.col("current_hash"))
    anywhere = Window.partitionBy(*SCOPE, "transaction_hash", "order_uid")
    counts = held.withColumn("found", F.max("kept").over(anywhere)).where("not kept").groupBy(*BLOCK).agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(~F.col("found")).alias("lost_trades")
    )
    none = F.lit(0).cast("long")
    return traced.join(counts, BLOCK, "left").select(
        *SCOPE, "block_number", F.col("block_hash").alias("replaced_hash"), "current_hash", "replaced_at", "depth",
        (F.col("depth") >= F.col("finality_blocks")).alias("was_final"),
        F.coalesce("trades", none).alias("trades"), F.coalesce("lost_trades", none).alias("lost_trades"),
    )
