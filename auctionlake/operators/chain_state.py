"""Chain state: current headers, committed checkpoints, safe heads and ingest ranges.

All results here are keyed by chain scope or by (scope, height). Per-scope tables have
one row per chain scope, so they are broadcast into joins with the large log tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.operators.joins import small
from auctionlake.operators.registry import contract_addresses, enabled_scopes, scope_start_blocks
from auctionlake.operators.versions import latest_by_key
from auctionlake.sources.tables import SCOPE


def current_block_headers(headers: DataFrame) -> DataFrame:
    """The header with the latest ``observed_at`` at each height (ties: the greatest
    hash). A reorg therefore replaces the hash seen earlier at that height."""
    current = latest_by_key(
        headers, SCOPE + ["block_number"], [F.col("observed_at").desc(), F.col("block_hash").desc()]
    )
    return current.select(*SCOPE, "block_number", "block_hash", "parent_hash", "block_timestamp")


def committed_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Per scope, the most recently written ``rpc`` checkpoint (not the highest one)."""
    rpc = checkpoints.where(F.col("source") == "rpc").select(
        *SCOPE, "block_number", F.lower("block_hash").alias("block_hash"), "updated_at"
    )
    return latest_by_key(rpc, SCOPE, [F.col("updated_at").desc(), F.col("block_number").desc()])


def safe_heads(deployments: DataFrame, headers: DataFrame) -> DataFrame:
    """Per enabled scope, the highest final block: the highest known header minus the
    finality depth, floored at 0; NULL when the scope has no header."""
    scopes = deployments.where(F.col("enabled")).select(*SCOPE, "finality_blocks").distinct()
    latest = headers.groupBy(*SCOPE).agg(F.max("block_number").alias("latest_block"))
    return scopes.join(latest, SCOPE, "left").select(
        *SCOPE,
        "latest_block",
        "finality_blocks",
        F.when(
            F.col("latest_block").isNotNull(),
            F.greatest(F.col("latest_block") - F.col("finality_blocks"), F.lit(0).cast("bigint")),
        ).alias("safe_block"),
    )


def chain_lag(deployments: DataFrame, headers: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """How far each enabled scope's committed checkpoint trails its safe head."""
    safe = safe_heads(deployments, headers).groupBy(*SCOPE).agg(F.max("safe_block").alias("safe_block"))
    ckpt = committed_checkpoints(checkpoints).select(*SCOPE, F.col("block_number").alias("checkpoint_block"))
    out = enabled_scopes(deployments).join(safe, SCOPE, "left").join(ckpt, SCOPE, "left")
    safe_block = F.coalesce("safe_block", F.lit(0).cast("bigint"))
    ckpt_block = F.coalesce("checkpoint_block", F.lit(0).cast("bigint"))
    return out.select(
        *SCOPE,
        safe_block.alias("safe_block"),
        ckpt_block.alias("checkpoint_block"),
        F.greatest(safe_block - ckpt_block, F.lit(0).cast("bigint")).alias("lag"),
    )


def checkpoint_status(checkpoints: DataFrame, deployments: DataFrame) -> DataFrame:
    """Current rpc checkpoints with the chain's registry name, ordered by chain."""
    keys = deployments.groupBy(*SCOPE).agg(F.min("chain_key").alias("chain_key"))
    return (
        committed_checkpoints(checkpoints)
        .join(keys, SCOPE, "left")
        .select(*SCOPE, "chain_key", "block_number", "block_hash", "updated_at")
        .orderBy("chain_id", "environment")
    )


def ingest_ranges(deployments: DataFrame, checkpoints: DataFrame, headers: DataFrame) -> DataFrame:
    """Per enabled scope, the next block range to ingest: from the committed checkpoint
    + 1 (else the lowest contract ``from_block``) to the safe head. Empty ranges
    (start above end, or no safe head) are kept with ``empty = true``."""
    return ingest_ranges_from(deployments, committed_checkpoints(checkpoints), headers)


def ingest_ranges_from(deployments: DataFrame, committed: DataFrame, headers: DataFrame) -> DataFrame:
    """As :func:`ingest_ranges`, from already committed checkpoints."""
    starts = scope_start_blocks(deployments)
    ckpt = committed.select(*SCOPE, F.col("block_number").alias("checkpoint_block"))
    safe = safe_heads(deployments, headers).groupBy(*SCOPE).agg(F.max("safe_block").alias("safe_block"))
    out = starts.join(ckpt, SCOPE, "left").join(safe, SCOPE, "left")
    from_block = F.coalesce(F.col("checkpoint_block") + 1, F.col("start_block"))
    return out.select(
        *SCOPE,
        "checkpoint_block",
        from_block.alias("from_block"),
        F.col("safe_block").alias("to_block"),
        (F.col("safe_block").isNull() | (from_block > F.col("safe_block"))).alias("empty"),
    )


def _idiv(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def range_audit(deployments: DataFrame, logs: DataFrame, size: int = 5000) -> DataFrame:
    """Raw log counts per fixed block range of each enabled scope, empty ranges included.

    Ranges start at the scope's lowest contract ``from_block`` and run up to the range
    holding its highest log. Counting is a partial aggregation per (scope, range);
    the range grid is generated per scope and left-joined so zeros appear.
    """
    starts = small(scope_start_blocks(deployments))
    bucketed = (
        logs.join(starts, SCOPE)
        .where(F.col("block_number") >= F.col("start_block"))
        .select(*SCOPE, "start_block", _idiv(F.col("block_number") - F.col("start_block"), size).alias("bucket"))
    )
    counts = bucketed.groupBy(*SCOPE, "bucket").agg(F.count(F.lit(1)).alias("raw_logs"))
    top = bucketed.groupBy(*SCOPE, "start_block").agg(F.max("bucket").alias("top"))
    grid = top.select(*SCOPE, "start_block", F.explode(F.sequence(F.lit(0).cast("bigint"), "top")).alias("bucket"))
    return grid.join(counts, SCOPE + ["bucket"], "left").select(
        *SCOPE,
        (F.col("start_block") + F.col("bucket") * size).alias("from_block"),
        (F.col("start_block") + (F.col("bucket") + 1) * size - 1).alias("to_block"),
        F.coalesce("raw_logs", F.lit(0).cast("bigint")).alias("raw_logs"),
    )


def required_block_headers(
    deployments: DataFrame, checkpoints: DataFrame, headers: DataFrame, logs: DataFrame
) -> DataFrame:
    """Heights whose header the next ingest range needs: heights holding a log of a
    registered contract, plus the range end."""
    ranges = small(
        ingest_ranges(deployments, checkpoints, headers).where(~F.col("empty")).select(*SCOPE, "from_block", "to_block")
    )
    addresses = small(contract_addresses(deployments))
    with_logs = (
        logs.join(addresses, SCOPE + ["contract_address"], "left_semi")
        .join(ranges, SCOPE)
        .where(F.col("block_number").between(F.col("from_block"), F.col("to_block")))
        .select(*SCOPE, "block_number")
    )
    ends = ranges.select(*SCOPE, F.col("to_block").alias("block_number"))
    return with_logs.unionByName(ends).distinct()


def scan_block_range(
    logs: DataFrame,
    deployments: DataFrame,
    checkpoints: DataFrame,
    headers: DataFrame,
    from_block: int | None = None,
    to_block: int | None = None,
    topic0: str | None = None,
) -> DataFrame:
    """Landed logs of the registered contracts in an inclusive block range per enabled
    scope. The start is ``from_block`` when given, else the committed checkpoint + 1,
    else the lowest contract ``from_block``; the end is the lower of ``to_block`` and
    the safe head. Optionally only logs whose first topic is ``topic0``."""
    ranges = ingest_ranges(deployments, checkpoints, headers)
    start = F.lit(from_block).cast("bigint") if from_block is not None else F.col("from_block")
    end = F.col("to_block") if to_block is None else F.least(F.col("to_block"), F.lit(to_block).cast("bigint"))
    bounds = small(ranges.select(*SCOPE, start.alias("__lo"), end.alias("__hi")).where(F.col("__lo") <= F.col("__hi")))
    addresses = small(contract_addresses(deployments))
    picked = (
        logs.join(addresses, SCOPE + ["contract_address"], "left_semi")
        .join(bounds, SCOPE)
        .where(F.col("block_number").between(F.col("__lo"), F.col("__hi")))
        .drop("__lo", "__hi")
    )
    if topic0 is not None:
        picked = picked.where(F.get(F.col("topics"), 0) == F.lit(topic0.lower()))
    return picked
