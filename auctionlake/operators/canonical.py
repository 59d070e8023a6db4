"""Canonical views: current rows on the current fork, at or below the committed checkpoint.

A row is canonical when its current version is on the fork the chain's current header
at that height names (same block hash) and its block is committed (at or below the
scope's checkpoint). Headers are joined on (scope, block_number, block_hash) as a
semi join, so the header table is shuffled once by height and never broadcast; the
checkpoint table has one row per scope and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.operators.joins import small
from auctionlake.operators.versions import latest_by_key
from auctionlake.sources.tables import SCOPE


def _on_current_fork(rows: DataFrame, current_headers: DataFrame) -> DataFrame:
    heads = current_headers.select(*SCOPE, "block_number", "block_hash")
    return rows.join(heads, SCOPE + ["block_number", "block_hash"], "left_semi")


def _committed(rows: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Rows at or below their scope's committed checkpoint; no checkpoint, no rows."""
    ckpt = small(checkpoints.select(*SCOPE, F.col("block_number").alias("__ckpt")))
    return rows.join(ckpt, SCOPE).where(F.col("block_number") <= F.col("__ckpt")).drop("__ckpt")


def committed_rows(rows: DataFrame, current_headers: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Rows of any version on the current fork and at or below the checkpoint."""
    return _committed(_on_current_fork(rows, current_headers), checkpoints)


def canonical_logs(landed_logs: DataFrame, current_headers: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Landed logs whose latest version is not removed, on the current fork and committed."""
    latest = latest_by_key(
        landed_logs,
        SCOPE + ["block_number", "transaction_hash", "log_index", "block_hash"],
        [F.col("observed_at").desc(), F.col("removed").desc(), F.col("data").desc()],
    )
    live = latest.where(~F.col("removed"))
    return _committed(_on_current_fork(live, current_headers), checkpoints)


def canonical_events(decoded: DataFrame, current_headers: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Decoded events (already one version per key) that are live, on the current fork
    and committed."""
    live = decoded.where(~F.col("removed"))
    return _committed(_on_current_fork(live, current_headers), checkpoints)


def canonical_block_rows(
    rows: DataFrame, key: list[str], current_headers: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Latest version per ``key`` (which has no block hash, so a reorg moves the row),
    kept when on the current fork and committed. ``removed`` is not tested."""
    latest = latest_by_key(rows, key, [F.col("observed_at").desc(), F.col("block_hash").desc()])
    return _committed(_on_current_fork(latest, current_headers), checkpoints)


def canonical_trades(current_trades: DataFrame, current_headers: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Current trade versions: non-rpc rows always pass; rpc rows only on the current
    fork and at or below the checkpoint. Trades that tell ``on_current_fork`` need no
    second look at the headers."""
    from_chain = F.col("source") == "rpc"
    marked = current_trades
    if "on_current_fork" not in marked.columns:
        # One pass over the trades. Those that need no block are joined by their uid, which no block
        # hash equals: many have no block and would meet in one task.
        marked = marked.withColumn("__fork", F.when(from_chain, F.col("block_hash")).otherwise(F.col("order_uid")))
        heads = current_headers.select(*SCOPE, "block_number", F.col("block_hash").alias("__fork"), F.lit(True).alias("on_current_fork")).distinct()
        marked = marked.join(heads, SCOPE + ["block_number", "__fork"], "left")
    ckpt = small(checkpoints.select(*SCOPE, F.col("block_number").alias("__ckpt")))
    marked = marked.join(ckpt, SCOPE, "left")
    kept = marked.where(~from_chain | (F.col("on_current_fork") & (F.col("block_number") <= F.col("__ckpt"))))
    return kept.select(*[c for c in current_trades.columns if c != "on_current_fork"])


def verify_api_trades(
    api_trades: DataFrame, rpc_trades: DataFrame, current_headers: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Each distinct trade the API reports, with what the chain says of it.

    ``verdict`` is ``confirmed`` when a committed contract trade has the same parties,
    tokens and amounts, ``differs`` when the committed ones disagree, ``pending`` when the
    trade is above the checkpoint, ``orphaned`` when only replaced blocks hold it, and
    ``missing`` when no block does.
    """
    key, terms = SCOPE + ["tx_hash", "order_uid"], ["owner", "sell_token", "buy_token", "sell_amount", "buy_amount"]
    claims = api_trades.select(*key, *terms).distinct()
    heads = current_headers.select(*SCOPE, "block_number", "block_hash", F.lit(True).alias("current"))
    ckpt = small(checkpoints.select(*SCOPE, F.col("block_number").alias("ckpt")))
    chain = (
        rpc_trades.withColumnRenamed("transaction_hash", "tx_hash")
        .join(heads, SCOPE + ["block_number", "block_hash"], "left")
        .join(ckpt, SCOPE, "left")
        .select(
            *key, F.struct(*terms).alias("on_chain"), F.coalesce("current", F.lit(False)).alias("current"),
            F.coalesce(F.col("current") & (F.col("block_number") <= F.col("ckpt")), F.lit(False)).alias("committed"),
        )
    )
    agrees = F.col("committed") & (F.col("on_chain") == F.struct(*terms))
    verdict = (
        F.when(F.max(agrees), "confirmed")
        .when(F.max("committed"), "differs")
        .when(F.max("current"), "pending")
        .when(F.count("on_chain") > 0, "orphaned")
        .otherwise("missing")
    )
    return claims.join(chain, key, "left").groupBy(*key, *terms).agg(verdict.alias("verdict"))
