"""Decoded contract events and the canonical views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.catalog import Warehouse
from auctionlake.operators import canonical as CV
from auctionlake.operators import decode as DE
from auctionlake.sources.tables import SCOPE


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid logs labelled with their contract and event."""
    return Warehouse.of(spark, data_dir).routed.select(
        *SCOPE,
        "transaction_hash",
        "log_index",
        "block_hash",
        "block_number",
        "contract_name",
        "contract_address",
        "event_name",
        "observed_at",
    )


def decode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed logs decoded into named arguments with the block time attached."""
    return Warehouse.of(spark, data_dir).decoded.accepted.select(*DE.DECODED_COLUMNS)


def extract_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade events as trade rows with exact amounts."""
    return Warehouse.of(spark, data_dir).rpc_trades.select(
        *SCOPE,
        "transaction_hash",
        "log_index",
        "block_hash",
        "block_number",
        "order_uid",
        "owner",
        "sell_token",
        "buy_token",
        "sell_amount",
        "buy_amount",
        "fee_amount",
        "block_timestamp",
        "source",
    )


def extract_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement events naming the solver."""
    return Warehouse.of(spark, data_dir).settlements.select(
        *SCOPE, "transaction_hash", "log_index", "block_hash", "block_number", "solver", "block_timestamp"
    )


def extract_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction events as target, value and selector."""
    return Warehouse.of(spark, data_dir).interactions.select(
        *SCOPE,
        "transaction_hash",
        "log_index",
        "block_hash",
        "block_number",
        "target",
        "value",
        "selector",
        "block_timestamp",
    )


def extract_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight order-lifecycle events with stable ids."""
    return Warehouse.of(spark, data_dir).order_events.drop("observed_at")


def canonical_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current raw logs on the current fork at or below the checkpoint."""
    w = Warehouse.of(spark, data_dir)
    rows = CV.canonical_logs(w.landed_logs.accepted, w.current_headers, w.checkpoints)
    return rows.select(
        *SCOPE,
        "transaction_hash",
        "log_index",
        "block_hash",
        "block_number",
        "contract_address",
        "topics",
        "data",
        "transaction_index",
    )


def canonical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events that are live, on the current fork and committed."""
    w = Warehouse.of(spark, data_dir)
    rows = CV.canonical_events(w.decoded.accepted, w.current_headers, w.checkpoints)
    return rows.select(
        *SCOPE, "transaction_hash", "log_index", "block_hash", "block_number", "contract_name", "event_name", "args"
    )


def canonical_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trades of all sources; rpc trades only on the current fork, committed."""
    return Warehouse.of(spark, data_dir).canonical_trades.select(
        *SCOPE,
        "tx_hash",
        "log_index",
        "order_uid",
        "block_number",
        "block_hash",
        "owner",
        "sell_amount",
        "buy_amount",
        "fee_amount",
        "source",
    )


def canonical_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlements on the current fork at or below the checkpoint."""
    return Warehouse.of(spark, data_dir).canonical_settlements.select(
        *SCOPE, "tx_hash", "log_index", "block_number", "block_hash", "solver"
    )


def canonical_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions on the current fork at or below the checkpoint."""
    return Warehouse.of(spark, data_dir).canonical_interactions.select(
        *SCOPE, "tx_hash", "log_index", "block_number", "block_hash", "target", "value", "selector"
    )


def _trades_without_orders(w: Warehouse) -> DataFrame:
    return w.canonical_trades.join(
        w.current_orders.select(*SCOPE, "order_uid"), SCOPE + ["order_uid"], "left_anti"
    )


def _settlements_without_competitions(w: Warehouse) -> DataFrame:
    return w.canonical_settlements.join(
        w.competition_transactions.select(*SCOPE, "tx_hash"), SCOPE + ["tx_hash"], "left_anti"
    )


def trades_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical trade rows whose order is unknown."""
    return _trades_without_orders(Warehouse.of(spark, data_dir)).select(
        *SCOPE, "tx_hash", "log_index", "order_uid", "block_number", "source"
    )


def settlements_without_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical settlements whose transaction no competition lists."""
    return _settlements_without_competitions(Warehouse.of(spark, data_dir)).select(
        *SCOPE, "tx_hash", "log_index", "block_number", "solver"
    )


def canonical_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope: canonical trades and how many lack a known order."""
    w = Warehouse.of(spark, data_dir)
    known = w.current_orders.select(*SCOPE, "order_uid").withColumn("__known", F.lit(True))
    flagged = w.canonical_trades.join(known, SCOPE + ["order_uid"], "left")
    return flagged.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("canonical_trades"), F.count_if(F.col("__known").isNull()).alias("without_order")
    )


def verify_api_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades the API reports, checked against the contract events."""
    w = Warehouse.of(spark, data_dir)
    return CV.verify_api_trades(w.api_trades.accepted, w.rpc_trades, w.current_headers, w.checkpoints)
