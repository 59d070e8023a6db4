"""Market reports over all inputs of a folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from auctionlake.catalog import Warehouse
from auctionlake.operators import canonical as CV
from auctionlake.operators import competitions as CP
from auctionlake.operators import decode as DE
from auctionlake.operators import market as MK
from auctionlake.operators import metadata as MD
from auctionlake.operators import reorgs as RO
from auctionlake.operators import trades as TR
from auctionlake.operators import valuation as VA
from auctionlake.session import fixed


def order_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each filled order was executed."""
    w = Warehouse.of(spark, data_dir)
    return MK.order_execution(MK.fills(w.canonical_trades), w.current_orders, w.auction_orders)


def daily_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trades, traders, volume and protocol fees of each chain scope."""
    w = Warehouse.of(spark, data_dir)
    trades = fixed(MK.fills(w.canonical_trades))
    return MK.daily_market_report(trades, TR.explode_protocol_fees(w.api_trades.accepted), w.tables.api_responses)


def solver_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each solver won, settled and delivered."""
    w = Warehouse.of(spark, data_dir)
    current = w.current_competitions
    return MK.solver_scoreboard(
        CP.normalize_competitions(current), CP.explode_solutions(current), w.competition_transactions,
        fixed(w.canonical_settlements), w.canonical_trades,
    )


def reconstruct_order_book(
    spark: SparkSession, data_dir: str, first: date = date(2025, 3, 2), last: date = date(2025, 6, 29)
) -> DataFrame:
    """The order book at each UTC midnight from ``first`` to ``last``."""
    w = Warehouse.of(spark, data_dir)
    events = DE.extract_order_events(CV.canonical_events(w.decoded.accepted, w.current_headers, w.checkpoints))
    orders = fixed(MK.order_ends(w.current_orders, w.orders.accepted, events))
    return MK.order_book(orders, fixed(MK.fills(w.canonical_trades)), first, last)


def settlement_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each settlement traders supplied to each other."""
    w = Warehouse.of(spark, data_dir)
    return VA.settlement_netting(CV.committed_rows(w.rpc_trades, w.current_headers, w.checkpoints))


def token_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily native prices, derived from trades where none was reported."""
    w = Warehouse.of(spark, data_dir)
    return VA.token_price_history(MK.fills(w.canonical_trades), w.tables.api_responses)


def app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, fills and traded value by the app that made the orders."""
    w = Warehouse.of(spark, data_dir)
    trades = fixed(MK.fills(w.canonical_trades))
    return VA.app_report(w.current_orders, MD.normalize_app_data(w.tables.api_responses), trades, w.tables.api_responses)


def trace_reorgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block that a reorg replaced, with its depth and lost trades."""
    w = Warehouse.of(spark, data_dir)
    return RO.trace_reorgs(w.tables.deployments, w.landed_headers.accepted, w.rpc_trades)
