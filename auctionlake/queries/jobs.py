"""Jobs that write: chain ingest, repair, finality rescan, bundle import and export,
key enrichment, and the streaming jobs. Each report runs its job into a new lake
under the session's shared checkpoint folder and returns what the job reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.catalog import Warehouse
from auctionlake.operators import competitions as CP
from auctionlake.operators import metadata as MD
from auctionlake.operators import orders as OR
from auctionlake.operators import work as WK
from auctionlake.plans import bundle_files as BF
from auctionlake.plans import bundle_import as BI
from auctionlake.plans import enrichment as EN
from auctionlake.plans.ingest import ChainIngest
from auctionlake.plans.lake import Lake
from auctionlake.plans.quarantine import quarantine
from auctionlake.plans.work_history import record_work_history
from auctionlake.queries.bundles import BundleViews
from auctionlake.session import new_run_folder, stored
from auctionlake.sources.tables import SCOPE
from auctionlake.streaming import candles as SC
from auctionlake.streaming import jobs as SJ


def ingest_chain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every enabled scope to its safe head; one row per committed range."""
    t = Warehouse.of(spark, data_dir).tables
    job = ChainIngest(spark, Lake.fresh(spark, "ingest"))
    return job.run(t.deployments, t.checkpoints, t.block_headers, t.rpc_logs)


def repair_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each enabled scope from its first contract's start to its checkpoint."""
    w = Warehouse.of(spark, data_dir)
    t = w.tables
    starts = t.deployments.where("enabled").groupBy(*SCOPE).agg(F.min("from_block").alias("from_block"))
    ranges = starts.join(w.checkpoints.select(*SCOPE, F.col("block_number").alias("to_block")), SCOPE)
    rows = ChainIngest(spark, Lake.fresh(spark, "repair")).repair(t.deployments, t.block_headers, t.rpc_logs, ranges)
    return rows.select(
        "environment", "chain_id", "transaction_hash", "log_index", "block_hash", "block_number", "contract_name",
        "event_name", "args",
    )


def rescan_finality_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope and height of the finality window: current hash and retracted logs."""
    t = Warehouse.of(spark, data_dir).tables
    return ChainIngest(spark, Lake.fresh(spark, "rescan")).rescan(t.deployments, t.block_headers, t.rpc_logs)


def import_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every bundle into a new lake; one row per bundle with its counts."""
    return BI.import_bundles(spark, data_dir, Lake.fresh(spark, "import"))


def _export(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the current tables of each scope as a bundle under ``target``."""
    w = Warehouse.of(spark, data_dir)
    # Documents are parsed once for all the datasets that come from them.
    orders, competitions = stored(w.orders.accepted), stored(w.current_competitions.drop("payload"))
    headers = stored(CP.normalize_competitions(competitions))
    datasets = {
        "orders": stored(OR.current_orders(orders).drop("immutable_hash")),
        "order_events": OR.order_status_events(orders),
        "trades": w.canonical_trades.drop("observed_at"),
        "auctions": headers.select(*SCOPE, "auction_id", F.col("auction_block").alias("block_number")),
        "solver_competitions": headers,
        "auction_orders": CP.explode_auction_orders(competitions),
        "app_data": MD.normalize_app_data(w.tables.api_responses),
    }
    networks = w.tables.deployments.groupBy(*SCOPE).agg(F.min("chain_key").alias("network"))
    return BF.write_bundles(spark, datasets, networks, target)


def write_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scope's current tables as a bundle; rows listed per scope and dataset."""
    return _export(spark, data_dir, new_run_folder(spark, "bundles"))


def restore_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scope's current tables, restore them from the files alone, and return the orders."""
    target = new_run_folder(spark, "bundles")
    _export(spark, data_dir, target)
    return BF.restore_bundles(spark, target, Lake.fresh(spark, "restore")).select(
        *SCOPE, "order_uid", "owner", "sell_token", "buy_token", "receiver", "sell_amount", "buy_amount", "valid_to", "app_data_hash",
        "fee_amount", "kind", "partially_fillable", "status", "class", "creation_date", "source",
    )


def enrich_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve open keys against landed responses until no new key appears."""
    w = Warehouse.of(spark, data_dir)
    t = w.tables
    documents = (t.order_docs, t.trade_docs, t.competition_docs, t.api_responses)
    return EN.enrich(Lake.fresh(spark, "enrich"), WK.keys_from_events(w.decoded.accepted), t.fetch_attempts, *documents)


def work_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every looked-up key, written to a new lake with its dead letters."""
    attempts = Warehouse.of(spark, data_dir).tables.fetch_attempts
    return record_work_history(Lake.fresh(spark, "work"), attempts).drop("observed_at")


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest; decoded events at or below the final checkpoint."""
    return SJ.stream_ingest_logs(spark, data_dir, Lake.fresh(spark, "stream-ingest"))


def competition_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming competition normalization; the auction headers."""
    return SJ.competition_stream(spark, data_dir, Lake.fresh(spark, "stream-competitions"))


def refresh_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming order snapshots; the final active set."""
    return SJ.refresh_active_orders(spark, data_dir, Lake.fresh(spark, "stream-orders"))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming prices of known tokens and metadata for new ones; the price series."""
    return SJ.token_stream(spark, data_dir, Lake.fresh(spark, "stream-tokens"))


def dedup_key_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempted keys deduplicated within 24 hours of first sight."""
    return SJ.dedup_key_stream(spark, data_dir, Lake.fresh(spark, "stream-keys"))


def pair_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles per token pair from headers and logs read as streams."""
    return SC.pair_candles(spark, data_dir, Lake.fresh(spark, "stream-candles"))


def quarantine_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every record that intake refuses into quarantine; records per scope and stage."""
    w, bundles = Warehouse.of(spark, data_dir), BundleViews(spark, data_dir)
    return quarantine(Lake.fresh(spark, "quarantine"), {
        "land_rpc_logs": w.landed_logs,
        "land_block_headers": w.landed_headers,
        "decode_logs": w.decoded,
        "normalize_orders": w.orders,
        "normalize_api_trades": w.api_trades,
        "import_orders": bundles.adapt("orders"),
        "import_trades": bundles.adapt("trades"),
    })
