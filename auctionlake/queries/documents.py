"""Reports over order-book API documents: orders, API trades, competitions, app data,
native prices, token metadata and the response archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auctionlake.catalog import Warehouse
from auctionlake.operators import competitions as CP
from auctionlake.operators import metadata as MD
from auctionlake.operators import orders as OR
from auctionlake.operators import trades as TR
from auctionlake.sources.tables import SCOPE


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid order object as a typed order row (rejects kept apart)."""
    return Warehouse.of(spark, data_dir).orders.accepted.select(*OR.ORDER_COLUMNS)


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snapshot of every order."""
    return Warehouse.of(spark, data_dir).current_orders


def order_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event per order and status, timed at its latest sighting."""
    return OR.order_status_events(Warehouse.of(spark, data_dir).orders.accepted)


def active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders that are open or awaiting a pre-signature."""
    return OR.active_orders(Warehouse.of(spark, data_dir).current_orders)


def order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope and source: current orders and their creation span."""
    return OR.order_coverage(Warehouse.of(spark, data_dir).current_orders)


def audit_order_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uids split into digest, owner and expiry, checked against the order fields."""
    return OR.audit_order_uids(Warehouse.of(spark, data_dir).tables.order_docs)


def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hex identifier of the order documents, normalized and checked."""
    return OR.clean_identifiers(Warehouse.of(spark, data_dir).tables.order_docs)


def normalize_api_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """API trade list elements as trade rows with summed protocol fees."""
    return Warehouse.of(spark, data_dir).api_trades.accepted.select(*TR.API_TRADE_COLUMNS)


def explode_protocol_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per protocol fee of each current API trade."""
    return TR.explode_protocol_fees(Warehouse.of(spark, data_dir).api_trades.accepted)


def select_winning_solution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each competition document's winning solution."""
    return CP.select_winning_solution(Warehouse.of(spark, data_dir).parsed_competitions)


def normalize_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header per auction from its latest competition document."""
    return CP.normalize_competitions(Warehouse.of(spark, data_dir).current_competitions)


def explode_competition_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid settling transactions of each auction, in first-seen order."""
    return Warehouse.of(spark, data_dir).competition_transactions


def explode_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every solution of each auction with ranking and winner flag."""
    return CP.explode_solutions(Warehouse.of(spark, data_dir).current_competitions)


def explode_auction_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order uids listed in each auction."""
    return Warehouse.of(spark, data_dir).auction_orders


def explode_auction_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token prices of each auction."""
    return CP.explode_auction_prices(Warehouse.of(spark, data_dir).current_competitions)


def normalize_app_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-data documents as canonical JSON keyed by hash."""
    return MD.normalize_app_data(Warehouse.of(spark, data_dir).tables.api_responses)


def snapshot_native_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The native price time series."""
    return Warehouse.of(spark, data_dir).native_prices


def latest_native_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest native price per token."""
    return MD.latest_native_prices(Warehouse.of(spark, data_dir).native_prices)


def archive_api_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-addressed archive of every API response body."""
    t = Warehouse.of(spark, data_dir).tables
    return MD.archive_api_payloads(t.order_docs, t.trade_docs, t.competition_docs, t.api_responses).select(
        *SCOPE, "endpoint", "source_key", "payload_hash", "payload", "observed_at"
    )


def build_token_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metadata row per token from its ERC-20 call results."""
    return Warehouse.of(spark, data_dir).token_metadata


def known_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens traded or ordered per scope."""
    return Warehouse.of(spark, data_dir).known_tokens


def tokens_missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known tokens with no metadata row."""
    w = Warehouse.of(spark, data_dir)
    return w.known_tokens.join(w.token_metadata.select(*SCOPE, "token"), SCOPE + ["token"], "left_anti")


SNAPSHOT_NATIVE_PRICES_SQL = r"""
SELECT DISTINCT ON (environment, chain_id, token, observed_at)
  environment, chain_id, token, observed_at, native_price, 'api' AS source
FROM (
  SELECT environment, chain_id,
         CASE WHEN starts_with(lower(source_key), '0x') THEN lower(source_key) ELSE '0x' || lower(source_key) END AS token,
         observed_at,
         nullif(CASE WHEN starts_with(trim(payload), '{')
                     THEN regexp_extract(trim(payload), '^\{.*"price"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}]', 1)
                     ELSE regexp_extract(trim(payload), '^(-?[0-9][0-9.eE+-]*)$', 1) END, '') AS native_price
  FROM api_responses WHERE endpoint = 'native_price'
) WHERE native_price IS NOT NULL
"""

ARCHIVE_API_PAYLOADS_SQL = """
SELECT environment, chain_id, endpoint, lower(source_key) AS source_key, sha256(payload) AS payload_hash,
       any_value(payload) AS payload, max(observed_at) AS observed_at
FROM (
  SELECT environment, chain_id, endpoint, source_key, payload, observed_at FROM order_docs
  UNION ALL SELECT environment, chain_id, endpoint, source_key, payload, observed_at FROM trade_docs
  UNION ALL SELECT environment, chain_id, endpoint, source_key, payload, observed_at FROM competition_docs
  UNION ALL SELECT environment, chain_id, endpoint, source_key, payload, observed_at FROM api_responses
) GROUP BY 1, 2, 3, 4, 5
"""
