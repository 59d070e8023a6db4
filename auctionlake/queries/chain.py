"""Chain state reports: landed logs and headers, current headers, checkpoints, safe
heads, lag, block-range audit and the headers an ingest range needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auctionlake.catalog import Warehouse
from auctionlake.operators import chain_state as CS
from auctionlake.sources import rpc as RPC

RANGE_SIZE = 5000


def land_rpc_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, normalized log rows; malformed rows are in ``Warehouse.landed_logs.rejected``."""
    return Warehouse.of(spark, data_dir).landed_logs.accepted.select(*RPC.LANDED_LOG_COLUMNS)


def land_block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed header rows with lowercase hashes and UTC block times."""
    return Warehouse.of(spark, data_dir).landed_headers.accepted.select(*RPC.LANDED_HEADER_COLUMNS)


def current_block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current header at each height: latest observation, then greatest hash."""
    return Warehouse.of(spark, data_dir).current_headers


def committed_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scope, the most recently written rpc checkpoint."""
    return Warehouse.of(spark, data_dir).checkpoints


def safe_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enabled scope, the highest header minus the finality depth."""
    w = Warehouse.of(spark, data_dir)
    return CS.safe_heads(w.tables.deployments, w.landed_headers.accepted)


def chain_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enabled scope, how far the committed checkpoint trails the safe head."""
    w = Warehouse.of(spark, data_dir)
    return CS.chain_lag(w.tables.deployments, w.landed_headers.accepted, w.tables.checkpoints)


def checkpoint_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rpc checkpoints with the chain name, ordered by chain."""
    w = Warehouse.of(spark, data_dir)
    return CS.checkpoint_status(w.tables.checkpoints, w.tables.deployments)


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log counts per block range of 5,000, empty ranges included."""
    w = Warehouse.of(spark, data_dir)
    return CS.range_audit(w.tables.deployments, w.landed_logs.accepted, RANGE_SIZE)


def required_block_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heights whose header the next ingest range needs."""
    w = Warehouse.of(spark, data_dir)
    return CS.required_block_headers(
        w.tables.deployments, w.tables.checkpoints, w.landed_headers.accepted, w.landed_logs.accepted
    )


def scan_block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered contracts' logs from each scope's committed checkpoint + 1 to its
    safe head: what the next ingest pass reads."""
    w = Warehouse.of(spark, data_dir)
    return CS.scan_block_range(
        w.landed_logs.accepted, w.tables.deployments, w.tables.checkpoints, w.landed_headers.accepted
    ).select(*RPC.LANDED_LOG_COLUMNS)


COMMITTED_CHECKPOINTS_SQL = """
SELECT environment, chain_id, block_number, lower(block_hash) AS block_hash, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY environment, chain_id
                               ORDER BY updated_at DESC, block_number DESC) AS rn
  FROM checkpoints WHERE source = 'rpc'
) WHERE rn = 1
"""

CHAIN_LAG_SQL = """
WITH scopes AS (SELECT DISTINCT environment, chain_id, finality_blocks FROM deployments WHERE enabled),
heads AS (
  SELECT environment, chain_id, max(CAST(('0x' || lower(substr(number, 3)))::UBIGINT AS BIGINT)) AS latest
  FROM block_headers
  WHERE regexp_full_match(lower(number), '0x[0-9a-f]+')
    AND regexp_full_match(lower(timestamp), '0x[0-9a-f]+')
    AND regexp_full_match(lower(CASE WHEN starts_with(lower(hash), '0x') THEN hash ELSE '0x' || hash END), '0x[0-9a-f]{64}')
    AND regexp_full_match(lower(CASE WHEN starts_with(lower(parentHash), '0x') THEN parentHash ELSE '0x' || parentHash END), '0x[0-9a-f]{64}')
  GROUP BY 1, 2
),
ckpt AS (
  SELECT environment, chain_id, block_number FROM (
    SELECT *, row_number() OVER (PARTITION BY environment, chain_id
                                 ORDER BY updated_at DESC, block_number DESC) AS rn
    FROM checkpoints WHERE source = 'rpc') WHERE rn = 1
),
safe AS (
  SELECT s.environment, s.chain_id, max(greatest(h.latest - s.finality_blocks, 0)) AS safe_block
  FROM scopes s LEFT JOIN heads h USING (environment, chain_id) GROUP BY 1, 2
)
SELECT environment, chain_id, coalesce(safe_block, 0) AS safe_block,
       coalesce(c.block_number, 0) AS checkpoint_block,
       greatest(coalesce(safe_block, 0) - coalesce(c.block_number, 0), 0) AS lag
FROM safe LEFT JOIN ckpt c USING (environment, chain_id)
"""

CURRENT_BLOCK_HEADERS_SQL = """
WITH landed AS (
  SELECT environment, chain_id, observed_at,
         CAST(('0x' || lower(substr(number, 3)))::UBIGINT AS BIGINT) AS block_number,
         CASE WHEN starts_with(lower(hash), '0x') THEN lower(hash) ELSE '0x' || lower(hash) END AS block_hash,
         CASE WHEN starts_with(lower(parentHash), '0x') THEN lower(parentHash) ELSE '0x' || lower(parentHash) END
           AS parent_hash,
         to_timestamp(CAST(('0x' || lower(substr(timestamp, 3)))::UBIGINT AS BIGINT)) AS block_timestamp
  FROM block_headers
  WHERE regexp_full_match(lower(number), '0x[0-9a-f]{1,15}')
    AND regexp_full_match(lower(timestamp), '0x[0-9a-f]{1,15}')
)
SELECT environment, chain_id, block_number, block_hash, parent_hash, block_timestamp::TIMESTAMP AS block_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY environment, chain_id, block_number
                               ORDER BY observed_at DESC, block_hash DESC) AS rn
  FROM landed
  WHERE regexp_full_match(block_hash, '0x[0-9a-f]{64}') AND regexp_full_match(parent_hash, '0x[0-9a-f]{64}')
) WHERE rn = 1
"""
