"""Landing JSON-RPC logs and block headers as typed, normalized rows.

Logs and headers are append-only: repeated deliveries stay, and later reads resolve
versions. Rows that do not validate are split off with a reason instead of failing
the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.functions import hexcols as H
from auctionlake.functions.once import computed_once
from auctionlake.sources.tables import SCOPE, Split

LANDED_LOG_COLUMNS = [
    "environment",
    "chain_id",
    "block_number",
    "transaction_hash",
    "log_index",
    "block_hash",
    "contract_address",
    "topics",
    "data",
    "transaction_index",
    "removed",
    "observed_at",
]

LANDED_HEADER_COLUMNS = [
    "environment",
    "chain_id",
    "block_number",
    "block_hash",
    "parent_hash",
    "block_timestamp",
    "observed_at",
]


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for ok, reason in checks:
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr


def _once(raw: DataFrame, *values: Column) -> DataFrame:
    """Scope, ``values`` and observation time of each raw row."""
    typed = computed_once(raw, [*SCOPE, "observed_at"], *values)
    return typed.select(*[c for c in typed.columns if c != "observed_at"], "observed_at")


def land_rpc_logs(raw: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda checked: checked) -> Split:
    """JSON-RPC log objects to typed log rows.

    Hex quantities become integers, the address and hashes are checked for length and
    alphabet, topics and data are lowercased, and a missing ``removed`` is false. ``keep`` may
    store the checked rows, so that several readers of the result do not check them anew.
    """
    topics = F.transform(F.col("topics"), lambda t: H.with_prefix(t))
    typed = _once(
        raw,
        H.hex_quantity("blockNumber").alias("block_number"),
        H.with_prefix("transactionHash").alias("transaction_hash"),
        H.hex_quantity("logIndex").alias("log_index"),
        H.with_prefix("blockHash").alias("block_hash"),
        H.with_prefix("address").alias("contract_address"),
        topics.alias("topics"),
        H.with_prefix("data").alias("data"),
        H.hex_quantity("transactionIndex").alias("transaction_index"),
        F.coalesce(F.col("removed"), F.lit(False)).alias("removed"),
    )
    checks = [
        (H.is_hex("contract_address", H.ADDRESS_BYTES), "bad address"),
        (H.is_hex("block_hash", H.HASH_BYTES), "bad block hash"),
        (H.is_hex("transaction_hash", H.HASH_BYTES), "bad transaction hash"),
        (
            F.coalesce(F.forall("topics", lambda t: H.is_hex(t, H.HASH_BYTES)), F.lit(False)),
            "bad topic",
        ),
        (H.is_hex("data"), "bad data"),
        (F.col("block_number").isNotNull(), "bad block number"),
        (
            F.col("transaction_index").isNotNull() & (F.col("transaction_index") < F.lit(2**31)),
            "bad transaction index",
        ),
        (F.col("log_index").isNotNull() & (F.col("log_index") < F.lit(2**31)), "bad log index"),
    ]
    flagged = keep(typed.withColumn("reason", _first_failure(checks)))
    accepted = flagged.where(F.col("reason").isNull()).select(
        *[
            F.col(c).try_cast("int").alias(c) if c in ("log_index", "transaction_index") else F.col(c)
            for c in LANDED_LOG_COLUMNS
        ]
    )
    rejected = flagged.where(F.col("reason").isNotNull())
    return Split(accepted, rejected)


def land_block_headers(raw: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda checked: checked) -> Split:
    """JSON-RPC headers to typed rows with lowercase hashes and UTC block times; ``keep`` as for
    :func:`land_rpc_logs`."""
    typed = _once(
        raw,
        H.hex_quantity("number").alias("block_number"),
        H.with_prefix("hash").alias("block_hash"),
        H.with_prefix("parentHash").alias("parent_hash"),
        H.hex_quantity("timestamp").alias("epoch"),
    )
    checks = [
        (F.col("block_number").isNotNull(), "bad number"),
        (F.col("epoch").isNotNull(), "bad timestamp"),
        (H.is_hex("block_hash", H.HASH_BYTES), "bad hash"),
        (H.is_hex("parent_hash", H.HASH_BYTES), "bad parent hash"),
    ]
    flagged = keep(typed.withColumn("reason", _first_failure(checks)))
    accepted = flagged.where(F.col("reason").isNull()).select(
        *SCOPE,
        "block_number",
        "block_hash",
        "parent_hash",
        F.timestamp_seconds("epoch").alias("block_timestamp"),
        "observed_at",
    )
    rejected = flagged.where(F.col("reason").isNotNull())
    return Split(accepted, rejected)
