"""API trade lists to trade rows and protocol fees; the union of all trade sources.

Trade lists come from the order book as JSON arrays. Each element becomes one trade
row whose fee is the exact sum of its protocol fee amounts; each protocol fee becomes
its own row with a 0-based index. Contract-event trades (``rpc``) and API trades share
one key, (scope, tx_hash, log_index, order_uid), and the latest observation wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.functions import amounts
from auctionlake.functions import hexcols as H
from auctionlake.functions.fingerprint import canonical_json, json_string
from auctionlake.functions.jsontext import array_elements, is_empty_array, parse_object
from auctionlake.functions.once import computed_once
from auctionlake.functions.timestamps import parse_iso
from auctionlake.operators.orders import _first_failure, _int_text
from auctionlake.operators.versions import latest_by_key
from auctionlake.sources.tables import SCOPE, Split

TRADE_FIELDS = [
    "orderUid",
    "owner",
    "sellToken",
    "buyToken",
    "sellAmount",
    "buyAmount",
    "txHash",
    "transactionHash",
    "logIndex",
    "blockNumber",
    "blockHash",
    "blockTimestamp",
    "executedProtocolFees",
]

TRADE_KEY = SCOPE + ["tx_hash", "log_index", "order_uid"]

API_TRADE_COLUMNS = [
    "environment",
    "chain_id",
    "tx_hash",
    "log_index",
    "order_uid",
    "block_number",
    "block_hash",
    "owner",
    "sell_token",
    "buy_token",
    "sell_amount",
    "buy_amount",
    "fee_amount",
    "source",
    "observed_at",
]


def trade_elements(docs: DataFrame) -> DataFrame:
    """One row per element of each trade list (``t``: members as text). A body that is no list
    gives one row with ``t`` NULL and the whole body as ``elem``; an empty list gives none."""
    return docs.where(~is_empty_array("payload")).select(
        *SCOPE,
        "observed_at",
        "endpoint",
        "source_key",
        "payload",
        F.posexplode_outer(array_elements("payload")).alias("doc_pos", "elem"),
    ).withColumns({"t": parse_object("elem", TRADE_FIELDS), "elem": F.when(F.col("doc_pos").isNull(), F.col("payload")).otherwise(F.col("elem"))}).drop("payload")


def _fees(t: Column) -> Column:
    """The protocol fees of a trade element as ``array<struct<token, amount, policy>>``
    of raw texts (NULL or ``[]`` when none)."""
    return F.transform(
        F.coalesce(array_elements(t.getField("executedProtocolFees")), F.array().cast("array<string>")),
        lambda e: parse_object(e, ["token", "amount", "policy"]),
    )


def normalize_api_trades(docs: DataFrame, source: str = "api") -> Split:
    """Trade list elements to trade rows; elements lacking identity or amounts are
    rejected with a reason. ``fee_amount`` sums every protocol fee amount exactly."""
    el = trade_elements(docs)
    t = F.col("t")
    tx_raw = F.coalesce(F.nullif(t.getField("txHash"), F.lit("")), t.getField("transactionHash"))
    block_hash_raw = t.getField("blockHash")
    typed = computed_once(
        el,
        [
            *SCOPE,
            "observed_at",
            "endpoint",
            "source_key",
            "doc_pos",
            "elem",
            "t",
        ],
        H.with_prefix(t.getField("orderUid")).alias("order_uid"),
        H.with_prefix(tx_raw).alias("tx_hash"),
        F.coalesce(_int_text(t.getField("logIndex")), F.lit(0).cast("bigint")).alias("log_index_l"),
        F.coalesce(_int_text(t.getField("blockNumber")), F.lit(0).cast("bigint")).alias("block_number"),
        F.when(F.coalesce(F.length(block_hash_raw), F.lit(0)) > 0, H.with_prefix(block_hash_raw))
        .otherwise(F.lit(""))
        .alias("block_hash"),
        H.with_prefix(t.getField("owner")).alias("owner"),
        H.with_prefix(t.getField("sellToken")).alias("sell_token"),
        H.with_prefix(t.getField("buyToken")).alias("buy_token"),
        F.trim(t.getField("sellAmount")).alias("sell_amount_text"),
        F.trim(t.getField("buyAmount")).alias("buy_amount_text"),
        parse_iso(t.getField("blockTimestamp")).alias("block_timestamp"),
        _fees(t).alias("fees"),
    )
    fee_amounts = F.transform("fees", lambda f: F.coalesce(F.trim(f.getField("amount")), F.lit("0")))
    checks = [
        (F.col("t").isNotNull(), "not a trade object"),
        (H.is_hex("order_uid", H.UID_BYTES), "bad orderUid"),
        (H.is_hex("tx_hash", H.HASH_BYTES), "bad transaction hash"),
        (H.is_hex("owner", H.ADDRESS_BYTES), "bad owner"),
        (H.is_hex("sell_token", H.ADDRESS_BYTES), "bad sell token"),
        (H.is_hex("buy_token", H.ADDRESS_BYTES), "bad buy token"),
        (amounts.is_amount("sell_amount_text"), "bad sell amount"),
        (amounts.is_amount("buy_amount_text"), "bad buy amount"),
        ((F.col("block_hash") == "") | H.is_hex("block_hash", H.HASH_BYTES), "bad block hash"),
        (F.forall(fee_amounts, lambda a: amounts.is_amount(a)), "bad protocol fee amount"),
        (F.col("log_index_l").between(0, 2**31 - 1), "bad log index"),
    ]
    flagged = typed.withColumn("reason", _first_failure(checks))
    accepted = flagged.where(F.col("reason").isNull()).select(
        *SCOPE,
        "tx_hash",
        F.col("log_index_l").cast("int").alias("log_index"),
        "order_uid",
        "block_number",
        "block_hash",
        "owner",
        "sell_token",
        "buy_token",
        amounts.canonical_amount("sell_amount_text").alias("sell_amount"),
        amounts.canonical_amount("buy_amount_text").alias("buy_amount"),
        amounts.sum_amounts(fee_amounts).alias("fee_amount"),
        F.lit(source).alias("source"),
        "observed_at",
        "block_timestamp",
        "fees",
    )
    rejected = flagged.where(F.col("reason").isNotNull()).select(
        *SCOPE, "observed_at", "endpoint", "source_key", "doc_pos", F.col("elem").alias("element"), "reason"
    )
    return Split(accepted, rejected)


def policy_json(policy: Column) -> Column:
    """Sorted-key compact JSON of a fee policy: objects are re-serialized, a bare
    string becomes a quoted JSON string, a missing policy ``""``."""
    p = F.trim(policy)
    structured = p.startswith("{") | p.startswith("[")
    return F.when(policy.isNull(), F.lit('""')).when(structured, canonical_json(p)).otherwise(json_string(policy))


def explode_protocol_fees(api_trades: DataFrame) -> DataFrame:
    """One row per protocol fee of the current version of each API trade."""
    current = latest_by_key(api_trades, TRADE_KEY, [F.col("observed_at").desc(), F.col("fee_amount").desc()])
    fees = current.select(*TRADE_KEY, "sell_token", F.posexplode("fees").alias("fee_index", "f"))
    token_raw = F.col("f").getField("token")
    return fees.select(
        *TRADE_KEY,
        F.col("fee_index").cast("int").alias("fee_index"),
        F.when(F.coalesce(F.length(token_raw), F.lit(0)) > 0, H.with_prefix(token_raw))
        .otherwise(F.col("sell_token"))
        .alias("token"),
        amounts.canonical_amount(F.coalesce(F.trim(F.col("f").getField("amount")), F.lit("0"))).alias("amount"),
        policy_json(F.col("f").getField("policy")).alias("policy"),
    )


TRADE_COLUMNS = [
    "environment",
    "chain_id",
    "tx_hash",
    "log_index",
    "order_uid",
    "block_number",
    "block_hash",
    "block_timestamp",
    "owner",
    "sell_token",
    "buy_token",
    "sell_amount",
    "buy_amount",
    "fee_amount",
    "source",
    "observed_at",
]


def all_trades(rpc_trades: DataFrame, api_trades: DataFrame) -> DataFrame:
    """Contract-event trades and API trades in one shape. ``on_current_fork`` is kept where contract
    trades have it, and NULL for API trades."""
    fork = [c for c in rpc_trades.columns if c == "on_current_fork"]
    rpc = rpc_trades.withColumnRenamed("transaction_hash", "tx_hash").select(*TRADE_COLUMNS, *fork)
    return rpc.unionByName(api_trades.select(*TRADE_COLUMNS), allowMissingColumns=True)


def current_trades(trades: DataFrame) -> DataFrame:
    """Latest version per trade key; on equal observation times a non-rpc row wins."""
    return latest_by_key(
        trades,
        TRADE_KEY,
        [
            F.col("observed_at").desc(),
            F.when(F.col("source") == "rpc", F.lit(0)).otherwise(F.lit(1)).desc(),
            F.col("block_hash").desc(),
            F.col("fee_amount").desc(),
        ],
    )
