"""Routing and decoding contract logs into events, trades, settlements and more.

Routing joins landed logs to the (broadcast) registry on scope, address and first
topic. Decoding is map-only: one ABI expression per registered signature, chosen by a CASE
over the signature, so the log table is scanned once. Rows whose topics or data do not
fit their event are split off with a reason.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.functions import abi as A
from auctionlake.functions import amounts
from auctionlake.functions import hexcols as H
from auctionlake.functions.fingerprint import json_array, json_number, json_string, sha256_hex
from auctionlake.functions.once import computed_once
from auctionlake.operators.joins import small
from auctionlake.operators.versions import latest_by_key
from auctionlake.sources.tables import SCOPE, Split

ORDER_EVENT_NAMES = (
    "OrderInvalidated",
    "OrderInvalidation",
    "OrderRefund",
    "PreSignature",
    "OrderPlacement",
    "ConditionalOrderCreated",
    "MerkleRootSet",
    "SwapGuardSet",
)

DECODED_COLUMNS = [
    "environment",
    "chain_id",
    "transaction_hash",
    "log_index",
    "block_hash",
    "block_number",
    "contract_name",
    "event_name",
    "args",
    "block_timestamp",
    "transaction_index",
    "removed",
]


def route_logs(logs: DataFrame, registry: DataFrame, broadcast_ok: bool | None = None) -> DataFrame:
    """Logs of registered contracts whose first topic is one of the contract's events.

    Unknown addresses, unknown topics and topic-less logs drop out. Every landed row is
    kept (repeats included); versions are resolved by :func:`decode_logs`.
    """
    keyed = logs.withColumn("topic0", F.get(F.col("topics"), 0)).where(F.col("topic0").isNotNull())
    if broadcast_ok is None:
        side = small(registry)
    else:
        side = F.broadcast(registry) if broadcast_ok else registry
    return keyed.join(side, SCOPE + ["contract_address", "topic0"]).drop("topic0")


def latest_log_versions(routed: DataFrame) -> DataFrame:
    """One row per (scope, transaction, log index, block hash): the latest observation;
    on equal times a ``removed`` copy wins, then the greatest payload."""
    return latest_by_key(
        routed,
        SCOPE + ["transaction_hash", "log_index", "block_hash"],
        [F.col("observed_at").desc(), F.col("removed").desc(), F.col("data").desc()],
    )


_DECODERS: dict[tuple, tuple[Column, Column]] = {}


def _decoder_columns(specs: dict[str, A.EventSpec]) -> tuple[Column, Column]:
    """``args`` and ``__why``, choosing the decoder by signature. The expression depends
    only on the registry's signatures, so it is built once per Spark context and
    reused by every plan that decodes."""
    ctx = SparkContext._active_spark_context
    cache_key = (id(ctx), tuple(sorted(specs)))
    if cache_key not in _DECODERS:
        sig = F.col("signature")
        args = reason = None
        for key, spec in sorted(specs.items()):
            js, why = A.decode_event(spec, F.col("topics"), F.col("__d"), F.col("__w"), F.col("__s"))
            hit = sig == F.lit(key)
            args = F.when(hit, js) if args is None else args.when(hit, js)
            reason = F.when(hit, why) if reason is None else reason.when(hit, why)
        _DECODERS[cache_key] = (args.alias("args"), reason.alias("__why"))
    return _DECODERS[cache_key]


def decode_args(routed: DataFrame, specs: dict[str, A.EventSpec]) -> Split:
    """Add ``args`` (sorted-key JSON of the event's arguments); split off logs whose
    topic count or data length does not fit the event.

    The data is cut into words once per row; each signature's decoder is a short
    expression over those words, chosen by a CASE over the signature, so the log
    table is read once whatever the number of registered events.
    """
    if not specs:
        empty = routed.withColumn("args", F.lit(None).cast("string")).limit(0)
        return Split(empty, routed.withColumn("reason", F.lit(None).cast("string")).limit(0))
    digits, words = A.word_columns(F.col("data"))
    cut = computed_once(routed, ["*"], digits.alias("__d"), words.alias("__w"))
    prepared = computed_once(cut, ["*"], A.small_values(F.col("__w")).alias("__s"))
    flagged = computed_once(prepared, routed.columns, *_decoder_columns(specs))
    accepted = flagged.where(F.col("args").isNotNull()).drop("__why")
    rejected = flagged.where(F.col("args").isNull()).select(
        *routed.columns, F.coalesce(F.col("__why"), F.lit("unknown event signature")).alias("reason")
    )
    return Split(accepted, rejected)


def attach_block_time(events: DataFrame, current_headers: DataFrame) -> DataFrame:
    """Give each event the time of the current header at its height (NULL if none), and
    ``on_current_fork``: whether that header names the event's block."""
    heads = current_headers.select(*SCOPE, "block_number", "block_timestamp", F.col("block_hash").alias("__head"))
    current = F.coalesce(F.col("__head") == F.col("block_hash"), F.lit(False))
    return events.join(heads, SCOPE + ["block_number"], "left").withColumn("on_current_fork", current).drop("__head")


def decode_logs(routed: DataFrame, specs: dict[str, A.EventSpec], current_headers: DataFrame) -> Split:
    """Routed logs to decoded events: latest version per log, arguments from the ABI,
    block time attached. Keeps ``contract_address`` and ``observed_at`` for versioning, and
    ``on_current_fork``, which holds for these headers only."""
    split = decode_args(latest_log_versions(routed), specs)
    decoded = attach_block_time(split.accepted, current_headers).select(
        *DECODED_COLUMNS, "contract_address", "observed_at", "on_current_fork"
    )
    return Split(decoded, split.rejected)


def _args(schema: str) -> Column:
    return F.from_json(F.col("args"), schema)


def extract_trades(decoded: DataFrame) -> Split:
    """Decoded ``Trade`` events to trade rows with exact digit-string amounts.
    ``on_current_fork`` stays where the events have it."""
    a = _args(
        "owner string, sellToken string, buyToken string, sellAmount string, "
        "buyAmount string, feeAmount string, orderUid string"
    )
    place = [*SCOPE, "transaction_hash", "log_index", "block_hash", "block_number"]
    fork = [c for c in decoded.columns if c == "on_current_fork"]
    rest = ["block_timestamp", "observed_at", "removed", "args", *fork]
    parsed = computed_once(decoded.where(F.col("event_name") == "Trade"), [*place, *rest], a.alias("a"))
    values = computed_once(
        parsed,
        [*place, *rest],
        H.order_uid(F.col("a.orderUid")).alias("order_uid"),
        H.address(F.col("a.owner")).alias("owner"),
        H.address(F.col("a.sellToken")).alias("sell_token"),
        H.address(F.col("a.buyToken")).alias("buy_token"),
        amounts.canonical_amount(F.col("a.sellAmount")).alias("sell_amount"),
        amounts.canonical_amount(F.col("a.buyAmount")).alias("buy_amount"),
        amounts.canonical_amount(F.col("a.feeAmount")).alias("fee_amount"),
    )
    normalized = [c for c in values.columns if c not in (*place, *rest)]
    rows = values.select(
        *place, *normalized, "block_timestamp", F.lit("rpc").alias("source"), "observed_at", "removed", "args", *fork
    )
    ok = F.col("order_uid").isNotNull()
    for c in ("owner", "sell_token", "buy_token", "sell_amount", "buy_amount", "fee_amount"):
        ok = ok & F.col(c).isNotNull()
    return Split(
        rows.where(ok).drop("args"),
        rows.where(~ok).withColumn("reason", F.lit("trade arguments do not normalize")),
    )


def extract_settlements(decoded: DataFrame) -> DataFrame:
    """Decoded ``Settlement`` events to settlement rows naming the solver."""
    return (
        decoded.where(F.col("event_name") == "Settlement")
        .select(
            *SCOPE,
            "transaction_hash",
            "log_index",
            "block_hash",
            "block_number",
            H.address(F.get_json_object("args", "$.solver")).alias("solver"),
            "block_timestamp",
            "observed_at",
        )
        .where(F.col("solver").isNotNull())
    )


def extract_interactions(decoded: DataFrame) -> DataFrame:
    """Decoded ``Interaction`` events to target, value and 4-byte selector rows."""
    a = _args("target string, value string, selector string")
    return (
        decoded.where(F.col("event_name") == "Interaction")
        .withColumn("a", a)
        .select(
            *SCOPE,
            "transaction_hash",
            "log_index",
            "block_hash",
            "block_number",
            H.address(F.col("a.target")).alias("target"),
            amounts.canonical_amount(F.col("a.value")).alias("value"),
            F.lower(F.col("a.selector")).alias("selector"),
            "block_timestamp",
            "observed_at",
        )
        .where(F.col("target").isNotNull() & F.col("value").isNotNull())
    )


def order_event_id(environment: Column, chain_id: Column, tx: Column, log_index: Column, name: Column) -> Column:
    """SHA-256 of ``[environment, chain_id, transaction_hash, log_index, event_type]``."""
    return sha256_hex(
        json_array([json_string(environment), json_number(chain_id), json_string(tx), json_number(log_index), json_string(name)])
    )


def extract_order_events(decoded: DataFrame) -> DataFrame:
    """The eight order-lifecycle events to order event rows with stable ids."""
    uid_raw = F.get_json_object("args", "$.orderUid")
    owner_raw = F.coalesce(
        F.nullif(F.get_json_object("args", "$.owner"), F.lit("")),
        F.nullif(F.get_json_object("args", "$.sender"), F.lit("")),
    )
    return decoded.where(F.col("event_name").isin(*ORDER_EVENT_NAMES)).select(
        order_event_id(
            F.col("environment"), F.col("chain_id"), F.col("transaction_hash"), F.col("log_index"), F.col("event_name")
        ).alias("event_id"),
        *SCOPE,
        F.coalesce(F.lower(uid_raw), F.lit("")).alias("order_uid"),
        F.coalesce(F.lower(owner_raw), F.lit("")).alias("owner"),
        F.col("event_name").alias("event_type"),
        "block_number",
        "transaction_hash",
        "log_index",
        F.col("block_timestamp").alias("event_timestamp"),
        F.lit("rpc").alias("source"),
        F.col("args").alias("payload"),
        "observed_at",
    )
