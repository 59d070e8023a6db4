"""Order-book documents to order rows, current orders and status events.

Order documents arrive as single objects or as pages (arrays). Each object is read
with one all-text schema, validated (required fields, hex lengths, and the owner and
expiry embedded in the uid), and normalized. Amounts stay exact digit strings.
The current state of an order is its latest snapshot; status events keep the time
each status was last seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.functions import amounts
from auctionlake.functions import hexcols as H
from auctionlake.functions.fingerprint import json_array, json_bool, json_number, json_object, json_string, sha256_hex
from auctionlake.functions.jsontext import is_empty_array, objects_of, parse_object
from auctionlake.functions.once import computed_once
from auctionlake.functions.timestamps import parse_iso
from auctionlake.operators.versions import latest_by_key
from auctionlake.sources.tables import SCOPE, Split

ORDER_FIELDS = [
    "uid",
    "owner",
    "sellToken",
    "buyToken",
    "sellAmount",
    "buyAmount",
    "validTo",
    "kind",
    "partiallyFillable",
    "receiver",
    "appData",
    "appDataHash",
    "feeAmount",
    "sellTokenBalance",
    "buyTokenBalance",
    "signingScheme",
    "signature",
    "creationDate",
    "lastUpdate",
    "status",
    "class",
    "executedSellAmount",
    "executedBuyAmount",
    "executedFeeAmount",
]

REQUIRED_ORDER_FIELDS = [
    "uid",
    "owner",
    "sellToken",
    "buyToken",
    "sellAmount",
    "buyAmount",
    "validTo",
    "kind",
    "partiallyFillable",
]

ORDER_COLUMNS = [
    "environment",
    "chain_id",
    "order_uid",
    "owner",
    "sell_token",
    "buy_token",
    "receiver",
    "sell_amount",
    "buy_amount",
    "valid_to",
    "app_data_hash",
    "fee_amount",
    "kind",
    "partially_fillable",
    "sell_token_balance",
    "buy_token_balance",
    "signing_scheme",
    "creation_date",
    "status",
    "class",
    "executed_sell_amount",
    "executed_buy_amount",
    "executed_fee_amount",
    "immutable_hash",
    "source_updated_at",
    "observed_at",
    "source",
]


def order_objects(docs: DataFrame) -> DataFrame:
    """One row per order object in the documents, with its position in the page:
    ``o`` (all members as text), ``doc_pos`` and the document's envelope columns.
    Bodies that are neither an object nor an array give one row with ``o`` NULL and the whole
    body as ``obj``."""
    return docs.select(
        *SCOPE,
        "observed_at",
        "endpoint",
        "source_key",
        "payload",
        F.posexplode_outer(objects_of("payload")).alias("doc_pos", "obj"),
    ).withColumns({"o": parse_object("obj", ORDER_FIELDS), "obj": F.when(F.col("doc_pos").isNull(), F.col("payload")).otherwise(F.col("obj"))}).drop("payload")


def uid_owner(uid: Column) -> Column:
    """The owner address embedded in a normalized uid (bytes 32..52)."""
    return F.concat(F.lit("0x"), F.substring(uid, 67, 40))


def uid_valid_to(uid: Column) -> Column:
    """The big-endian expiry embedded in a normalized uid (last 4 bytes)."""
    return F.conv(F.substring(uid, 107, 8), 16, 10).cast("bigint")


def _int_text(col: Column) -> Column:
    """Integer JSON text to bigint; NULL unless it is a plain integer."""
    return F.when(F.trim(col).rlike(r"^-?[0-9]+\z"), F.trim(col).try_cast("bigint"))


def _bool_text(col: Column) -> Column:
    return F.when(F.lower(F.trim(col)) == "true", F.lit(True)).when(F.lower(F.trim(col)) == "false", F.lit(False))


def immutable_record(
    uid: Column,
    owner: Column,
    sell_token: Column,
    buy_token: Column,
    receiver: Column,
    sell_amount_text: Column,
    buy_amount_text: Column,
    valid_to: Column,
    app_data_hash: Column,
    kind: Column,
    partially_fillable: Column,
) -> Column:
    """Sorted-key compact JSON of an order's eleven immutable fields."""
    return json_object(
        {
            "appDataHash": json_string(app_data_hash),
            "buyAmount": json_string(buy_amount_text),
            "buyToken": json_string(buy_token),
            "kind": json_string(kind),
            "owner": json_string(owner),
            "partiallyFillable": json_bool(partially_fillable),
            "receiver": json_string(receiver),
            "sellAmount": json_string(sell_amount_text),
            "sellToken": json_string(sell_token),
            "uid": json_string(uid),
            "validTo": json_number(valid_to),
        }
    )


def immutable_hash(*fields: Column) -> Column:
    """SHA-256 of an order's :func:`immutable_record`."""
    return sha256_hex(immutable_record(*fields))


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for ok, reason in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def normalize_orders(docs: DataFrame, source: str = "api") -> Split:
    """Order documents to typed order rows; invalid objects go to rejects with a reason.

    Defaults follow the order book's optional fields: fee and executed amounts ``0``,
    balances ``erc20``, status and class ``unknown``, creation and update times the
    observation time. The app-data hash is ``appDataHash``, else ``appData``, kept
    (lowercased) only when it is 66 characters long, like a ``0x`` 32-byte hash.
    """
    objs = order_objects(docs.where(~is_empty_array("payload")))

    def o(name: str) -> Column:
        return F.col("o").getField(name)

    uid = H.with_prefix(o("uid"))
    owner = H.with_prefix(o("owner"))
    valid_to = _int_text(o("validTo"))
    app_raw = F.coalesce(F.nullif(o("appDataHash"), F.lit("")), F.nullif(o("appData"), F.lit("")), F.lit(""))
    app_hash = F.when(F.length(app_raw) == 66, F.lower(app_raw)).otherwise(F.lit(""))
    receiver = F.when(F.coalesce(F.length(o("receiver")), F.lit(0)) > 0, H.with_prefix(o("receiver")))
    typed = computed_once(
        objs,
        [
            *SCOPE,
            "observed_at",
            "endpoint",
            "source_key",
            "doc_pos",
            "obj",
            "o",
            uid.alias("order_uid"),
        ],
        owner.alias("owner"),
        H.with_prefix(o("sellToken")).alias("sell_token"),
        H.with_prefix(o("buyToken")).alias("buy_token"),
        receiver.alias("receiver"),
        F.trim(o("sellAmount")).alias("sell_amount_text"),
        F.trim(o("buyAmount")).alias("buy_amount_text"),
        valid_to.alias("valid_to"),
        app_hash.alias("app_data_hash"),
        F.coalesce(o("feeAmount"), F.lit("0")).alias("fee_text"),
        o("kind").alias("kind"),
        _bool_text(o("partiallyFillable")).alias("partially_fillable"),
        F.coalesce(o("sellTokenBalance"), F.lit("erc20")).alias("sell_token_balance"),
        F.coalesce(o("buyTokenBalance"), F.lit("erc20")).alias("buy_token_balance"),
        F.coalesce(o("signingScheme"), F.lit("")).alias("signing_scheme"),
        F.coalesce(parse_iso(o("creationDate")), F.col("observed_at")).alias("creation_date"),
        o("status").alias("raw_status"),
        F.coalesce(o("status"), F.lit("unknown")).alias("status"),
        F.coalesce(o("class"), F.lit("unknown")).alias("class"),
        F.coalesce(o("executedSellAmount"), F.lit("0")).alias("exec_sell_text"),
        F.coalesce(o("executedBuyAmount"), F.lit("0")).alias("exec_buy_text"),
        F.coalesce(o("executedFeeAmount"), F.lit("0")).alias("exec_fee_text"),
        F.coalesce(parse_iso(o("lastUpdate")), F.col("observed_at")).alias("source_updated_at"),
    )
    present = [(F.col("o").isNotNull(), "not an order document")]
    present += [(o(name).isNotNull(), f"missing {name}") for name in REQUIRED_ORDER_FIELDS]
    checks = present + [
        (H.is_hex("order_uid", H.UID_BYTES), "uid is not 56 bytes of hex"),
        (H.is_hex("owner", H.ADDRESS_BYTES), "bad owner"),
        (H.is_hex("sell_token", H.ADDRESS_BYTES), "bad sell token"),
        (H.is_hex("buy_token", H.ADDRESS_BYTES), "bad buy token"),
        (F.col("receiver").isNull() | H.is_hex("receiver", H.ADDRESS_BYTES), "bad receiver"),
        (F.col("valid_to").isNotNull(), "bad validTo"),
        (amounts.is_amount("sell_amount_text"), "bad sell amount"),
        (amounts.is_amount("buy_amount_text"), "bad buy amount"),
        (amounts.is_amount("fee_text"), "bad fee amount"),
        (F.col("partially_fillable").isNotNull(), "bad partiallyFillable"),
        (uid_owner(F.col("order_uid")) == F.col("owner"), "uid owner does not match owner"),
        (uid_valid_to(F.col("order_uid")) == F.col("valid_to"), "uid expiry does not match validTo"),
        (amounts.is_amount("exec_sell_text") & amounts.is_amount("exec_buy_text") & amounts.is_amount("exec_fee_text"),
         "bad executed amount"),
    ]
    flagged = typed.withColumn("reason", _first_failure(checks))
    good = flagged.where(F.col("reason").isNull())
    accepted = good.select(
        *SCOPE,
        "order_uid",
        "owner",
        "sell_token",
        "buy_token",
        "receiver",
        amounts.canonical_amount("sell_amount_text").alias("sell_amount"),
        amounts.canonical_amount("buy_amount_text").alias("buy_amount"),
        "valid_to",
        "app_data_hash",
        amounts.canonical_amount("fee_text").alias("fee_amount"),
        "kind",
        "partially_fillable",
        "sell_token_balance",
        "buy_token_balance",
        "signing_scheme",
        "creation_date",
        "status",
        "class",
        amounts.canonical_amount("exec_sell_text").alias("executed_sell_amount"),
        amounts.canonical_amount("exec_buy_text").alias("executed_buy_amount"),
        amounts.canonical_amount("exec_fee_text").alias("executed_fee_amount"),
        immutable_hash(
            F.col("order_uid"),
            F.col("owner"),
            F.col("sell_token"),
            F.col("buy_token"),
            F.col("receiver"),
            F.col("sell_amount_text"),
            F.col("buy_amount_text"),
            F.col("valid_to"),
            F.col("app_data_hash"),
            F.col("kind"),
            F.col("partially_fillable"),
        ).alias("immutable_hash"),
        "source_updated_at",
        "observed_at",
        F.lit(source).alias("source"),
        "raw_status",
        "endpoint",
        "source_key",
        "doc_pos",
    )
    rejected = flagged.where(F.col("reason").isNotNull()).select(
        *SCOPE, "observed_at", "endpoint", "source_key", "doc_pos", F.col("obj").alias("object"), "reason"
    )
    return Split(accepted, rejected)


def current_orders(orders: DataFrame) -> DataFrame:
    """Latest snapshot per (scope, order_uid): latest observation, then latest update,
    then greatest status text."""
    latest = latest_by_key(
        orders,
        SCOPE + ["order_uid"],
        [F.col("observed_at").desc(), F.col("source_updated_at").desc(), F.col("status").desc(),
         F.col("immutable_hash").desc()],
    )
    return latest.select(*[c for c in ORDER_COLUMNS if c != "observed_at"])


def status_event_id(environment: Column, chain_id: Column, uid: Column, status: Column, source: Column) -> Column:
    """SHA-256 of ``[environment, chain_id, uid, "status", status, source]``."""
    return sha256_hex(
        json_array(
            [
                json_string(environment),
                json_number(chain_id),
                json_string(uid),
                json_string(F.lit("status")),
                json_string(status),
                json_string(source),
            ]
        )
    )


def order_status_events(orders: DataFrame) -> DataFrame:
    """One event per (scope, order, status) seen, timed at its latest sighting."""
    with_status = orders.where(F.col("raw_status").isNotNull() & (F.col("raw_status") != ""))
    latest = latest_by_key(
        with_status,
        SCOPE + ["order_uid", "raw_status"],
        [F.col("observed_at").desc(), F.col("source_updated_at").desc(), F.col("owner").desc()],
    )
    return latest.select(
        *SCOPE,
        status_event_id(
            F.col("environment"), F.col("chain_id"), F.col("order_uid"), F.col("raw_status"), F.col("source")
        ).alias("event_id"),
        "order_uid",
        "owner",
        F.concat(F.lit("status:"), F.col("raw_status")).alias("event_type"),
        F.col("observed_at").alias("event_timestamp"),
        "source",
    )


def active_orders(current: DataFrame) -> DataFrame:
    """Current orders whose status is ``open`` or ``presignaturePending``."""
    return current.where(F.col("status").isin("open", "presignaturePending")).select(
        *SCOPE, "order_uid", "status", "owner"
    )


def order_coverage(current: DataFrame) -> DataFrame:
    """Per scope and source: count of current orders and their creation span."""
    return current.groupBy(*SCOPE, "source").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("creation_date").alias("first_created"),
        F.max("creation_date").alias("last_created"),
    )


def audit_order_uids(docs: DataFrame) -> DataFrame:
    """Split each distinct uid into digest, owner and expiry and flag disagreements
    with the fields of its latest observed order object."""
    objs = order_objects(docs)
    uid = F.lower(F.col("o.uid"))
    rows = objs.where(uid.rlike(r"^0x[0-9a-f]{112}\z")).select(
        *SCOPE,
        "observed_at",
        "doc_pos",
        uid.alias("order_uid"),
        F.col("o.owner").alias("owner_text"),
        _int_text(F.col("o.validTo")).alias("valid_to"),
    )
    latest = latest_by_key(
        rows,
        SCOPE + ["order_uid"],
        [F.col("observed_at").desc(), F.col("doc_pos").desc(), F.col("owner_text").desc()],
    )
    return latest.select(
        *SCOPE,
        "order_uid",
        F.concat(F.lit("0x"), F.substring("order_uid", 3, 64)).alias("digest"),
        uid_owner(F.col("order_uid")).alias("uid_owner"),
        uid_valid_to(F.col("order_uid")).alias("uid_valid_to"),
        F.coalesce(F.lower(F.col("owner_text")) == uid_owner(F.col("order_uid")), F.lit(False)).alias("owner_ok"),
        F.coalesce(F.col("valid_to") == uid_valid_to(F.col("order_uid")), F.lit(False)).alias("valid_to_ok"),
    )


IDENTIFIER_FIELDS = {"uid": H.UID_BYTES, "owner": 20, "sellToken": 20, "buyToken": 20, "receiver": 20}


def clean_identifiers(docs: DataFrame) -> DataFrame:
    """Every hex identifier of every order object, normalized and checked."""
    objs = order_objects(docs).where(F.col("o").isNotNull())
    pairs = F.array(
        *[F.struct(F.lit(name).alias("field"), F.col("o").getField(name).alias("raw")) for name in IDENTIFIER_FIELDS]
    )
    exploded = objs.select(*SCOPE, F.inline(pairs)).where(F.col("raw").isNotNull())
    clean = H.with_prefix(F.col("raw"))
    size = F.create_map(*[x for name, n in IDENTIFIER_FIELDS.items() for x in (F.lit(name), F.lit(n))])
    expected = 2 + 2 * F.element_at(size, F.col("field"))
    return exploded.select(
        *SCOPE,
        "field",
        "raw",
        clean.alias("clean"),
        F.coalesce(clean.rlike(r"^0x[0-9a-f]*\z") & (F.length(clean) == expected), F.lit(False)).alias("valid"),
    )
