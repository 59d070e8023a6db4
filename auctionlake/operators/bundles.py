"""Exported Parquet bundles: audit, per-dataset adapters, order classification and the
import summary.

A bundle is a manifest (one row) plus the rows of the files it lists. The manifest
gives the chain scope and snapshot time of every row. Rows are read with one
all-text schema per dataset; column names drift between files (snake_case, camelCase
and short aliases), so every output column takes the first non-null of its aliases.
Each adapter returns accepted rows and rejected rows with a reason. A job that writes both
gives it a ``keep`` that stores the checked rows, so that they are parsed and checked once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.functions import amounts
from auctionlake.functions import hexcols as H
from auctionlake.functions.fingerprint import canonical_json, json_string, sha256_hex
from auctionlake.functions.jsontext import parse_object
from auctionlake.functions.once import computed_once
from auctionlake.functions.timestamps import parse_iso
from auctionlake.operators.orders import _first_failure, _int_text, immutable_hash, immutable_record, uid_owner, uid_valid_to
from auctionlake.sources.tables import SCOPE, Split

DATASETS = (
    "orders",
    "trades",
    "order_events",
    "auctions",
    "auction_orders",
    "solver_competitions",
    "app_data",
    "quotes",
)
ROW_KEY = ["bundle_id", "path", "row_index"]
SUPPORTED_FORMAT = 1
Keep = Callable[[DataFrame], DataFrame]


def manifest_files(manifests: DataFrame) -> DataFrame:
    """One row per listed file, with the manifest's scope and snapshot time."""
    return manifests.select(
        "bundle_id",
        "format_version",
        *SCOPE,
        "snapshot_at",
        F.posexplode("files").alias("file_pos", "f"),
    ).select(
        "bundle_id",
        "format_version",
        *SCOPE,
        "snapshot_at",
        "file_pos",
        F.col("f.dataset").alias("dataset"),
        F.col("f.path").alias("path"),
        F.col("f.rows").alias("listed_rows"),
        F.col("f.sha256").alias("sha256"),
    )


def path_ok(path: Column) -> Column:
    """A relative path that cannot leave the bundle root."""
    return F.coalesce(
        (F.length(path) > 0)
        & ~path.startswith("/")
        & ~path.startswith("\\")
        & ~path.rlike(r"^[A-Za-z]:")
        & ~path.rlike(r"(^|[/\\])\.\.([/\\]|\z)"),
        F.lit(False),
    )


def audit_bundle(manifests: DataFrame, rows: DataFrame) -> DataFrame:
    """Per listed file: listed rows, rows present, path and dataset validity; a bundle
    passes when every file does, its format is supported and no (dataset, path) repeats."""
    files = manifest_files(manifests)
    present = rows.dropDuplicates(ROW_KEY).groupBy("bundle_id", "path").agg(F.count(F.lit(1)).alias("actual_rows"))
    audited = files.join(present, ["bundle_id", "path"], "left").select(
        "bundle_id",
        "file_pos",
        "format_version",
        "dataset",
        "path",
        "listed_rows",
        "actual_rows",
        path_ok(F.col("path")).alias("path_ok"),
        F.col("dataset").isin(*DATASETS).alias("known_dataset"),
    )
    audited = audited.withColumn(
        "file_valid",
        F.col("path_ok") & F.col("known_dataset") & F.coalesce(F.col("actual_rows") == F.col("listed_rows"), F.lit(False)),
    )
    per_bundle = Window.partitionBy("bundle_id")
    per_entry = Window.partitionBy("bundle_id", "dataset", "path")
    repeated = F.max((F.count(F.lit(1)).over(per_entry) > 1).cast("int")).over(per_bundle) > 0
    return audited.withColumn(
        "bundle_valid",
        F.min(F.col("file_valid").cast("int")).over(per_bundle).cast("boolean")
        & (F.col("format_version") == SUPPORTED_FORMAT)
        & ~repeated,
    ).select(
        "bundle_id",
        "dataset",
        "path",
        "listed_rows",
        "actual_rows",
        "path_ok",
        "known_dataset",
        "file_valid",
        "bundle_valid",
        "file_pos",
    )


def bundle_errors(audit: DataFrame) -> DataFrame:
    """Per bundle: validity and the first failing check's reason ('' when valid)."""
    reason = (
        F.when(~F.col("path_ok"), F.concat(F.lit("unsafe path: "), F.col("path")))
        .when(~F.col("known_dataset"), F.concat(F.lit("unknown dataset: "), F.col("dataset")))
        .when(F.col("actual_rows").isNull(), F.concat(F.lit("missing file: "), F.col("path")))
        .when(~F.col("file_valid"), F.concat(F.lit("row count mismatch: "), F.col("path")))
    )
    return audit.groupBy("bundle_id").agg(
        F.bool_and("bundle_valid").alias("bundle_valid"),
        F.min(F.when(reason.isNotNull(), F.struct(F.col("file_pos"), reason.alias("reason"))))["reason"].alias(
            "first_file_error"
        ),
    )


def dataset_rows(
    manifests: DataFrame, rows: DataFrame, audit: DataFrame | None, dataset: str, fields: list[str]
) -> DataFrame:
    """Rows of one dataset, with the manifest's scope and snapshot time and ``r``: the
    row's members as text. With an ``audit``, only rows of bundles that pass it."""
    scoped = manifests.select("bundle_id", *SCOPE, "snapshot_at")
    picked = rows.where(F.col("dataset") == dataset).dropDuplicates(ROW_KEY)
    if audit is not None:
        valid = audit.where(F.col("bundle_valid")).select("bundle_id").distinct()
        picked = picked.join(valid, "bundle_id", "left_semi")
    picked = picked.join(scoped, "bundle_id")
    return picked.select(*ROW_KEY, *SCOPE, "snapshot_at", "payload", parse_object("payload", fields).alias("r"))


def _get(*names: str) -> Column:
    """First non-null of the aliases (a present key with a null value is skipped)."""
    return F.coalesce(*[F.col("r").getField(n) for n in names])


def _opt_hex(value: Column, n_bytes: int) -> Column:
    """Normalized hex when the value is non-empty, else ''."""
    return F.when(F.coalesce(F.length(value), F.lit(0)) > 0, H.with_prefix(value)).otherwise(F.lit(""))


def _split(flagged: DataFrame, columns: list, keep: Keep | None) -> Split:
    if keep is not None:
        # The payload is only needed of rejected rows.
        payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
        flagged = keep(flagged.select(*columns, payload, "reason"))
        columns = [c for c in flagged.columns if c not in ("payload", "reason")]
    accepted = flagged.where(F.col("reason").isNull()).select(*columns)
    rejected = flagged.where(F.col("reason").isNotNull()).select(*ROW_KEY, *SCOPE, "payload", "reason")
    return Split(accepted, rejected)


ORDER_FIELDS = [
    "order_uid", "uid", "owner", "sell_token", "sellToken", "buy_token", "buyToken", "receiver", "sell_amount",
    "sellAmount", "buy_amount", "buyAmount", "valid_to", "validTo", "app_data_hash", "appDataHash", "fee_amount",
    "feeAmount", "kind", "partially_fillable", "partiallyFillable", "creation_date", "creationDate",
    "source_updated_at", "updated_at", "status", "class",
]


def import_orders(manifests: DataFrame, rows: DataFrame, audit: DataFrame, keep: Keep | None = None) -> Split:
    """Bundle order rows to order rows; malformed rows are rejected with a reason."""
    src = dataset_rows(manifests, rows, audit, "orders", ORDER_FIELDS)
    pf = F.lower(F.trim(_get("partially_fillable", "partiallyFillable")))
    receiver = _get("receiver")
    typed = computed_once(
        src,
        ["*"],
        H.with_prefix(_get("order_uid", "uid")).alias("order_uid"),
        H.with_prefix(_get("owner")).alias("owner"),
        H.with_prefix(_get("sell_token", "sellToken")).alias("sell_token"),
        H.with_prefix(_get("buy_token", "buyToken")).alias("buy_token"),
        F.when(F.coalesce(F.length(receiver), F.lit(0)) > 0, H.with_prefix(receiver)).alias("receiver"),
        F.trim(_get("sell_amount", "sellAmount")).alias("sell_text"),
        F.trim(_get("buy_amount", "buyAmount")).alias("buy_text"),
        _int_text(_get("valid_to", "validTo")).alias("valid_to"),
        _opt_hex(_get("app_data_hash", "appDataHash"), 32).alias("app_data_hash"),
        F.coalesce(F.trim(_get("fee_amount", "feeAmount")), F.lit("0")).alias("fee_text"),
        _get("kind").alias("kind"),
        F.when(pf == "true", True).when(pf == "false", False).alias("partially_fillable"),
        F.coalesce(_get("status"), F.lit("unknown")).alias("status"),
        F.coalesce(_get("class"), F.lit("unknown")).alias("class"),
        F.coalesce(parse_iso(_get("creation_date", "creationDate")), F.col("snapshot_at")).alias("creation_date"),
        F.coalesce(parse_iso(_get("source_updated_at", "updated_at")), F.col("snapshot_at")).alias("source_updated_at"),
    )
    required = {
        "uid": _get("order_uid", "uid"),
        "owner": _get("owner"),
        "sell_token": _get("sell_token", "sellToken"),
        "buy_token": _get("buy_token", "buyToken"),
        "sell_amount": _get("sell_amount", "sellAmount"),
        "buy_amount": _get("buy_amount", "buyAmount"),
        "valid_to": _get("valid_to", "validTo"),
        "kind": _get("kind"),
        "partially_fillable": _get("partially_fillable", "partiallyFillable"),
    }
    checks = [(F.col("r").isNotNull(), "not a JSON object")]
    checks += [(col.isNotNull(), f"missing {name}") for name, col in required.items()]
    checks += [
        (H.is_hex("order_uid", H.UID_BYTES), "bad order uid"),
        (H.is_hex("owner", H.ADDRESS_BYTES), "bad owner"),
        (H.is_hex("sell_token", H.ADDRESS_BYTES), "bad sell token"),
        (H.is_hex("buy_token", H.ADDRESS_BYTES), "bad buy token"),
        (F.col("receiver").isNull() | H.is_hex("receiver", H.ADDRESS_BYTES), "bad receiver"),
        ((F.col("app_data_hash") == "") | H.is_hex("app_data_hash", H.HASH_BYTES), "bad app data hash"),
        (F.col("valid_to").isNotNull(), "bad valid_to"),
        (amounts.is_amount("sell_text") & amounts.is_amount("buy_text") & amounts.is_amount("fee_text"), "bad amount"),
        (F.col("partially_fillable").isNotNull(), "bad partially_fillable"),
        (uid_owner(F.col("order_uid")) == F.col("owner"), "uid owner does not match owner"),
        (uid_valid_to(F.col("order_uid")) == F.col("valid_to"), "uid expiry does not match valid_to"),
    ]
    flagged = typed.withColumn("reason", _first_failure(checks)).withColumn(
        "immutable_hash",
        immutable_hash(
            F.col("order_uid"), F.col("owner"), F.col("sell_token"), F.col("buy_token"), F.col("receiver"),
            F.col("sell_text"), F.col("buy_text"), F.col("valid_to"), F.col("app_data_hash"), F.col("kind"),
            F.col("partially_fillable"),
        ),
    )
    return _split(
        flagged,
        [
            *ROW_KEY, *SCOPE, "order_uid", "owner", "sell_token", "buy_token",
            amounts.canonical_amount("sell_text").alias("sell_amount"),
            amounts.canonical_amount("buy_text").alias("buy_amount"),
            "valid_to", "app_data_hash",
            amounts.canonical_amount("fee_text").alias("fee_amount"),
            "kind", "partially_fillable", "creation_date", "immutable_hash", F.lit("export").alias("source"),
            "receiver", "status", "class", "source_updated_at", "snapshot_at",
        ],
        keep,
    )


TRADE_FIELDS = [
    "order_uid", "uid", "orderUid", "tx_hash", "txHash", "transaction_hash", "transactionHash", "log_index", "logIndex",
    "block_number", "blockNumber", "block_hash", "blockHash", "owner", "sell_token", "sellToken", "buy_token",
    "buyToken", "sell_amount", "sellAmount", "buy_amount", "buyAmount", "fee_amount", "feeAmount",
]


def import_trades(manifests: DataFrame, rows: DataFrame, audit: DataFrame, keep: Keep | None = None) -> Split:
    """Bundle trade rows; identity and amounts are required, the rest defaults."""
    src = dataset_rows(manifests, rows, audit, "trades", TRADE_FIELDS)
    typed = computed_once(
        src,
        ["*"],
        H.with_prefix(_get("order_uid", "uid", "orderUid")).alias("order_uid"),
        H.with_prefix(_get("tx_hash", "txHash", "transaction_hash", "transactionHash")).alias("tx_hash"),
        F.coalesce(_int_text(_get("log_index", "logIndex")), F.lit(0).cast("bigint")).alias("log_index_l"),
        F.coalesce(_int_text(_get("block_number", "blockNumber")), F.lit(0).cast("bigint")).alias("block_number"),
        _opt_hex(_get("block_hash", "blockHash"), 32).alias("block_hash"),
        H.with_prefix(_get("owner")).alias("owner"),
        H.with_prefix(_get("sell_token", "sellToken")).alias("sell_token"),
        H.with_prefix(_get("buy_token", "buyToken")).alias("buy_token"),
        F.trim(_get("sell_amount", "sellAmount")).alias("sell_text"),
        F.trim(_get("buy_amount", "buyAmount")).alias("buy_text"),
        F.coalesce(F.trim(_get("fee_amount", "feeAmount")), F.lit("0")).alias("fee_text"),
    )
    checks = [
        (F.col("r").isNotNull(), "not a JSON object"),
        (H.is_hex("order_uid", H.UID_BYTES), "bad or missing order uid"),
        (H.is_hex("tx_hash", H.HASH_BYTES), "bad or missing transaction hash"),
        (H.is_hex("owner", H.ADDRESS_BYTES), "bad or missing owner"),
        (H.is_hex("sell_token", H.ADDRESS_BYTES), "bad or missing sell token"),
        (H.is_hex("buy_token", H.ADDRESS_BYTES), "bad or missing buy token"),
        (amounts.is_amount("sell_text") & amounts.is_amount("buy_text"), "bad or missing amount"),
        (amounts.is_amount("fee_text"), "bad fee amount"),
        ((F.col("block_hash") == "") | H.is_hex("block_hash", H.HASH_BYTES), "bad block hash"),
        (F.col("log_index_l").between(0, 2**31 - 1), "bad log index"),
    ]
    flagged = typed.withColumn("reason", _first_failure(checks))
    return _split(
        flagged,
        [
            *ROW_KEY, *SCOPE, "tx_hash", F.col("log_index_l").try_cast("int").alias("log_index"), "order_uid",
            "block_number", "block_hash", "owner", "sell_token", "buy_token",
            amounts.canonical_amount("sell_text").alias("sell_amount"),
            amounts.canonical_amount("buy_text").alias("buy_amount"),
            amounts.canonical_amount("fee_text").alias("fee_amount"),
            F.lit("export").alias("source"),
        ],
        keep,
    )


EVENT_FIELDS = [
    "event_id", "order_uid", "uid", "owner", "event_type", "type", "event_timestamp", "timestamp", "block_number",
    "log_index", "transaction_hash",
]


def import_order_events(manifests: DataFrame, rows: DataFrame, audit: DataFrame, keep: Keep | None = None) -> Split:
    """Bundle order-event rows; the id defaults to the hash of the row's canonical JSON."""
    src = dataset_rows(manifests, rows, audit, "order_events", EVENT_FIELDS)
    block = _get("block_number")
    log_index = _get("log_index")
    typed = computed_once(
        src,
        ["*"],
        F.coalesce(_get("event_id"), sha256_hex(canonical_json("payload"))).alias("event_id"),
        _opt_hex(_get("order_uid", "uid"), 56).alias("order_uid"),
        _opt_hex(_get("owner"), 20).alias("owner"),
        _get("event_type", "type").alias("event_type"),
        parse_iso(_get("event_timestamp", "timestamp")).alias("event_timestamp"),
        _int_text(block).alias("block_number"),
        _int_text(log_index).alias("log_index_l"),
    )
    checks = [
        (F.col("r").isNotNull(), "not a JSON object"),
        (F.col("event_type").isNotNull(), "missing event_type"),
        ((F.col("order_uid") == "") | H.is_hex("order_uid", H.UID_BYTES), "bad order uid"),
        ((F.col("owner") == "") | H.is_hex("owner", H.ADDRESS_BYTES), "bad owner"),
        (block.isNull() | F.col("block_number").isNotNull(), "bad block number"),
        (log_index.isNull() | F.col("log_index_l").between(0, 2**31 - 1), "bad log index"),
    ]
    flagged = typed.withColumn("reason", _first_failure(checks))
    return _split(
        flagged,
        [
            *ROW_KEY, *SCOPE, "event_id", "order_uid", "owner", "event_type", "event_timestamp", "block_number",
            F.col("log_index_l").try_cast("int").alias("log_index"), F.lit("export").alias("source"),
        ],
        keep,
    )


def import_auctions(manifests: DataFrame, rows: DataFrame, audit: DataFrame, keep: Keep | None = None) -> Split:
    """Bundle auction rows: id (required), block (default 0), optional deadline."""
    src = dataset_rows(manifests, rows, audit, "auctions", ["auction_id", "id", "block_number", "block", "deadline"])
    typed = computed_once(
        src,
        ["*"],
        _int_text(_get("auction_id", "id")).alias("auction_id"),
        F.coalesce(_int_text(_get("block_number", "block")), F.lit(0).cast("bigint")).alias("block_number"),
        parse_iso(_get("deadline")).alias("deadline"),
    )
    checks = [(F.col("r").isNotNull(), "not a JSON object"), (F.col("auction_id").isNotNull(), "missing auction id")]
    flagged = typed.withColumn("reason", _first_failure(checks))
    return _split(flagged, [*ROW_KEY, *SCOPE, "auction_id", "block_number", "deadline", F.lit("export").alias("source")], keep)


def import_auction_orders(manifests: DataFrame, rows: DataFrame, audit: DataFrame, keep: Keep | None = None) -> Split:
    """Bundle auction membership rows as (auction, order uid) pairs."""
    src = dataset_rows(manifests, rows, audit, "auction_orders", ["auction_id", "order_uid", "uid"])
    typed = computed_once(
        src,
        ["*"],
        _int_text(_get("auction_id")).alias("auction_id"),
        H.with_prefix(_get("order_uid", "uid")).alias("order_uid"),
    )
    checks = [
        (F.col("r").isNotNull(), "not a JSON object"),
        (F.col("auction_id").isNotNull(), "missing auction id"),
        (H.is_hex("order_uid", H.UID_BYTES), "bad or missing order uid"),
    ]
    flagged = typed.withColumn("reason", _first_failure(checks))
    return _split(flagged, [*ROW_KEY, *SCOPE, "auction_id", "order_uid"], keep)


def import_competitions(manifests: DataFrame, rows: DataFrame, audit: DataFrame, keep: Keep | None = None) -> Split:
    """Bundle competition headers. No transaction list is produced from them."""
    fields = ["auction_id", "tx_hash", "transaction_hash", "winner", "reference_score", "auction_block"]
    src = dataset_rows(manifests, rows, audit, "solver_competitions", fields)
    typed = computed_once(
        src,
        ["*"],
        _int_text(_get("auction_id")).alias("auction_id"),
        _opt_hex(_get("tx_hash", "transaction_hash"), 32).alias("tx_hash"),
        _opt_hex(_get("winner"), 20).alias("winner"),
        F.coalesce(_get("reference_score"), F.lit("")).alias("reference_score"),
        F.coalesce(_int_text(_get("auction_block")), F.lit(0).cast("bigint")).alias("auction_block"),
    )
    checks = [
        (F.col("r").isNotNull(), "not a JSON object"),
        (F.col("auction_id").isNotNull(), "missing auction id"),
        ((F.col("tx_hash") == "") | H.is_hex("tx_hash", H.HASH_BYTES), "bad transaction hash"),
        ((F.col("winner") == "") | H.is_hex("winner", H.ADDRESS_BYTES), "bad winner"),
    ]
    flagged = typed.withColumn("reason", _first_failure(checks))
    return _split(
        flagged,
        [*ROW_KEY, *SCOPE, "auction_id", "tx_hash", "winner", "reference_score", "auction_block",
         F.lit("export").alias("source")],
        keep,
    )


def import_app_data(manifests: DataFrame, rows: DataFrame, audit: DataFrame, keep: Keep | None = None) -> Split:
    """Bundle app-data rows as canonical JSON keyed by hash; a text value becomes a
    quoted JSON string."""
    src = dataset_rows(manifests, rows, audit, "app_data", ["app_data_hash", "full_app_data", "app_data"])
    doc = _get("full_app_data", "app_data")
    # Whether the member is text shows in the row itself; ``r`` holds text without quotes.
    member = F.coalesce(*[
        F.try_variant_get(F.try_parse_json("payload"), f"$.{name}", "variant") for name in ("full_app_data", "app_data")
    ])
    structured = F.schema_of_variant(member) != "STRING"
    typed = computed_once(
        src,
        ["*"],
        H.with_prefix(_get("app_data_hash")).alias("app_data_hash"),
        canonical_json(F.when(structured, doc).when(doc.isNotNull(), json_string(doc))).alias("full_app_data"),
    )
    checks = [
        (F.col("r").isNotNull(), "not a JSON object"),
        (H.is_hex("app_data_hash", H.HASH_BYTES), "bad or missing app data hash"),
        (F.col("full_app_data").isNotNull(), "missing app data"),
    ]
    flagged = typed.withColumn("reason", _first_failure(checks))
    return _split(flagged, [*ROW_KEY, *SCOPE, "app_data_hash", "full_app_data", F.lit("export").alias("source")], keep)


QUOTE_FIELDS = [
    "quote_id", "id", "owner", "sell_token", "sellToken", "buy_token", "buyToken", "sell_amount", "sellAmount",
    "buy_amount", "buyAmount", "fee_amount", "feeAmount", "created_at", "createdAt",
]


def import_quotes(manifests: DataFrame, rows: DataFrame, audit: DataFrame, keep: Keep | None = None) -> Split:
    """Bundle quote rows: id required, owner optional, amounts default 0."""
    src = dataset_rows(manifests, rows, audit, "quotes", QUOTE_FIELDS)
    typed = computed_once(
        src,
        ["*"],
        _get("quote_id", "id").alias("quote_id"),
        _opt_hex(_get("owner"), 20).alias("owner"),
        H.with_prefix(_get("sell_token", "sellToken")).alias("sell_token"),
        H.with_prefix(_get("buy_token", "buyToken")).alias("buy_token"),
        F.coalesce(F.trim(_get("sell_amount", "sellAmount")), F.lit("0")).alias("sell_text"),
        F.coalesce(F.trim(_get("buy_amount", "buyAmount")), F.lit("0")).alias("buy_text"),
        F.coalesce(F.trim(_get("fee_amount", "feeAmount")), F.lit("0")).alias("fee_text"),
        F.coalesce(parse_iso(_get("created_at", "createdAt")), F.col("snapshot_at")).alias("created_at"),
    )
    checks = [
        (F.col("r").isNotNull(), "not a JSON object"),
        (F.col("quote_id").isNotNull(), "missing quote id"),
        ((F.col("owner") == "") | H.is_hex("owner", H.ADDRESS_BYTES), "bad owner"),
        (H.is_hex("sell_token", H.ADDRESS_BYTES), "bad or missing sell token"),
        (H.is_hex("buy_token", H.ADDRESS_BYTES), "bad or missing buy token"),
        (amounts.is_amount("sell_text") & amounts.is_amount("buy_text") & amounts.is_amount("fee_text"), "bad amount"),
    ]
    flagged = typed.withColumn("reason", _first_failure(checks))
    return _split(
        flagged,
        [
            *ROW_KEY, *SCOPE, "quote_id", "owner", "sell_token", "buy_token",
            amounts.canonical_amount("sell_text").alias("sell_amount"),
            amounts.canonical_amount("buy_text").alias("buy_amount"),
            amounts.canonical_amount("fee_text").alias("fee_amount"),
            "created_at", F.lit("export").alias("source"),
        ],
        keep,
    )


def classify_order_imports(imported: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Label each accepted imported order ``accepted``, ``duplicate`` or ``conflict``.

    Imported rows are ordered by (snapshot_at, bundle_id, path, row_index). The first
    row of a (scope, uid) that no known order has is accepted; every other row is
    compared with the first known version (the current order, else that first row):
    an equal ``immutable_hash`` is a duplicate, a different one a conflict. Known
    orders are never replaced.
    """
    known = current_orders.select(*SCOPE, "order_uid", F.col("immutable_hash").alias("__known_hash"))
    key = SCOPE + ["order_uid"]
    ordered = Window.partitionBy(*key).orderBy("snapshot_at", "bundle_id", "path", "row_index")
    with_first = imported.withColumn("__pos", F.row_number().over(ordered)).withColumn(
        "__first_hash", F.first("immutable_hash").over(ordered)
    )
    joined = with_first.join(known, key, "left")
    reference = F.coalesce(F.col("__known_hash"), F.col("__first_hash"))
    outcome = (
        F.when(F.col("__known_hash").isNull() & (F.col("__pos") == 1), F.lit("accepted"))
        .when(F.col("immutable_hash") == reference, F.lit("duplicate"))
        .otherwise(F.lit("conflict"))
    )
    return joined.select(
        *ROW_KEY,
        *SCOPE,
        "order_uid",
        outcome.alias("outcome"),
        F.when(outcome == "conflict", F.lit("immutable_order_mismatch")).otherwise(F.lit("")).alias("conflict_type"),
        F.col("immutable_hash").alias("incoming_hash"),
        reference.alias("existing_hash"),
    )


def conflicting_orders(classified: DataFrame, imported: DataFrame, known_orders: DataFrame) -> DataFrame:
    """The conflicts among ``classified`` rows, with the fixed terms of the known order and of the
    imported one as JSON, so that they can be judged side by side.

    ``known_orders`` hold every version an import was compared with; ``existing_payload`` is NULL
    where that version is not among them.
    """
    terms = ("order_uid", "owner", "sell_token", "buy_token", "receiver", "sell_amount", "buy_amount", "valid_to", "app_data_hash", "kind", "partially_fillable")
    payload = immutable_record(*map(F.col, terms))
    conflicts = classified.where(F.col("outcome") == "conflict")
    incoming = imported.select(*ROW_KEY, payload.alias("incoming_payload"))
    version = SCOPE + ["order_uid", "existing_hash"]
    known = known_orders.select(*SCOPE, "order_uid", F.col("immutable_hash").alias("existing_hash"), payload.alias("existing_payload"))
    known = known.groupBy(*version).agg(F.min("existing_payload").alias("existing_payload"))
    return conflicts.join(incoming, ROW_KEY).join(known, version, "left").select(
        *ROW_KEY, *SCOPE, F.lit("orders").alias("dataset"), F.col("order_uid").alias("record_key"),
        "conflict_type", "existing_hash", "incoming_hash", "existing_payload", "incoming_payload",
    )


def archive_export_rows(manifests: DataFrame, rows: DataFrame) -> DataFrame:
    """Every bundle row (rejected ones included) as canonical JSON keyed by its hash."""
    scoped = manifests.select("bundle_id", *SCOPE)
    canon = rows.select("bundle_id", "dataset", canonical_json("payload").alias("payload")).where(
        F.col("payload").isNotNull()
    )
    hashed = canon.withColumn("row_hash", sha256_hex(F.col("payload")))
    distinct = hashed.dropDuplicates(["bundle_id", "dataset", "row_hash"])
    return distinct.join(scoped, "bundle_id").select(
        "bundle_id", "dataset", "row_hash", *SCOPE, "payload"
    )


def pending_import_files(manifests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files whose latest ledger status is not ``complete``: what a resumed
    import still has to do. ``ledger`` has (bundle_id, dataset, path, sha256, status,
    updated_at) rows, one per attempt."""
    key = ["bundle_id", "dataset", "path", "sha256"]
    w = Window.partitionBy(*key).orderBy(F.col("updated_at").desc())
    done = (
        ledger.withColumn("__rn", F.row_number().over(w))
        .where((F.col("__rn") == 1) & (F.col("status") == "complete"))
        .select(*key)
    )
    return manifest_files(manifests).join(done, key, "left_anti").select(
        "bundle_id", *SCOPE, "dataset", "path", "listed_rows", "sha256"
    )
