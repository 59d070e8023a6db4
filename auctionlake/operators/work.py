"""Enrichment keys: discovery, registration, outcomes, backlog and retention.

A key is (scope, kind, lowercase key) with a stable ``work_id``. Work state is an
append-only table of versions ranked by ``revision``; finished states rank above
every retry, so registering a finished key again never reopens it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.functions.fingerprint import scoped_key_id
from auctionlake.operators.market import with_price_as_of
from auctionlake.operators.versions import latest_by_key
from auctionlake.session import fixed
from auctionlake.sources.tables import SCOPE

BACKFILL_KINDS = ("order_uids_batch", "owner_orders_backfill")
MAX_ATTEMPTS = 6
MAX_BACKOFF_SECONDS = 3600
TERMINAL = ("done", "dead", "unavailable_from_public_api")

# Revisions of work-item versions: finished states outrank any retry, and the three
# terminal states are the three highest unsigned 64-bit values.
REVISION_DONE = 2**64 - 1
REVISION_DEAD = 2**64 - 2
REVISION_UNAVAILABLE = 2**64 - 3

KEY_COLUMNS = SCOPE + ["kind", "key"]


def _key_rows(df: DataFrame, kind: Column | str, key: Column) -> DataFrame:
    k = F.lit(kind) if isinstance(kind, str) else kind
    return df.select(*SCOPE, k.alias("kind"), F.lower(key).alias("key"))


def _distinct_keys(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("key").isNotNull() & (F.col("key") != "")).distinct()


def keys_from_events(decoded: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The lookups each decoded event implies (Interaction implies none), once for each value of
    the columns to ``carry``."""
    name = F.col("event_name")

    def arg(path: str) -> Column:
        return F.get_json_object("args", path)

    tx = F.col("transaction_hash")

    def pair(kind: str, key: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"))

    pairs = (
        F.when(
            name == "Trade",
            F.array(
                pair("order_uid", arg("$.orderUid")),
                pair("owner", arg("$.owner")),
                pair("tx_hash", tx),
                pair("token", arg("$.sellToken")),
                pair("token", arg("$.buyToken")),
            ),
        )
        .when(name == "Settlement", F.array(pair("tx_hash", tx), pair("tx_competition", tx)))
        .when(
            name.isin("OrderInvalidated", "PreSignature"),
            F.array(pair("order_uid", arg("$.orderUid")), pair("owner", arg("$.owner"))),
        )
        .when(name.isin("OrderInvalidation", "OrderRefund"), F.array(pair("order_uid", arg("$.orderUid"))))
        .when(
            name == "OrderPlacement",
            F.array(
                pair("tx_hash", tx),
                pair("owner", arg("$.sender")),
                pair("token", F.coalesce(arg("$.order.sellToken"), arg("$.order['0']"))),
                pair("token", F.coalesce(arg("$.order.buyToken"), arg("$.order['1']"))),
                pair("app_data", F.coalesce(arg("$.order.appData"), arg("$.order['6']"))),
            ),
        )
        .when(
            name.isin("ConditionalOrderCreated", "MerkleRootSet", "SwapGuardSet"),
            F.array(pair("owner", arg("$.owner"))),
        )
    )
    rows = decoded.select(*SCOPE, *carry, F.inline(pairs))
    return _distinct_keys([rows.withColumn("key", F.lower("key"))])


def passing_sights(sights: DataFrame, hours: int = 24) -> DataFrame:
    """The sights (scope, kind, key, seen_at) that pass a window: the first of each key, then each
    first one at least ``hours`` after the last that passed.

    Every sight points to the first one that could pass after it. The chain from a key's first sight
    is then followed in steps that double each round, so a thousand sights of a key that pass take
    ten rounds, and no key's sights are ever gathered in one row. Keys are long texts, so they are
    numbered first, and only keys seen over more than one window are followed at all.
    """
    window = hours * 3_600_000_000
    keys = sights.groupBy(*KEY_COLUMNS).agg(F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
    keys = fixed(keys.withColumn("id", F.monotonically_increasing_id()))
    lasting = keys.where(F.unix_micros("last") - F.unix_micros("first") >= window)
    seen = fixed(sights.join(lasting.select(*KEY_COLUMNS, "id"), KEY_COLUMNS).select(*SCOPE, F.col("id").alias("token"), "seen_at"))
    # The next sight is the latest known "price" when time runs backwards.
    micros = F.unix_micros("seen_at")
    known = seen.select(*SCOPE, "token", F.timestamp_micros(-micros).alias("observed_at"), micros.cast("double").alias("price"))
    wanted = seen.select(*SCOPE, "token", "seen_at", F.timestamp_micros(-micros - window).alias("at"))
    following = F.timestamp_micros(F.col("price").cast("long")).alias("next")
    jumps = fixed(with_price_as_of(wanted, known).where("price is not null").select(F.col("token").alias("id"), "seen_at", following))
    reached = lasting.select("id", F.col("first").alias("seen_at"))
    later = reached.limit(0)
    while True:
        steps = fixed(reached.join(jumps, ["id", "seen_at"]).select("id", "seen_at", "next"))
        if steps.isEmpty():
            break
        later = later.unionByName(steps.select("id", F.col("next").alias("seen_at")))
        # Where a jump of this length leads nowhere, one of twice the length does not either.
        reached = steps.select("id", F.explode(F.array("seen_at", "next")).alias("seen_at"))
        onward = jumps.select("id", F.col("seen_at").alias("next"), F.col("next").alias("after"))
        jumps = fixed(jumps.join(onward, ["id", "next"]).select("id", "seen_at", F.col("after").alias("next")))
    first = keys.select(*KEY_COLUMNS, F.col("first").alias("seen_at"))
    return first.unionByName(later.join(lasting, "id").select(*KEY_COLUMNS, "seen_at"))


def keys_from_documents(orders: DataFrame, auction_orders: DataFrame) -> DataFrame:
    """Lookups implied by order documents (uid, owner, tokens, 32-byte app data) and by
    the order uids listed in auctions."""
    return _distinct_keys(
        [
            _key_rows(orders, "order_uid", F.col("order_uid")),
            _key_rows(orders, "owner", F.col("owner")),
            _key_rows(orders, "token", F.col("sell_token")),
            _key_rows(orders, "token", F.col("buy_token")),
            _key_rows(orders.where(F.length("app_data_hash") == 66), "app_data", F.col("app_data_hash")),
            _key_rows(auction_orders, "order_uid", F.col("order_uid")),
        ]
    )


def with_work_id(keys: DataFrame) -> DataFrame:
    return keys.withColumn(
        "work_id", scoped_key_id(F.col("environment"), F.col("chain_id"), F.col("kind"), F.col("key"))
    )


def enrichment_outcomes(attempts: DataFrame) -> DataFrame:
    """Each attempted key labelled from its latest attempt: ``done``,
    ``unavailable_from_public_api`` (a competition the public API does not have),
    ``dead`` after six failed attempts, else ``pending`` with its next due time."""
    rows = attempts.dropDuplicates().select(
        *SCOPE, "kind", F.lower("key").alias("key"), "observed_at", "attempt", "outcome", "error"
    )
    key_w = Window.partitionBy(*KEY_COLUMNS)
    counted = rows.withColumn("attempts", F.count_if(F.col("outcome") == "error").over(key_w).cast("int"))
    latest = latest_by_key(
        counted,
        KEY_COLUMNS,
        [F.col("observed_at").desc(), F.col("attempt").desc(), F.col("outcome").asc(), F.col("error").desc()],
    )
    outcome = F.col("outcome")
    status = (
        F.when(outcome == "ok", F.lit("done"))
        .when((outcome == "not_found") & (F.col("kind") == "tx_competition"), F.lit("unavailable_from_public_api"))
        .when(outcome == "not_found", F.lit("done"))
        .when(F.col("attempts") >= MAX_ATTEMPTS, F.lit("dead"))
        .otherwise(F.lit("pending"))
    )
    backoff = F.least(F.pow(F.lit(2), F.col("attempts")), F.lit(MAX_BACKOFF_SECONDS)).cast("int")
    out = with_work_id(latest).select(
        "work_id",
        *SCOPE,
        "kind",
        "key",
        status.alias("status"),
        "attempts",
        "observed_at",
        "error",
    )
    return out.withColumn(
        "next_attempt_at",
        F.when(F.col("status") == "pending", F.timestamp_add("SECOND", backoff, F.col("observed_at"))),
    )


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """One dead-letter row per key that failed its last allowed attempt."""
    return outcomes.where(F.col("status") == "dead").select(
        "work_id", *SCOPE, "kind", "key", "attempts", "error", F.col("observed_at").alias("failed_at")
    )


def _u64(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(20,0)")


def revision(status: Column, attempts: Column) -> Column:
    """Rank of a work-item version: new 0, retry 10a+2, then the terminal states."""
    return (
        F.when(status == "done", _u64(REVISION_DONE))
        .when(status == "dead", _u64(REVISION_DEAD))
        .when(status == "unavailable_from_public_api", _u64(REVISION_UNAVAILABLE))
        .when(attempts > 0, (attempts * 10 + 2).cast("decimal(20,0)"))
        .otherwise(F.lit(0))
        .cast("decimal(20,0)")
    )


def new_key_versions(keys: DataFrame) -> DataFrame:
    """First versions (``pending``, revision 0) of newly discovered keys."""
    return with_work_id(keys).select(
        "work_id",
        *SCOPE,
        "kind",
        "key",
        F.lit("pending").alias("status"),
        F.lit(0).alias("attempts"),
        revision(F.lit("pending"), F.lit(0)).alias("revision"),
    )


def work_versions(keys: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Versions to append for discovered keys and attempt outcomes."""
    new = with_work_id(keys).select(
        "work_id", *SCOPE, "kind", "key", F.lit("pending").alias("status"), F.lit(0).alias("attempts")
    )
    seen = outcomes.select("work_id", *SCOPE, "kind", "key", "status", "attempts")
    both = new.unionByName(seen)
    return both.withColumn("revision", revision(F.col("status"), F.col("attempts")))


def work_item_history(attempts: DataFrame) -> DataFrame:
    """One row per key and revision: its first version, then one for each attempt.

    Of attempts with the same revision the latest stays. ``is_current`` marks a key's
    highest revision, so a finished key stays finished whatever is logged later.
    """
    rows = with_work_id(attempts.select(
        *SCOPE, "kind", F.lower("key").alias("key"), F.coalesce("attempt", F.lit(0)).cast("int").alias("attempts"),
        F.coalesce("error", F.lit("")).alias("error"), "outcome", "observed_at",
    ))
    outcome, retry = F.col("outcome"), F.col("status") == "pending"
    status = (
        F.when((outcome == "not_found") & (F.col("kind") == "tx_competition"), F.lit("unavailable_from_public_api"))
        .when(outcome.isin("ok", "not_found"), F.lit("done"))
        .when((outcome == "error") & (F.col("attempts") >= MAX_ATTEMPTS), F.lit("dead"))
        .otherwise(F.lit("pending"))
    )
    wait = F.least(F.pow(F.lit(2), F.col("attempts")), F.lit(MAX_BACKOFF_SECONDS)).cast("int")
    tried = rows.withColumn("status", status).withColumns({
        "revision": F.when(retry, (F.col("attempts") * 10 + 2).cast("decimal(20,0)")).otherwise(
            revision(F.col("status"), F.col("attempts"))
        ),
        "next_attempt_at": F.when(retry, F.timestamp_add("SECOND", wait, F.col("observed_at"))),
    }).drop("outcome")
    tried = latest_by_key(
        tried, ["work_id", "revision"], [F.col("observed_at").desc(), F.col("attempts").desc(), F.col("error").desc()]
    )
    first = new_key_versions(rows.select(*KEY_COLUMNS).distinct()).withColumn("error", F.lit(""))
    versions = tried.unionByName(first, allowMissingColumns=True)
    highest = F.max("revision").over(Window.partitionBy("work_id"))
    return versions.select(
        "work_id", "revision", *KEY_COLUMNS, "status", "attempts", "error", "next_attempt_at",
        (F.col("revision") == highest).alias("is_current"), "observed_at",
    )


def current_work(versions: DataFrame) -> DataFrame:
    """The highest-revision version of every work item."""
    latest = latest_by_key(versions, ["work_id"], [F.col("revision").desc(), F.col("status").desc()])
    return latest.select("work_id", *SCOPE, "kind", "key", "status", F.col("attempts").cast("int").alias("attempts"))


def enrichment_backlog(outcomes: DataFrame, as_of: datetime, include_backfill: bool = False) -> DataFrame:
    """Pending keys due at ``as_of``, oldest due first."""
    due = outcomes.where((F.col("status") == "pending") & (F.col("next_attempt_at") <= F.lit(as_of)))
    if not include_backfill:
        due = due.where(~F.col("kind").isin(*BACKFILL_KINDS))
    return due.select("work_id", *SCOPE, "kind", "key", "next_attempt_at").orderBy("next_attempt_at", "work_id")


def expire_finished_keys(outcomes: DataFrame, cutoff: datetime) -> DataFrame:
    """Keys whose terminal state is older than ``cutoff``; all their versions go."""
    return outcomes.where(F.col("status").isin(*TERMINAL) & (F.col("observed_at") < F.lit(cutoff))).select(
        "work_id", *SCOPE, "kind", "status", F.col("observed_at").alias("finished_at")
    )


def backfill_progress(outcomes: DataFrame) -> DataFrame:
    """Backfill keys counted by kind and status, with the outstanding (pending) count."""
    counts = outcomes.where(F.col("kind").isin(*BACKFILL_KINDS)).groupBy(*SCOPE, "kind", "status").agg(
        F.count(F.lit(1)).alias("items")
    )
    return counts.withColumn(
        "outstanding", F.when(F.col("status") == "pending", F.col("items")).otherwise(F.lit(0).cast("bigint"))
    )
