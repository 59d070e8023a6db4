"""Backfill planning: which traded orders the order book has not given us yet, how to
batch the lookups, and how lookups went.

Traded uids include orphaned trades (a trade later dropped by a reorg still names an
order worth fetching). Order uids embed their expiry in the last four bytes, which
orders the backlog newest-first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.functions.fingerprint import scoped_key_id
from auctionlake.operators.orders import order_objects, uid_valid_to
from auctionlake.operators.ranking import group_row_numbers
from auctionlake.session import fixed
from auctionlake.sources.tables import SCOPE

BATCH_SIZE = 128
PAGE_SIZE = 1000
MAX_PAGES = 20


def traded_uids(trades: DataFrame) -> DataFrame:
    """Distinct (scope, order_uid) over every trade row of every source."""
    return trades.select(*SCOPE, "order_uid").where(F.col("order_uid") != "").distinct()


def missing_traded_orders(trades: DataFrame, orders: DataFrame) -> DataFrame:
    """Traded uids with no known order, ranked per scope by expiry (newest first),
    then uid. ``orders`` may hold several versions of an order.

    Ranking reads its rows several times: the missing uids are found once and written down,
    so that trades and orders are not parsed anew each time."""
    missing = traded_uids(trades).join(orders.select(*SCOPE, "order_uid"), SCOPE + ["order_uid"], "left_anti")
    with_expiry = fixed(missing).withColumn("valid_to", uid_valid_to(F.col("order_uid")))
    ranked = group_row_numbers(with_expiry, SCOPE, [F.col("valid_to").desc(), F.col("order_uid").asc()])
    return ranked.select(*SCOPE, "order_uid", "valid_to", "rank")


def batch_missing_orders(missing: DataFrame, size: int = BATCH_SIZE, kind: str = "order_uids_batch") -> DataFrame:
    """Consecutive lookup batches of at most ``size`` uids in rank order. A batch's key
    is its uids sorted and comma-joined, so splitting the key gives them back."""
    batched = missing.withColumn("batch_index", F.floor((F.col("rank") - 1) / F.lit(size)).cast("bigint"))
    grouped = batched.groupBy(*SCOPE, "batch_index").agg(
        F.count(F.lit(1)).cast("int").alias("uids"),
        F.array_join(F.sort_array(F.collect_list("order_uid")), ",").alias("key"),
    )
    return grouped.select(
        *SCOPE,
        "batch_index",
        "uids",
        "key",
        F.concat(F.lit('{"uids":'), F.col("uids").cast("string"), F.lit("}")).alias("payload"),
        scoped_key_id(F.col("environment"), F.col("chain_id"), F.lit(kind), F.col("key")).alias("work_id"),
    )


def backfill_gap_summary(trades: DataFrame, current_orders: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Per scope: exact distinct traded uids, how many lack an order, the batches
    needed, and how many were skipped because the order is known."""
    known = current_orders.select(*SCOPE, "order_uid").withColumn("__known", F.lit(1))
    flagged = traded_uids(trades).join(known, SCOPE + ["order_uid"], "left")
    per_scope = flagged.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("traded"), F.count_if(F.col("__known").isNull()).alias("missing")
    )
    return per_scope.select(
        *SCOPE,
        "traded",
        "missing",
        F.ceil(F.col("missing") / F.lit(size)).cast("bigint").alias("batches"),
        F.greatest(F.col("traded") - F.col("missing"), F.lit(0).cast("bigint")).alias("skipped_existing"),
    )


def distinct_traders(current_trades: DataFrame, kind: str = "owner_orders_backfill") -> DataFrame:
    """Distinct non-empty owners of current trade versions, sorted, each a backfill key."""
    owners = (
        current_trades.select(*SCOPE, F.lower("owner").alias("owner"))
        .where(F.col("owner").isNotNull() & (F.col("owner") != ""))
        .distinct()
    )
    return owners.select(
        *SCOPE, "owner", scoped_key_id(F.col("environment"), F.col("chain_id"), F.lit(kind), F.col("owner")).alias("work_id")
    ).orderBy(*SCOPE, "owner")


def oldest_traded_orders(current_trades: DataFrame, n: int = 5) -> DataFrame:
    """Per scope, the ``n`` uids whose first trade is earliest. The row-number filter
    is planned as a partial top-``n`` before the shuffle, so each task sends at most
    ``n`` rows per scope."""
    first = (
        current_trades.where(F.col("block_timestamp").isNotNull())
        .groupBy(*SCOPE, "order_uid")
        .agg(F.min("block_timestamp").alias("first_seen"))
    )
    w = Window.partitionBy(*SCOPE).orderBy(F.col("first_seen").asc(), F.col("order_uid").asc())
    return first.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def requested_uids(attempts: DataFrame) -> DataFrame:
    """Distinct uids asked of the order book, from single and batched lookups."""
    rows = attempts.where(F.col("kind").isin("order_uid", "order_uids_batch"))
    return (
        rows.select(*SCOPE, F.explode(F.split(F.lower("key"), ",")).alias("order_uid"))
        .select(*SCOPE, F.trim("order_uid").alias("order_uid"))
        .where(F.col("order_uid") != "")
        .distinct()
    )


def lookup_hit_rate(attempts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per scope: requested uids, how many came back as orders, the rate (half-even,
    three places) and the sorted missing uids."""
    returned = orders.select(*SCOPE, "order_uid").distinct().withColumn("__found", F.lit(True))
    flagged = requested_uids(attempts).join(returned, SCOPE + ["order_uid"], "left")
    per_scope = flagged.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("__found").isNotNull()).alias("found"),
        F.sort_array(F.collect_list(F.when(F.col("__found").isNull(), F.col("order_uid")))).alias("missing_uids"),
    )
    return per_scope.select(
        *SCOPE,
        "requested",
        "found",
        (F.col("requested") - F.col("found")).alias("missing"),
        F.bround(F.col("found").cast("decimal(20,0)") / F.col("requested"), 3).cast("double").alias("hit_rate"),
        "missing_uids",
    )


def cap_orders_per_owner(docs: DataFrame, page: int = PAGE_SIZE, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per owner backfill: distinct orders up to ``max_pages`` pages of ``page``, the
    pages used, and whether the cap was reached."""
    objs = order_objects(docs.where(F.col("endpoint") == "account_orders"))
    uids = objs.select(*SCOPE, F.lower("source_key").alias("owner"), F.lower(F.col("o.uid")).alias("uid")).where(
        F.col("uid").isNotNull()
    )
    counted = uids.groupBy(*SCOPE, "owner").agg(F.count_distinct("uid").alias("__n"))
    orders = F.least(F.col("__n"), F.lit(page * max_pages)).cast("bigint")
    pages = F.greatest(F.ceil(orders / F.lit(page)), F.lit(1)).cast("int")
    return counted.select(
        *SCOPE, "owner", orders.alias("orders"), pages.alias("pages"), (pages == max_pages).alias("truncated")
    )
