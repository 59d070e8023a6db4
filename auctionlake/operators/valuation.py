"""What traders supplied to each other, what tokens were worth, and which apps brought the orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.functions import amounts as A
from auctionlake.operators.market import ORDER, price_observations, seconds_to_fill, with_price_as_of
from auctionlake.operators.versions import latest_by_key
from auctionlake.session import fixed
from auctionlake.sources.tables import SCOPE

TOKEN_DAY = SCOPE + ["day", "token"]


def settlement_netting(committed_trades: DataFrame) -> DataFrame:
    """Per settlement and token: how much its traders paid in and took out.

    ``matched`` is the part they supplied to each other; ``outside`` what others had to add, or
    took if negative. A contract trade found in several blocks counts in the highest. A trade of a
    token for itself counts on both sides, as one order.
    """
    trades = latest_by_key(
        committed_trades, SCOPE + ["transaction_hash", "log_index"], [F.col("block_number").desc(), F.col("block_hash").desc()]
    )
    side = lambda token, paid_in, paid_out: F.struct(
        F.col(token).alias("token"), paid_in.cast("string").alias("paid_in"), paid_out.cast("string").alias("paid_out")
    )
    sides = F.array(side("sell_token", F.col("sell_amount"), F.lit(None)), side("buy_token", F.lit(None), F.col("buy_amount")))
    rows = trades.select(*SCOPE, F.col("transaction_hash").alias("tx_hash"), "order_uid", F.inline(sides))
    paid = {name: [f"{name}_{i}" for i in range(A.PIECES)] for name in ("paid_in", "paid_out")}
    sums = [F.sum(piece).alias(p) for name, parts in paid.items() for p, piece in zip(parts, A.pieces(name), strict=True)]
    totals = rows.groupBy(*SCOPE, "tx_hash", "token").agg(F.countDistinct("order_uid").alias("orders"), *sums)
    paid_in, paid_out = ([F.col(p) for p in parts] for parts in paid.values())
    added = A.pieces_are_positive([b - a for a, b in zip(paid_in, paid_out, strict=True)])
    return totals.select(
        *SCOPE, "tx_hash", "token", "orders", A.pieces_to_digits(paid_in).alias("paid_in"), A.pieces_to_digits(paid_out).alias("paid_out"), added.alias("added"),
        A.pieces_to_digits([F.when(added, b - a).otherwise(a - b) for a, b in zip(paid_in, paid_out, strict=True)]).alias("gap"),
    ).select(
        *SCOPE, "tx_hash", "token", "orders", "paid_in", "paid_out",
        F.when(F.col("added"), F.col("paid_in")).otherwise(F.col("paid_out")).alias("matched"),
        F.when(F.col("added") | (F.col("gap") == "0"), F.col("gap")).otherwise(F.concat(F.lit("-"), "gap")).alias("outside"),
    )


def _usable(price: Column) -> Column:
    return (price > 0) & (price < float("inf"))


def token_price_history(trades: DataFrame, responses: DataFrame) -> DataFrame:
    """A native price for each scope, UTC day and token that has one.

    ``level`` 0 is the day's last reported price. A token without one gets the average at which it
    traded that day against tokens that have a price, one level after another, until no token
    gains any; ``trades`` counts what the price rests on.

    Trades are first summed per day and pair of tokens, so each level joins only those sums; there
    are as many levels as steps from a reported price to the farthest token.
    """
    known = price_observations(responses).groupBy(*SCOPE, F.to_date("observed_at").alias("day"), "token").agg(
        F.max_by("price", "observed_at").alias("price")
    )
    known = fixed(known.select(*TOKEN_DAY, F.lit(0).alias("level"), "price", F.lit(0).cast("long").alias("trades")))

    side = lambda own, other: F.struct(
        F.lower(f"{own}_token").alias("token"), F.col(f"{own}_amount").alias("amount"),
        F.lower(f"{other}_token").alias("other"), F.col(f"{other}_amount").alias("other_amount"),
    )
    usable = "block_timestamp is not null and lower(sell_token) != lower(buy_token) and sell_amount != '0' and buy_amount != '0'"
    sides = trades.where(usable).select(
        *SCOPE, F.to_date("block_timestamp").alias("day"), F.inline(F.array(side("sell", "buy"), side("buy", "sell")))
    )
    open_pairs = sides.groupBy(*TOKEN_DAY, "other").agg(
        A.exact_sum("amount").cast("double").alias("amount"), A.exact_sum("other_amount").cast("double").alias("other_amount"), F.count(F.lit(1)).alias("trades")
    )
    open_pairs = fixed(open_pairs.join(known, TOKEN_DAY, "left_anti"))
    level = 0
    while True:
        level += 1
        worth = known.select(*SCOPE, "day", F.col("token").alias("other"), F.col("price").alias("other_price"))
        gained = open_pairs.join(worth, SCOPE + ["day", "other"]).groupBy(*TOKEN_DAY).agg(
            F.lit(level).alias("level"),
            F.try_divide(F.sum(F.col("other_amount") * F.col("other_price")), F.sum("amount")).alias("price"),
            F.sum("trades").alias("trades"),
        )
        gained = fixed(gained.where(_usable(F.col("price"))))
        if gained.isEmpty():
            return known
        known = known.unionByName(gained)
        open_pairs = open_pairs.join(gained, TOKEN_DAY, "left_anti")


def app_codes(app_data: DataFrame) -> DataFrame:
    """(scope, app_data_hash, app_code) of the documents whose top-level ``appCode`` is a text."""
    code = F.from_json("full_app_data", "appCode variant")["appCode"]
    rows = app_data.select(*SCOPE, "app_data_hash", code.alias("code")).where(F.schema_of_variant("code") == "STRING")
    return rows.select(*SCOPE, "app_data_hash", F.try_variant_get("code", "$", "string").alias("app_code"))


def app_report(orders: DataFrame, app_data: DataFrame, trades: DataFrame, responses: DataFrame) -> DataFrame:
    """What each app brought: its orders, their owners, fills, speed and value traded.

    ``volume`` is in native currency at the prices known when each trade happened; trades without
    a time or price add 0. Orders that name no app are under the empty code.
    """
    dated = trades.where("block_timestamp is not null").select(
        *ORDER, F.lower("sell_token").alias("token"), F.col("block_timestamp").alias("at"), F.col("sell_amount").cast("double").alias("amount")
    )
    worth = with_price_as_of(dated, price_observations(responses)).groupBy(*ORDER).agg(F.sum(F.col("amount") * F.col("price")).alias("volume"))
    filled = trades.groupBy(*ORDER).agg(F.count(F.lit(1)).alias("trades"), F.min("block_timestamp").alias("first_trade_at"))
    rows = (
        orders.select(*ORDER, "owner", "creation_date", F.lower("app_data_hash").alias("app_data_hash"))
        .join(app_codes(app_data), SCOPE + ["app_data_hash"], "left")
        .join(filled, ORDER, "left")
        .join(worth, ORDER, "left")
        .withColumn("seconds", seconds_to_fill())
    )
    return rows.groupBy(*SCOPE, F.coalesce("app_code", F.lit("")).alias("app_code")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("owner").alias("owners"), F.count("trades").alias("filled_orders"),
        F.coalesce(F.sum("trades"), F.lit(0).cast("long")).alias("trades"), F.median("seconds").alias("median_fill_seconds"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    )
