"""Market reports: how orders were filled, what a day's trades were worth, how solvers compare,
and the order book at past times."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.functions import amounts as A
from auctionlake.operators.metadata import price_member
from auctionlake.functions import hexcols as H
from auctionlake.sources.tables import SCOPE

ORDER = SCOPE + ["order_uid"]
FILL = SCOPE + ["tx_hash", "order_uid"]
AUCTION = SCOPE + ["auction_id"]


def fills(canonical_trades: DataFrame) -> DataFrame:
    """Canonical trades, each once: the API often reports a trade without its place in the block,
    as log 0, and such a row gives way to any other of the same transaction and order."""
    rows = canonical_trades.withColumn("__rows", F.count(F.lit(1)).over(Window.partitionBy(*FILL)))
    return rows.where((F.col("source") != "api") | (F.col("log_index") != 0) | (F.col("__rows") == 1)).drop("__rows")


def seconds_to_fill() -> Column:
    """Whole seconds from ``creation_date`` to ``first_trade_at``, rounded down."""
    return F.floor((F.unix_micros("first_trade_at") - F.unix_micros("creation_date")) / 1_000_000).cast("long")


def order_execution(trades: DataFrame, orders: DataFrame, auction_orders: DataFrame) -> DataFrame:
    """One row per order with a trade: exact amounts, gain over the limit price, auctions that
    listed it and time to the first fill.

    ``surplus`` is what a sell order bought beyond its limit, rounded against the trader, or what a
    buy order sold less than it allowed; negative if worse than the limit, NULL for other kinds.
    """
    filled = trades.groupBy(*ORDER).agg(
        F.count(F.lit(1)).alias("trades"),
        A.exact_sum("sell_amount").alias("sold"),
        A.exact_sum("buy_amount").alias("bought"),
        F.min("block_timestamp").alias("first_trade_at"),
    )
    listed = auction_orders.select(*AUCTION, "order_uid").distinct().groupBy(*ORDER).agg(F.count(F.lit(1)).alias("auctions"))
    rows = orders.select(*ORDER, "kind", "sell_amount", "buy_amount", "creation_date").join(filled, ORDER).join(listed, ORDER, "left")
    at_least = A.ratio("sold", "buy_amount", "sell_amount", up=True)
    at_most = A.ratio("bought", "sell_amount", "buy_amount")
    return rows.select(
        *ORDER,
        "trades",
        "sold",
        "bought",
        F.when(F.col("kind") == "sell", A.minus("bought", at_least)).when(F.col("kind") == "buy", A.minus(at_most, "sold")).alias("surplus"),
        F.coalesce("auctions", F.lit(0).cast("long")).alias("auctions"),
        "first_trade_at",
        seconds_to_fill().alias("seconds_to_fill"),
    )


def price_observations(responses: DataFrame) -> DataFrame:
    """Native prices as numbers, one per (scope, token, observed_at), the greatest of equals;
    those that are not positive and finite are left out."""
    price = price_member(F.col("payload")).try_cast("double")
    rows = responses.where(F.col("endpoint") == "native_price").select(
        *SCOPE, H.with_prefix("source_key").alias("token"), "observed_at", price.alias("price")
    )
    usable = (F.col("price") > 0) & ~F.isnan("price") & (F.col("price") < float("inf"))
    return rows.where(usable).groupBy(*SCOPE, "token", "observed_at").agg(F.max("price").alias("price"))


def with_price_as_of(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """``rows`` (scope, token, at, others) with ``price``: the token's latest one observed at or
    before ``at``; NULL if there is none.

    Rows and prices meet by token and hour, so a token with a third of all trades is dealt over as
    many tasks as it has hours. Each hour starts from the last price of the hours before it; only
    one row per token and hour takes part in finding that.
    """
    hourly = SCOPE + ["token", "__hour"]
    rows = rows.withColumn("__hour", F.date_trunc("hour", "at"))
    prices = prices.withColumn("__hour", F.date_trunc("hour", "observed_at"))
    last = prices.groupBy(*hourly).agg(F.max_by("price", "observed_at").alias("last"))
    hours = last.unionByName(rows.select(*hourly, F.lit(None).cast("double").alias("last")).distinct())
    hours = hours.groupBy(*hourly).agg(F.max("last").alias("last"))
    before = Window.partitionBy(*SCOPE, "token").orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = hours.select(*hourly, F.last("last", ignorenulls=True).over(before).alias("price")).where("price is not null")
    own = F.struct(*[c for c in rows.columns if c not in hourly])
    nothing = F.lit(None).cast(rows.select(own.alias("own")).schema["own"].dataType)
    order = lambda at, kind: F.struct(at.alias("at"), F.lit(kind).alias("kind")).alias("__order")
    events = (
        opening.select(*hourly, order(F.col("__hour"), 0), "price", nothing.alias("own"))
        .unionByName(prices.select(*hourly, order(F.col("observed_at"), 1), "price", nothing.alias("own")))
        .unionByName(rows.select(*hourly, order(F.col("at"), 2), F.lit(None).cast("double").alias("price"), own.alias("own")))
    )
    so_far = Window.partitionBy(*hourly).orderBy("__order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    priced = events.withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("own is not null")
    return priced.select(*SCOPE, "token", "own.*", "price")


def daily_market_report(trades: DataFrame, protocol_fees: DataFrame, responses: DataFrame) -> DataFrame:
    """Trades, traders, volume and protocol fees of each scope and UTC day, in native currency at
    the prices known when each trade happened. Trades without a time are left out; what has no
    price yet adds 0 and is counted as ``unpriced_trades``."""
    dated = trades.where("block_timestamp is not null").withColumn("day", F.to_date("block_timestamp"))
    activity = dated.groupBy(*SCOPE, "day").agg(F.count(F.lit(1)).alias("trades"), F.countDistinct("owner").alias("traders"))
    times = dated.groupBy(*FILL).agg(F.min("block_timestamp").alias("at"))
    sold = dated.select(*SCOPE, F.lower("sell_token").alias("token"), F.col("block_timestamp").alias("at"), F.col("sell_amount").alias("amount"), F.lit(False).alias("fee"))
    fees = protocol_fees.join(times, FILL).select(*SCOPE, F.lower("token").alias("token"), "at", "amount", F.lit(True).alias("fee"))
    priced = with_price_as_of(sold.unionByName(fees), price_observations(responses)).withColumn("day", F.to_date("at"))
    value = F.coalesce(F.col("amount").cast("double") * F.col("price"), F.lit(0.0))
    worth = priced.groupBy(*SCOPE, "day").agg(
        F.sum(F.when(~F.col("fee"), value).otherwise(0.0)).alias("volume"),
        F.sum(F.when(F.col("fee"), value).otherwise(0.0)).alias("fees"),
        F.count_if(~F.col("fee") & F.col("price").isNull()).alias("unpriced_trades"),
    )
    return activity.join(worth, SCOPE + ["day"]).select(*SCOPE, "day", "trades", "traders", "volume", "fees", "unpriced_trades")


def solver_scoreboard(
    headers: DataFrame, solutions: DataFrame, transactions: DataFrame, settlements: DataFrame, trades: DataFrame
) -> DataFrame:
    """One row per scope and solver that entered or won an auction or settled on chain.

    ``unsettled_wins`` are wins of which no transaction was settled. ``margin`` adds up how far the
    solver's best score lay above the best of any other in the auctions it won; scores that are no
    whole numbers count as absent, and a win without a score of one's own adds 0.
    """
    solver = SCOPE + ["solver"]
    entered = solutions.where("solver != ''").select(*AUCTION, F.lower("solver").alias("solver"), A.canonical_amount("score").alias("score"))
    settled = transactions.join(settlements.select(*SCOPE, "tx_hash").distinct(), SCOPE + ["tx_hash"], "left_semi")
    settled = settled.select(*AUCTION).distinct().withColumn("settled", F.lit(True))
    # Digit strings of one length compare like their numbers.
    wins = headers.where("winner != ''").select(*AUCTION, F.lower("winner").alias("winner"))
    own, score = F.col("solver") == F.col("winner"), F.lpad("score", 78, "0")
    wins = wins.join(entered, AUCTION, "left").groupBy(*AUCTION, "winner").agg(
        F.max(F.when(own, score)).alias("best"), F.max(F.when(~own, score)).alias("next")
    ).join(settled, AUCTION, "left")
    delivered = settlements.select(*solver, "tx_hash").distinct().join(trades.select(*FILL).distinct(), SCOPE + ["tx_hash"])
    n = F.count(F.lit(1))
    parts = [
        entered.select(*AUCTION, "solver").distinct().groupBy(*solver).agg(n.alias("auctions")),
        wins.withColumnRenamed("winner", "solver").groupBy(*solver).agg(
            n.alias("wins"), F.count_if(F.col("settled").isNull()).alias("unsettled_wins"),
            A.exact_sum("best").alias("best"), A.exact_sum(F.when(F.col("best").isNotNull(), F.col("next"))).alias("next"),
        ),
        settlements.where("solver != ''").groupBy(*solver).agg(n.alias("settlements")),
        delivered.where("solver != ''").groupBy(*solver).agg(n.alias("trades")),
    ]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.join(part, solver, "full")
    zero = F.lit(0).cast("long")
    return whole.select(
        *solver, *[F.coalesce(c, zero).alias(c) for c in ("auctions", "wins", "unsettled_wins", "settlements", "trades")],
        A.minus(F.coalesce("best", F.lit("0")), F.coalesce("next", F.lit("0"))).alias("margin"),
    )


def order_ends(orders: DataFrame, snapshots: DataFrame, order_events: DataFrame) -> DataFrame:
    """When each order ended whatever was left of it: it expired, was first seen cancelled, or was
    invalidated on chain."""
    cancelled = snapshots.where("status = 'cancelled'").groupBy(*ORDER).agg(F.min("observed_at").alias("cancelled_at"))
    invalid = order_events.where(F.col("event_type").isin("OrderInvalidated", "OrderInvalidation"))
    invalid = invalid.groupBy(*ORDER).agg(F.min("event_timestamp").alias("invalidated_at"))
    return orders.join(cancelled, ORDER, "left").join(invalid, ORDER, "left").withColumn(
        "ended_at", F.least(F.timestamp_seconds("valid_to"), "cancelled_at", "invalidated_at")
    )


def order_book(orders: DataFrame, trades: DataFrame, first: date, last: date) -> DataFrame:
    """Open orders and what they had left to fill, per directed token pair, at each UTC midnight
    from ``first`` to ``last``.

    ``orders`` have an ``ended_at`` (see :func:`order_ends`). An order counts from its creation until
    it ends or is filled. Instead of meeting every midnight, it adds what it has left where it
    opens, and where a fill or its end changes that, takes it back; running sums per pair then give
    the book. An order has at most one row per midnight at which it changes.
    """
    n = (last - first).days + 1
    start = F.lit(first.isoformat()).cast("date").cast("timestamp")

    def midnight(time: Column) -> Column:
        """The number of the first midnight that is not before a time."""
        return F.ceil((F.unix_micros(time) - F.unix_micros(start)) / (86400 * 1_000_000)).cast("long")

    selling = F.col("kind") == "sell"
    opened = orders.where(F.col("kind").isin("sell", "buy")).select(
        *ORDER, "kind", "sell_token", "buy_token", F.when(selling, F.col("sell_amount")).otherwise(F.col("buy_amount")).alias("amount"),
        F.greatest(midnight(F.col("creation_date")), F.lit(0)).alias("opens"), F.least(midnight(F.col("ended_at")), F.lit(n)).alias("ends"),
    ).where("opens < ends")
    parts = [f"p{i}" for i in range(A.PIECES)]
    sums = lambda amount: [F.sum(piece).alias(p) for p, piece in zip(parts, A.pieces(amount), strict=True)]
    filled = trades.select(*ORDER, "sell_amount", "buy_amount", F.coalesce(midnight(F.col("block_timestamp")), F.lit(0)).alias("at"))
    filled = filled.join(opened.select(*ORDER, "kind", "opens", "ends"), ORDER).where("at < ends")
    filled = filled.groupBy(*ORDER, F.greatest("at", "opens").alias("at")).agg(*sums(F.when(selling, F.col("sell_amount")).otherwise(F.col("buy_amount"))))
    steps = opened.select(*ORDER, F.col("opens").alias("at"), *[F.lit(0).cast("decimal(38,0)").alias(p) for p in parts])
    steps = steps.unionByName(filled).groupBy(*ORDER, "at").agg(*[F.sum(p).cast("decimal(38,0)").alias(p) for p in parts])
    by_order = Window.partitionBy(*ORDER).orderBy("at")
    steps = steps.select(*ORDER, "at", F.lead("at").over(by_order).alias("until"), *[F.sum(p).over(by_order).cast("decimal(38,0)").alias(p) for p in parts])
    left = [piece - F.col(p) for p, piece in zip(parts, A.pieces("amount"), strict=True)]
    levels = steps.join(opened, ORDER).where(A.pieces_are_positive(left))
    pair = SCOPE + ["sell_token", "buy_token"]
    change = lambda at, sign: F.struct(at.alias("at"), F.lit(sign).alias("sign"))
    changes = levels.select(
        *pair, "kind", *[value.alias(p) for p, value in zip(parts, left, strict=True)],
        F.explode(F.array(change(F.col("at"), 1), change(F.coalesce("until", "ends"), -1))).alias("change"),
    )
    kinds = ("sell", "buy")
    totals = changes.groupBy(*pair, F.col("change.at").alias("at")).agg(
        F.sum("change.sign").alias("open_orders"),
        *[F.sum(F.when(F.col("kind") == kind, F.col(p) * F.col("change.sign")).otherwise(0)).cast("decimal(38,0)").alias(f"{kind}_{p}") for kind in kinds for p in parts],
    )
    so_far = Window.partitionBy(*pair).orderBy("at")
    running = [f"{kind}_{p}" for kind in kinds for p in parts]
    book = totals.select(
        *pair, "at", F.coalesce(F.lead("at").over(so_far), F.lit(n)).alias("until"), F.sum("open_orders").over(so_far).alias("open_orders"),
        *[F.sum(c).over(so_far).cast("decimal(38,0)").alias(c) for c in running],
    ).where("open_orders > 0 and at < until")
    return book.withColumn("at", F.explode(F.sequence("at", F.col("until") - 1))).select(
        *SCOPE, F.timestamp_seconds(F.unix_seconds(start) + F.col("at") * 86400).alias("book_time"), "sell_token", "buy_token", "open_orders",
        *[A.pieces_to_digits([F.col(f"{kind}_{p}") for p in parts]).alias(f"{kind}_left") for kind in kinds],
    )
