"""Solver competition documents to auction headers, solutions, settling transactions,
auction orders and auction prices.

A competition document went through several layouts: camelCase or snake_case ids,
solutions at the top or under ``competition``, one or many transaction hashes, a
scalar reference score or a per-solver map. Every layout is read with one all-text
schema and resolved with ordered fallbacks. Python-style ``a or b`` fallbacks skip
empty and zero values, not only missing ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.functions import hexcols as H
from auctionlake.functions.fingerprint import canonical_json
from auctionlake.functions.jsontext import array_elements, first_truthy, parse_object, truthy
from auctionlake.operators.versions import latest_by_key
from auctionlake.sources.tables import SCOPE

TOP_FIELDS = [
    "auctionId",
    "auction_id",
    "auctionStartBlock",
    "auction_start_block",
    "transactionHashes",
    "transaction_hashes",
    "transactionHash",
    "transaction_hash",
    "solutions",
    "competition",
    "referenceScore",
    "referenceScores",
    "winner",
    "winnerAddress",
    "auction",
]
SOLUTION_FIELDS = ["solverAddress", "solver", "score", "ranking", "isWinner", "txHash"]
AUCTION_KEY = SCOPE + ["auction_id"]

_HASH_RE = r"^0x[0-9a-f]{64}\z"


def _int_or_zero(text: Column) -> Column:
    t = F.trim(text)
    return F.coalesce(F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint")), F.lit(0).cast("bigint"))


def parse_competitions(docs: DataFrame) -> DataFrame:
    """One row per competition document with its members resolved:
    ``auction_id``, ``sols`` (position-tagged solutions), ``win`` (the winning
    solution's position, NULL when there are none), ``tx_hashes`` and the header
    fields."""
    top = parse_object("payload", TOP_FIELDS)
    parsed = docs.select(*SCOPE, "observed_at", "endpoint", "source_key", "payload", top.alias("p"))
    p = F.col("p")
    nested = parse_object(p.getField("competition"), ["solutions"]).getField("solutions")
    sols_text = first_truthy(p.getField("solutions"), nested)
    raw_sols = F.coalesce(array_elements(sols_text), F.array().cast("array<string>"))
    sols = F.transform(
        raw_sols,
        lambda s, i: F.struct(i.alias("idx"), parse_object(s, SOLUTION_FIELDS).alias("s")),
    )
    auction = parse_object(p.getField("auction"), ["block", "orders", "prices"])
    hashes_raw = first_truthy(p.getField("transactionHashes"), p.getField("transaction_hashes"))
    singular = first_truthy(p.getField("transactionHash"), p.getField("transaction_hash"))
    listed = F.when(
        F.trim(hashes_raw).startswith("["), F.coalesce(array_elements(hashes_raw), F.array().cast("array<string>"))
    ).when(hashes_raw.isNotNull(), F.array(hashes_raw))
    listed = F.coalesce(
        F.when(F.size(listed) > 0, listed),
        F.when(singular.isNotNull(), F.array(singular)),
        F.array().cast("array<string>"),
    )
    tx_hashes = F.array_distinct(
        F.filter(F.transform(listed, lambda h: F.lower(F.trim(h))), lambda h: F.coalesce(h.rlike(_HASH_RE), F.lit(False)))
    )
    out = parsed.select(
        *SCOPE,
        "observed_at",
        "endpoint",
        "source_key",
        "payload",
        "p",
        F.coalesce(
            F.trim(p.getField("auctionId")).try_cast("bigint"),
            F.trim(p.getField("auction_id")).try_cast("bigint"),
            F.lit(0).cast("bigint"),
        ).alias("auction_id"),
        sols.alias("sols"),
        auction.alias("auction"),
        tx_hashes.alias("tx_hashes"),
    )
    flagged = F.filter("sols", lambda x: truthy(F.coalesce(x["s"]["isWinner"], F.lit(""))))
    ranked = F.filter("sols", lambda x: F.coalesce(F.trim(x["s"]["ranking"]) == "1", F.lit(False)))
    win = F.coalesce(
        F.get(flagged, 0)["idx"], F.get(ranked, 0)["idx"], F.when(F.size("sols") > 0, F.size("sols") - 1)
    )
    return out.withColumn("win", win)


def _solver(s: Column) -> Column:
    raw = first_truthy(s.getField("solverAddress"), s.getField("solver"))
    return F.when(raw.isNotNull(), F.lower(raw))


def _winning() -> Column:
    return F.get(F.col("sols"), F.col("win"))["s"]


def select_winning_solution(parsed: DataFrame) -> DataFrame:
    """One row per document with at least one solution: the first flagged winner, else
    the first ranked 1, else the last listed."""
    w = _winning()
    return parsed.where(F.col("win").isNotNull()).select(
        *SCOPE,
        "auction_id",
        "observed_at",
        F.col("win").cast("int").alias("solution_index"),
        F.coalesce(_solver(w), F.lit("")).alias("winner"),
        F.coalesce(w.getField("score"), F.lit("")).alias("score"),
    )


def current_competitions(parsed: DataFrame) -> DataFrame:
    """The latest document per (scope, auction_id)."""
    return latest_by_key(
        parsed, AUCTION_KEY, [F.col("observed_at").desc(), F.col("source_key").desc(), F.col("payload").desc()]
    )


def normalize_competitions(current: DataFrame, source: str = "api") -> DataFrame:
    """One header per auction: winner, settling transaction, reference score, block."""
    p = F.col("p")
    w = _winning()
    winner_raw = F.coalesce(
        F.when(F.col("win").isNotNull(), _solver(w)),
        F.lower(first_truthy(p.getField("winner"), p.getField("winnerAddress"))),
        F.lit(""),
    )
    win_tx = F.lower(F.trim(w.getField("txHash")))
    tx = F.coalesce(
        F.when(F.col("win").isNotNull() & F.coalesce(win_tx.rlike(_HASH_RE), F.lit(False)), win_tx),
        F.get(F.col("tx_hashes"), 0),
        F.lit(""),
    )
    score = F.coalesce(p.getField("referenceScore"), canonical_json(p.getField("referenceScores")), F.lit(""))
    block = F.coalesce(
        first_truthy(
            p.getField("auctionStartBlock"), p.getField("auction_start_block"), F.col("auction").getField("block")
        ),
        F.lit("0"),
    )
    return current.select(
        *AUCTION_KEY,
        tx.alias("tx_hash"),
        winner_raw.alias("winner"),
        score.alias("reference_score"),
        _int_or_zero(block).alias("auction_block"),
        F.lit(source).alias("source"),
    )


def explode_competition_transactions(current: DataFrame) -> DataFrame:
    """One row per valid settling transaction, first-seen order, 0-based index."""
    return current.select(*AUCTION_KEY, F.posexplode("tx_hashes").alias("tx_index", "tx_hash")).select(
        *AUCTION_KEY, "tx_hash", F.col("tx_index").cast("int").alias("tx_index")
    )


def explode_solutions(current: DataFrame) -> DataFrame:
    """One row per listed solution with its ranking and winner flag."""
    rows = current.select(*AUCTION_KEY, "win", F.explode("sols").alias("x"))
    s = F.col("x")["s"]
    own_flag = F.trim(s.getField("isWinner"))
    tx = F.lower(F.trim(s.getField("txHash")))
    ranking = F.trim(s.getField("ranking"))
    return rows.select(
        *AUCTION_KEY,
        F.col("x")["idx"].cast("int").alias("solution_index"),
        F.coalesce(_solver(s), F.lit("")).alias("solver"),
        F.coalesce(s.getField("score"), F.lit("")).alias("score"),
        F.coalesce(
            F.when(ranking.rlike(r"^-?[0-9]{1,9}\z"), ranking.cast("int")), (F.col("x")["idx"] + 1).cast("int")
        ).alias("ranking"),
        F.when(own_flag.isNotNull(), truthy(own_flag))
        .otherwise(F.coalesce(F.col("x")["idx"] == F.col("win"), F.lit(False)))
        .alias("is_winner"),
        F.when(F.coalesce(tx.rlike(_HASH_RE), F.lit(False)), tx).otherwise(F.lit("")).alias("tx_hash"),
    )


def explode_auction_orders(current: DataFrame) -> DataFrame:
    """Distinct order uids listed in each auction, from bare uids or order objects."""
    rows = current.select(
        *AUCTION_KEY, F.explode(array_elements(F.col("auction").getField("orders"))).alias("e")
    ).where(F.col("e").isNotNull())
    e = F.trim(F.col("e"))
    obj = parse_object(e, ["uid", "orderUid"])
    raw = F.when(e.startswith("{"), first_truthy(obj.getField("uid"), obj.getField("orderUid"))).when(
        ~e.startswith("["), e
    )
    return (
        rows.select(*AUCTION_KEY, H.order_uid(raw).alias("order_uid"))
        .where(F.col("order_uid").isNotNull())
        .dropDuplicates(AUCTION_KEY + ["order_uid"])
    )


def explode_auction_prices(current: DataFrame) -> DataFrame:
    """One row per token price of each auction."""
    prices = F.from_json(F.col("auction").getField("prices"), "map<string,string>")
    return current.select(*AUCTION_KEY, F.explode(prices).alias("token_raw", "price")).select(
        *AUCTION_KEY, H.with_prefix("token_raw").alias("token"), F.trim("price").alias("price")
    )
