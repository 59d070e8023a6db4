"""Candles on small invented trades, and as streams over the given tables in any order."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from auctionlake.catalog import Warehouse
from auctionlake.operators import chain_state as CS
from auctionlake.plans.lake import Lake
from auctionlake.streaming.candles import HEIGHT, TRADE, CandleJob, candles

HOUR = datetime(2025, 3, 1, 5, tzinfo=timezone.utc)
TRADES = (
    "environment string, chain_id long, hour timestamp, transaction_hash string, log_index int, order_uid string, block_number long, "
    "sell_token string, sell_amount string, buy_token string, buy_amount string"
)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_prices_volumes_and_order(spark):
    big = 2**256 - 1
    trades = [
        ("t2", 5, 2, "a", "4", "b", "2"), ("t1", 7, 2, "b", "9", "a", "3"), ("t0", 9, 1, "a", "1", "b", "1"), ("t3", 0, 3, "b", str(big), "a", str(big)),
        ("t4", 0, 9, "a", "0", "b", "5"), ("t5", 0, 9, "a", "5", "a", "5"), ("t6", 0, 1, "c", "2", "a", "1"),
    ]
    frame = spark.createDataFrame([("test", 1, HOUR, tx, log, "u", block, *terms) for tx, log, block, *terms in trades], TRADES)
    got = candles(frame).drop("environment", "chain_id", "hour")
    assert rows(got) == [("a", "b", 1.0, 3.0, 0.5, 1.0, 4, str(big + 8), str(big + 12)), ("a", "c", 2.0, 2.0, 2.0, 2.0, 1, "1", "2")]


def expected(w):
    """The candles of one pass over everything."""
    final = CS.safe_heads(w.tables.deployments, w.landed_headers.accepted).select("environment", "chain_id", "safe_block")
    blocks = w.current_headers.join(final, ["environment", "chain_id"]).where("block_number <= safe_block")
    trades = w.rpc_trades.drop("block_timestamp").join(blocks.select(*HEIGHT, "block_hash", "block_timestamp"), [*HEIGHT, "block_hash"])
    highest = trades.groupBy(*TRADE).agg(F.max("block_number").alias("block_number"))
    return candles(trades.join(highest, [*TRADE, "block_number"]).withColumn("hour", F.date_trunc("hour", "block_timestamp")))


def test_late_trades_replaced_blocks_and_replays_end_in_the_same_candles(spark, data_root, tmp_path):
    w = Warehouse.of(spark, os.path.join(data_root, "sf0.001"))
    t = w.tables
    job = CandleJob(spark, Lake(spark, str(tmp_path / "lake")), t.deployments, t.block_headers, t.rpc_logs)
    # Headers that replace others come last, and half the logs only after their hours have candles.
    seen = t.block_headers.groupBy("environment", "chain_id", "number").agg(F.min("observed_at").alias("first"))
    headers = t.block_headers.join(seen, ["environment", "chain_id", "number"]).withColumn("late", F.col("observed_at") > F.col("first")).drop("first")
    logs = t.rpc_logs.withColumn("late", F.pmod(F.xxhash64("transactionHash"), F.lit(2)) == 0)
    part = lambda df, late: df.where(F.col("late") == late).drop("late")
    job.take_headers(part(headers, False), 0)
    job.take_logs(part(logs, False), 0)
    before = rows(job.result())
    job.take_logs(part(logs, True), 1)
    job.take_headers(part(headers, True), 1)
    want = rows(expected(w))
    assert rows(job.result()) == want and want != before
    job.take_logs(part(logs, True), 1)
    assert rows(job.result()) == want
