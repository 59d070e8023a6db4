"""Hourly price candles per token pair, kept right while trades come late and blocks are replaced.

Headers and logs arrive as two streams, in any order. Each batch is stored, then the hours it may
have changed are found and their candles computed anew from the stored trades: hours of the
batch's blocks, of blocks that became final, and of other blocks that hold the same trades. An
hour is replaced as a whole. Its new candles are written first and count only once a row in
``candle_hours`` names their write, so a stopped batch leaves the old ones in force and can run
again.
"""

from __future__ import annotations

import uuid
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auctionlake.functions import amounts as A
from auctionlake.operators import chain_state as CS
from auctionlake.operators import decode as DE
from auctionlake.operators.joins import small
from auctionlake.operators.versions import latest_by_key
from auctionlake.plans.ingest import ChainIngest
from auctionlake.plans.lake import Lake
from auctionlake.session import fixed
from auctionlake.sources import rpc as RPC
from auctionlake.sources.tables import SCOPE, read_table
from auctionlake.streaming.jobs import MAX_FILES, start_stream, table_stream

HEIGHT = SCOPE + ["block_number"]
HOUR = SCOPE + ["hour"]
TRADE = SCOPE + ["transaction_hash", "log_index", "order_uid"]
TRADE_COLUMNS = [*TRADE, "block_number", "block_hash", "sell_token", "buy_token", "sell_amount", "buy_amount", "observed_at"]
WRITES = "environment string, chain_id long, hour timestamp, version long, write string"


def candles(trades: DataFrame) -> DataFrame:
    """Candles of ``trades``, which have an ``hour``. Prices are quote over base amounts, the lesser
    token address being the base; trades of nothing or of a token for itself are left out."""
    selling = F.col("sell_token") < F.col("buy_token")
    side = lambda a, b: F.when(selling, F.col(a)).otherwise(F.col(b))
    rows = trades.where("sell_amount != '0' and buy_amount != '0' and sell_token != buy_token").select(
        *HOUR,
        side("sell_token", "buy_token").alias("base_token"), side("buy_token", "sell_token").alias("quote_token"),
        side("sell_amount", "buy_amount").alias("base"), side("buy_amount", "sell_amount").alias("quote"),
        F.struct("block_number", "log_index", "transaction_hash", "order_uid").alias("place"),
    ).withColumn("price", F.col("quote").cast("double") / F.col("base").cast("double"))
    return rows.groupBy(*HOUR, "base_token", "quote_token").agg(
        F.min_by("price", "place").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "place").alias("close"), F.count(F.lit(1)).alias("trades"),
        A.exact_sum("base").alias("base_volume"), A.exact_sum("quote").alias("quote_volume"),
    )


class CandleJob:
    """Both streams' batches, and the tables they share in ``lake``."""

    def __init__(self, spark: SparkSession, lake: Lake, deployments: DataFrame, raw_headers: DataFrame, raw_logs: DataFrame) -> None:
        self.spark, self.lake, self.deployments = spark, lake, deployments
        self.ingest = ChainIngest(spark, lake)
        self.header_like = RPC.land_block_headers(raw_headers.limit(0)).accepted
        self.trade_like = self._trades(raw_logs.limit(0))
        self.turn = Lock()

    def _trades(self, raw_logs: DataFrame) -> DataFrame:
        decoded = self.ingest.decode(self.deployments, RPC.land_rpc_logs(raw_logs).accepted, self.header_like.limit(0))
        return DE.extract_trades(decoded).accepted.select(*TRADE_COLUMNS)

    def headers(self) -> DataFrame:
        return self.lake.read("chain_blocks", self.header_like)

    def take_headers(self, raw: DataFrame, batch_id: int) -> None:
        """Store headers, then refresh their hours and those of blocks that became final."""
        with self.turn:
            final = small(fixed(CS.safe_heads(self.deployments, self.headers()).select(*SCOPE, F.col("safe_block").alias("before"))))
            changed = RPC.land_block_headers(raw).accepted.select(*HEIGHT)
            self.ingest.land_headers(raw)
            now = small(CS.safe_heads(self.deployments, self.headers()).select(*SCOPE, "safe_block"))
            settled = self.headers().join(now, SCOPE).join(final, SCOPE).where(
                (F.col("block_number") <= F.col("safe_block")) & (F.col("block_number") > F.coalesce("before", F.lit(-1)))
            )
            self.refresh(changed.unionByName(settled.select(*HEIGHT)))

    def take_logs(self, raw: DataFrame, batch_id: int) -> None:
        """Store the trades of a batch of logs, then refresh their hours."""
        with self.turn:
            trades = fixed(self._trades(raw))
            self.lake.append_new("traded", trades)
            self.refresh(trades.select(*HEIGHT))

    def refresh(self, heights: DataFrame) -> None:
        """Compute the candles of every hour anew that blocks at ``heights`` may have a part in."""
        trades = latest_by_key(
            self.lake.read("traded", self.trade_like), [*TRADE, "block_number", "block_hash"], [F.col("observed_at").desc()]
        )
        # A trade counts in its highest block, so a change there also touches its other blocks.
        moved = trades.join(heights.distinct(), HEIGHT, "left_semi").select(*TRADE).distinct()
        touched = trades.join(moved, TRADE, "left_semi").select(*HEIGHT).distinct()
        hour = F.date_trunc("hour", "block_timestamp").alias("hour")
        hours = fixed(self.headers().join(touched, HEIGHT, "left_semi").select(*SCOPE, hour).distinct())
        if hours.isEmpty():
            return
        final = small(CS.safe_heads(self.deployments, self.headers()).select(*SCOPE, "safe_block"))
        blocks = CS.current_block_headers(self.headers()).join(final, SCOPE).where("block_number <= safe_block")
        current = trades.join(blocks.select(*HEIGHT, "block_hash", hour), [*HEIGHT, "block_hash"])
        there = current.join(hours, HOUR, "left_semi").select(*TRADE).distinct()
        once = latest_by_key(current.join(there, TRADE, "left_semi"), TRADE, [F.col("block_number").desc()])
        write = uuid.uuid4().hex
        self.lake.append("candles", candles(once.join(hours, HOUR, "left_semi")).withColumn("write", F.lit(write)))
        known = self.lake.read("candle_hours", self.spark.createDataFrame([], WRITES))
        version = (known.agg(F.max("version")).first()[0] or 0) + 1
        self.lake.append("candle_hours", hours.select("*", F.lit(version).cast("long").alias("version"), F.lit(write).alias("write")))

    def result(self) -> DataFrame:
        """The candles in force."""
        like = candles(self.trade_like.withColumn("hour", F.col("observed_at"))).withColumn("write", F.lit(""))
        writes = self.lake.read("candle_hours", self.spark.createDataFrame([], WRITES))
        latest = latest_by_key(writes, HOUR, [F.col("version").desc()]).select(*HOUR, "write")
        return self.lake.read("candles", like).join(latest, [*HOUR, "write"], "left_semi").drop("write")


def follow_candles(
    spark: SparkSession, data_dir: str, lake: Lake, every: str | None = None, max_files: int = MAX_FILES
) -> tuple[CandleJob, list[StreamingQuery]]:
    """Start both streams over ``data_dir``. With ``every``, such as "12 seconds", they go on taking in
    new files until stopped; otherwise they end when all that is there has been taken in."""
    tables = {name: read_table(spark, data_dir, name) for name in ("deployments", "block_headers", "rpc_logs")}
    job = CandleJob(spark, lake, tables["deployments"], tables["block_headers"], tables["rpc_logs"])
    takers = {"block_headers": job.take_headers, "rpc_logs": job.take_logs}
    return job, [start_stream(table_stream(spark, data_dir, name, max_files), lake, name, take, every) for name, take in takers.items()]


def pair_candles(spark: SparkSession, data_dir: str, lake: Lake, max_files: int = MAX_FILES) -> DataFrame:
    """Take in all headers and logs there are; returns the candles then in force."""
    job, streams = follow_candles(spark, data_dir, lake, max_files=max_files)
    for stream in streams:
        stream.awaitTermination()
    return job.result()
