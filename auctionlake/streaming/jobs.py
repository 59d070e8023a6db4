"""Structured Streaming jobs over landed input folders.

Each job reads an input table as a file stream, and per micro-batch (``foreachBatch``)
runs the same transforms as the batch reports, appending to a lake. Stream progress
lives in a checkpoint folder inside the lake, so a restarted job resumes after the
last finished batch; the appends skip rows already written, so a batch that is
replayed after a crash adds nothing. Results are read from the lake, where versioned
tables resolve on read. ``availableNow`` processes what is there and stops, which is
how a backfill runs; a live job uses a processing-time trigger instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auctionlake.operators import competitions as CP
from auctionlake.operators import decode as DE
from auctionlake.operators import metadata as MD
from auctionlake.operators import orders as OR
from auctionlake.operators import registry as RG
from auctionlake.operators import work as WK
from auctionlake.operators.joins import BROADCAST_ROW_LIMIT
from auctionlake.plans.ingest import ChainIngest, _new_rows
from auctionlake.plans.lake import Lake
from auctionlake.session import fixed
from auctionlake.sources import rpc as RPC
from auctionlake.sources.tables import SCOPE, as_utc, read_table

MAX_FILES = 1000
DOC_IDENTITY = SCOPE + ["endpoint", "source_key", "observed_at", "payload"]


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = MAX_FILES) -> DataFrame:
    """A file stream over ``{data_dir}/{name}.parquet`` (one file or a folder of parts), at
    most ``max_files`` files a batch."""
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    # A glob keeps the table's parent folder as the stream's base path, so a single
    # file and a folder of parts are read the same way.
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(
        f"{data_dir}/{name}.parque[t]"
    )
    return as_utc(stream)


def start_stream(stream: DataFrame, lake: Lake, name: str, batch, every: str | None = None, mode: str = "append") -> StreamingQuery:
    """Process ``stream`` through ``batch(df, batch_id)``: what is available now, or, with
    ``every`` such as "12 seconds", also all that comes until the query is stopped."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(batch).option("checkpointLocation", lake.local_folder(f"stream-{name}"))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def run_available(stream: DataFrame, lake: Lake, name: str, batch) -> None:
    """Process everything available now through ``batch(df, batch_id)`` and stop."""
    start_stream(stream, lake, name, batch).awaitTermination()


def stream_ingest_logs(spark: SparkSession, data_dir: str, lake: Lake, max_files: int = MAX_FILES) -> DataFrame:
    """Headers, then logs, as streams; each log batch is landed and decoded as it comes.
    Checkpoints move once all logs available are in, so none is passed over. Returns the
    decoded events at or below the final checkpoint."""
    ingest = ChainIngest(spark, lake)
    deployments = read_table(spark, data_dir, "deployments")
    checkpoints = read_table(spark, data_dir, "checkpoints")
    header_like = RPC.land_block_headers(read_table(spark, data_dir, "block_headers")).accepted
    log_like = RPC.land_rpc_logs(read_table(spark, data_dir, "rpc_logs")).accepted

    def land_headers(df: DataFrame, batch_id: int) -> None:
        ingest.land_headers(df)

    def ingest_logs(df: DataFrame, batch_id: int) -> None:
        ingest.decode_batch(deployments, lake.read("chain_blocks", header_like), df)

    run_available(table_stream(spark, data_dir, "block_headers", max_files), lake, "headers", land_headers)
    run_available(table_stream(spark, data_dir, "rpc_logs", max_files), lake, "logs", ingest_logs)
    headers, logs = lake.read("chain_blocks", header_like), lake.read("raw_rpc_logs", log_like)
    ingest.commit(deployments, checkpoints, headers, logs, decoded_before=True)
    final = ingest.committed(checkpoints).select(*SCOPE, F.col("block_number").alias("__ckpt"))
    decoded = lake.read("decoded_events")
    return (
        decoded.select(
            F.col("environment").cast("string").alias("environment"),
            F.col("chain_id").cast("bigint").alias("chain_id"),
            "transaction_hash",
            "log_index",
            "block_hash",
            "block_number",
            "event_name",
        )
        .join(F.broadcast(final), SCOPE)
        .where(F.col("block_number") <= F.col("__ckpt"))
        .drop("__ckpt")
        .dropDuplicates(SCOPE + ["transaction_hash", "log_index", "block_hash"])
    )


def _append_batch(lake: Lake, table: str, rows: DataFrame, batch_id: int) -> None:
    """Append the rows of a batch, but for those that an earlier, stopped run of it wrote."""
    lake.append_new(table, rows.withColumn("batch_id", F.lit(batch_id)), where=F.col("batch_id") == batch_id)


def competition_table(lake: Lake, table: str) -> DataFrame:
    """A competition table as of now: of each auction the rows that the last batch with a document
    of it wrote. Every such batch wrote one header, so rows that a later document lacks go too."""
    headers = lake.read("solver_competitions")
    last = headers.groupBy(*CP.AUCTION_KEY).agg(F.max("batch_id").alias("batch_id"))
    return lake.read(table).join(last, [*CP.AUCTION_KEY, "batch_id"], "left_semi").drop("batch_id", "row_hash")


def store_competitions(lake: Lake, docs: DataFrame, batch_id: int) -> None:
    """Archive a batch of competition documents, write the tables of the auctions in it anew and
    register their order uids. Everything derives from the batch and each table skips what it has,
    so a batch that stopped half-way is completed when it comes again."""
    lake.append("competition_docs", _new_rows(lake, "competition_docs", docs, DOC_IDENTITY))
    _append_batch(lake, "raw_api_payloads", MD.archive_api_payloads(docs), batch_id)
    auctions = CP.parse_competitions(docs).select(*CP.AUCTION_KEY).distinct()
    landed = CP.parse_competitions(lake.read("competition_docs", docs.limit(0)))
    touched = fixed(CP.current_competitions(landed.join(auctions, CP.AUCTION_KEY, "left_semi")))
    orders = CP.explode_auction_orders(touched)
    for table, rows in (
        ("solver_competitions", CP.normalize_competitions(touched)),
        ("competition_solutions", CP.explode_solutions(touched)),
        ("competition_transactions", CP.explode_competition_transactions(touched)),
        ("auction_prices", CP.explode_auction_prices(touched)),
        ("auction_orders", orders),
    ):
        _append_batch(lake, table, rows, batch_id)
    keys = orders.select(*SCOPE, F.lit("order_uid").alias("kind"), F.col("order_uid").alias("key"))
    lake.append("work_items", _new_rows(lake, "work_items", WK.new_key_versions(keys), ["work_id", "revision"]))


def competition_stream(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Archive and normalize each new competition document and register its auction's
    order uids. Returns the auction headers then stored."""
    run_available(table_stream(spark, data_dir, "competition_docs"), lake, "competitions", partial(store_competitions, lake))
    return competition_table(lake, "solver_competitions").select(
        F.col("environment").cast("string").alias("environment"), F.col("chain_id").cast("long").alias("chain_id"), "auction_id", "tx_hash", "winner"
    )


ORDER_STATUS = SCOPE + ["order_uid", "raw_status"]


def latest_by_status(orders: DataFrame) -> DataFrame:
    """The latest snapshot of each order in each status it was seen in. On a stream this is state
    that Spark keeps: a batch reads its own snapshots only and gives the rows that it changes."""
    columns = [c for c in [*OR.ORDER_COLUMNS, "raw_status"] if c not in ORDER_STATUS]
    latest = F.max_by(F.struct(*columns), F.struct("observed_at", "source_updated_at", "status", "immutable_hash"))
    return orders.groupBy(*ORDER_STATUS).agg(latest.alias("order")).select(*ORDER_STATUS, "order.*")


def store_order_changes(lake: Lake, changed: DataFrame, batch_id: int) -> None:
    """Store the rows that a batch changed and their status events, once however often it runs."""
    changed = fixed(changed)
    _append_batch(lake, "order_states", changed, batch_id)
    _append_batch(lake, "order_events", OR.order_status_events(changed), batch_id)


def refresh_active_orders(spark: SparkSession, data_dir: str, lake: Lake, max_files: int = MAX_FILES) -> DataFrame:
    """Follow order snapshots: fresh ones replace the order's state and emit status events. Returns
    the orders whose state is then active."""
    stream = OR.normalize_orders(table_stream(spark, data_dir, "order_docs", max_files)).accepted
    start_stream(latest_by_status(stream), lake, "orders", partial(store_order_changes, lake), mode="update").awaitTermination()
    like = latest_by_status(OR.normalize_orders(read_table(spark, data_dir, "order_docs").limit(0)).accepted)
    return OR.active_orders(OR.current_orders(lake.read("order_states", like))).select(*SCOPE, "order_uid", "status")


def token_stream(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Extend the price series of tokens the order book knows, and write metadata for
    known tokens that lack it. Returns the price series."""
    orders = OR.current_orders(OR.normalize_orders(read_table(spark, data_dir, "order_docs")).accepted)
    known = (
        orders.select(*SCOPE, F.explode(F.array("sell_token", "buy_token")).alias("token"))
        .where(F.col("token") != "")
        .distinct()
    )
    calls = read_table(spark, data_dir, "token_calls")
    price_like = MD.snapshot_native_prices(read_table(spark, data_dir, "api_responses").limit(0))
    meta_like = MD.build_token_metadata(calls.limit(0))

    def batch(df: DataFrame, batch_id: int) -> None:
        prices = MD.snapshot_native_prices(df).join(known, SCOPE + ["token"], "left_semi")
        lake.append("native_prices", _new_rows(lake, "native_prices", prices, SCOPE + ["token", "observed_at"]))
        have = lake.read("token_metadata", meta_like).select(*SCOPE, "token")
        lacking = known.join(have, SCOPE + ["token"], "left_anti")
        fresh = MD.build_token_metadata(calls).join(lacking, SCOPE + ["token"], "left_semi")
        lake.append("token_metadata", fresh)

    run_available(table_stream(spark, data_dir, "api_responses"), lake, "prices", batch)
    return (
        lake.read("native_prices", price_like)
        .dropDuplicates(SCOPE + ["token", "observed_at"])
        .select(*SCOPE, "token", "observed_at", "native_price")
    )


def dedup_key_stream(spark: SparkSession, data_dir: str, lake: Lake, hours: int = 24) -> DataFrame:
    """Follow keys as lookups are tried and as logs name them, and return the sights that pass: a
    repeat within ``hours`` of the last sight that passed is held back. Sights are stored as they
    come and judged by their own times, so late rows and restarts lead to the same result."""
    registry = RG.Registry(spark, read_table(spark, data_dir, "deployments"))

    def attempted(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*SCOPE, "kind", F.lower("key").alias("key"), F.col("observed_at").alias("seen_at"))
        _append_batch(lake, "attempted_keys", rows.distinct(), batch_id)

    def logged(df: DataFrame) -> DataFrame:
        routed = DE.route_logs(RPC.land_rpc_logs(df).accepted, registry.events, registry.n_rows <= BROADCAST_ROW_LIMIT)
        found = DE.decode_args(routed, registry.specs).accepted.withColumnRenamed("observed_at", "seen_at")
        return WK.keys_from_events(found, carry=["seen_at"]).select(*SCOPE, "kind", "key", "seen_at")

    run_available(table_stream(spark, data_dir, "fetch_attempts"), lake, "keys", attempted)
    run_available(table_stream(spark, data_dir, "rpc_logs"), lake, "logged-keys", lambda df, n: _append_batch(lake, "logged_keys", logged(df), n))
    like = spark.createDataFrame([], "environment string, chain_id long, kind string, key string, seen_at timestamp")
    sights = lake.read("attempted_keys", like).unionByName(lake.read("logged_keys", like)).distinct()
    return WK.passing_sights(fixed(sights), hours)
