"""Streaming jobs: restart between batches gives the batch result, nothing twice."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from auctionlake.operators import competitions as CP
from auctionlake.operators import orders as OR
from auctionlake.operators import work as WK
from auctionlake.plans.lake import Lake
from auctionlake.queries import events
from auctionlake.session import checkpoint_root
from auctionlake.streaming import jobs as SJ

T0 = dt.datetime(2025, 4, 1)
ENVELOPE = "environment string, chain_id bigint, observed_at timestamp, endpoint string, source_key string, payload string"


def order(i, status):
    owner = f"{i:040x}"
    uid = "0x" + f"{i:064x}" + owner + f"{1800000000:08x}"
    return {"uid": uid, "owner": "0x" + owner, "sellToken": "0x" + "22" * 20, "buyToken": "0x" + "33" * 20,
            "sellAmount": "1", "buyAmount": "2", "validTo": 1800000000, "kind": "sell", "partiallyFillable": False,
            "status": status}


def test_active_orders_stream_survives_restart(spark, tmp_path):
    checkpoint_root(spark)
    inputs = tmp_path / "in"
    table = inputs / "order_docs.parquet"
    first = [("p", 1, T0, "order", str(i), json.dumps(order(i, "open"))) for i in range(6)]
    second = [("p", 1, T0 + dt.timedelta(hours=1), "order", str(i), json.dumps(order(i, "fulfilled"))) for i in range(3)]
    spark.createDataFrame(first, ENVELOPE).coalesce(1).write.parquet(str(table))
    lake = Lake(spark, str(tmp_path / "lake"))
    after_first = {r["order_uid"] for r in SJ.refresh_active_orders(spark, str(inputs), lake).collect()}
    assert len(after_first) == 6
    # A second file arrives; the job is started again on the same lake and checkpoint.
    spark.createDataFrame(second, ENVELOPE).coalesce(1).write.mode("append").parquet(str(table))
    streamed = {(r["order_uid"], r["status"]) for r in SJ.refresh_active_orders(spark, str(inputs), lake).collect()}
    batch = OR.active_orders(OR.current_orders(OR.normalize_orders(spark.read.parquet(str(table))).accepted))
    assert streamed == {(r["order_uid"], r["status"]) for r in batch.collect()}
    assert len(streamed) == 3
    # Running again with nothing new changes nothing and appends no snapshot twice.
    again = {(r["order_uid"], r["status"]) for r in SJ.refresh_active_orders(spark, str(inputs), lake).collect()}
    assert again == streamed
    assert lake.read("order_states").count() == 9
    # Nor does a batch that runs again: its status events are stored once.
    events = lake.read("order_events").drop("batch_id", "row_hash")
    assert events.count() == events.distinct().count() == 9
    number = lake.read("order_states").agg(F.max("batch_id")).first()[0]
    changed = SJ.latest_by_status(OR.normalize_orders(spark.createDataFrame(second, ENVELOPE)).accepted)
    SJ.store_order_changes(lake, changed, number)
    assert (lake.read("order_states").count(), lake.read("order_events").count()) == (9, 9)


def test_competition_tables_follow_later_documents(spark, tmp_path):
    """Two invented auctions; a later document of the first names fewer orders and another winner."""
    uid = lambda i: order(i, "open")["uid"]
    a, b, tx = "0x" + "a" * 40, "0x" + "b" * 40, "0x" + "1" * 64
    body = lambda auction, winner, uids, **more: json.dumps({
        "auctionId": auction, "solutions": [{"solver": winner, "score": "5", "isWinner": True}], "auction": {"orders": uids, "prices": {a: "1"}}, **more
    })
    first = [("p", 1, T0, "competition:tx", tx, body(1, a, [uid(1), uid(2)], transactionHash=tx)), ("p", 1, T0, "competition:tx", tx, body(2, a, [uid(3)]))]
    second = [("p", 1, T0 + dt.timedelta(hours=1), "competition:tx", tx, body(1, b, [uid(2)]))]
    lake, batches = Lake(spark, str(tmp_path / "lake")), [spark.createDataFrame(rows, ENVELOPE) for rows in (first, second)]
    for number in (0, 1, 1):
        SJ.store_competitions(lake, batches[number], number)
    current = CP.current_competitions(CP.parse_competitions(batches[0].union(batches[1])))
    for table, want in (
        ("solver_competitions", CP.normalize_competitions(current)), ("competition_solutions", CP.explode_solutions(current)),
        ("competition_transactions", CP.explode_competition_transactions(current)), ("auction_prices", CP.explode_auction_prices(current)),
        ("auction_orders", CP.explode_auction_orders(current)),
    ):
        got = SJ.competition_table(lake, table).select(*want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), table
    assert {(r.auction_id, r.order_uid) for r in SJ.competition_table(lake, "auction_orders").collect()} == {(1, uid(2)), (2, uid(3))}


def test_sights_that_pass_equal_a_walk_in_order_of_time(spark):
    rng = random.Random(3)
    hours = {key: sorted({rng.randrange(0, span) / 4 for _ in range(n)}) for key, span, n in (("a", 9000, 800), ("b", 40, 9), ("c", 1000, 5), ("d", 1, 1), ("e", 480, 60))}
    hours["f"] = [0.0, 24.0, 47.75, 48.0]
    want = set()
    for key, times in hours.items():
        last = None
        for time in times:
            if last is None or time >= last + 24:
                want.add((key, T0 + dt.timedelta(hours=time)))
                last = time
    rows = [("p", 1, "owner", key, T0 + dt.timedelta(hours=time)) for key, times in hours.items() for time in times]
    got = WK.passing_sights(spark.createDataFrame(rows, "environment string, chain_id long, kind string, key string, seen_at timestamp"))
    assert sorted((r.key, r.seen_at) for r in got.collect()) == sorted(want)


def test_only_keys_seen_over_more_than_a_window_are_followed_and_by_number(spark, monkeypatch):
    """Sights without a key or time, made up for the test, never prolong a chain."""
    followed = []
    price_as_of = WK.with_price_as_of
    monkeypatch.setattr(WK, "with_price_as_of", lambda rows, prices: followed.append(rows) or price_as_of(rows, prices))
    at = lambda hours: None if hours is None else T0 + dt.timedelta(hours=hours)
    seen = {"short": [0, 5, 23.9], "long": [0, 23, 24, 47, 49], None: [0, 30], "timeless": [None], "partly": [None, 3]}
    rows = [("p", 1, "owner", key, at(hours)) for key, times in seen.items() for hours in times]
    got = WK.passing_sights(spark.createDataFrame(rows, "environment string, chain_id long, kind string, key string, seen_at timestamp"))
    assert {(r.key, r.seen_at) for r in got.collect()} == {
        ("short", at(0)), ("long", at(0)), ("long", at(24)), ("long", at(49)), (None, at(0)), ("timeless", None), ("partly", at(3)),
    } and got.count() == 7
    assert [name for name, kind in followed[0].dtypes if kind == "string"] == ["environment"]
    assert followed[0].count() == len(seen["long"])


def test_key_stream_counts_late_rows_at_their_own_time(spark, data_root, tmp_path):
    inputs, schema = tmp_path / "in", ("environment string, chain_id bigint, observed_at timestamp, kind string, key string, attempt int, outcome string, error string")
    for table in ("rpc_logs", "deployments"):
        rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        rows.limit(0 if table == "rpc_logs" else 1000).coalesce(1).write.parquet(f"{inputs}/{table}.parquet")
    row = lambda hours, key: ("p", 1, T0 + dt.timedelta(hours=hours), "owner", key, 1, "ok", "")
    lake = Lake(spark, str(tmp_path / "lake"))
    passed = []
    for batch in ([row(10, "0xAA"), row(40, "0xaa"), row(12, "0xaa")], [row(0, "0xaa"), row(25, "0xaA")]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{inputs}/fetch_attempts.parquet")
        out = SJ.dedup_key_stream(spark, str(inputs), lake).collect()
        passed.append(sorted((r.key, (r.seen_at - T0).total_seconds() / 3600) for r in out))
    assert passed == [[("0xaa", 10), ("0xaa", 40)], [("0xaa", 0), ("0xaa", 25)]]


def test_no_log_is_lost_between_files(spark, data_root, tmp_path):
    source, inputs, scope = f"{data_root}/sf0.001", tmp_path / "in", "environment = 'production' and chain_id = 1"
    for table in ("block_headers", "deployments", "checkpoints"):
        spark.read.parquet(f"{source}/{table}.parquet").where(scope).coalesce(1).write.parquet(f"{inputs}/{table}.parquet")
    logs = spark.read.parquet(f"{source}/rpc_logs.parquet").where(scope)
    # The same unreadable log, made up for the test, comes with every file.
    junk = logs.limit(1).withColumn("blockNumber", F.lit("junk"))
    lake = Lake(spark, f"{tmp_path}/lake")
    half = F.crc32(F.col("blockNumber").cast("binary")) % 2
    for part in (1, 0):  # each file is a batch, and both hold low and high blocks
        logs.where(half == part).union(junk).coalesce(1).write.mode("append").parquet(f"{inputs}/rpc_logs.parquet")
    out = SJ.stream_ingest_logs(spark, str(inputs), lake, max_files=1).cache()
    last = lake.read("indexing_checkpoints").agg(F.max("block_number")).first()[0]
    want = events.decode_logs(spark, str(inputs)).where(F.col("block_number") <= last)
    key = ["transaction_hash", "log_index", "block_hash", "event_name"]
    assert sorted(map(tuple, out.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))
    assert out.count() > 10 and lake.read("rejected_rpc_logs").count() == 1
