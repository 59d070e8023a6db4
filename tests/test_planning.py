"""Backfill planning, work keys, bundles and the canonical views on small invented tables."""

import datetime as dt
import json
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from auctionlake.operators import backfill as BF
from auctionlake.operators import bundles as BD
from auctionlake.operators import canonical as CV
from auctionlake.operators import decode as DE
from auctionlake.operators import work as WK
from auctionlake.operators.ranking import group_row_numbers

T0 = dt.datetime(2025, 5, 1)


def uid(i: int, expiry: int) -> str:
    return "0x" + f"{i:064x}" + "ab" * 20 + f"{expiry:08x}"


def test_group_row_numbers_match_window(spark):
    rng = random.Random(3)
    # One hot group holds most rows, as one chain can.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 5)}", rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(7)
    got = group_row_numbers(df, ["g"], [F.col("v").desc(), F.col("id").asc()])
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc())
    exp = df.withColumn("rank", F.row_number().over(w).cast("bigint"))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_missing_orders_batches_and_gap(spark):
    traded = [("p", 1, uid(i, 1_700_000_000 + (i % 40))) for i in range(450)]
    trades = spark.createDataFrame(traded + traded[:10], "environment string, chain_id bigint, order_uid string")
    known = spark.createDataFrame([r for r in traded[::3]], "environment string, chain_id bigint, order_uid string")
    missing = BF.missing_traded_orders(trades, known)
    ranked = missing.orderBy("rank").collect()
    assert len(ranked) == 300 and [r["rank"] for r in ranked] == list(range(1, 301))
    keys = [(r["valid_to"], r["order_uid"]) for r in ranked]
    assert keys == sorted(keys, key=lambda k: (-k[0], k[1]))
    batches = BF.batch_missing_orders(missing).orderBy("batch_index").collect()
    assert [b["uids"] for b in batches] == [128, 128, 44]
    assert batches[0]["key"].split(",") == sorted(r["order_uid"] for r in ranked[:128])
    assert batches[2]["payload"] == '{"uids":44}'
    gap = BF.backfill_gap_summary(trades, known).first()
    assert (gap["traded"], gap["missing"], gap["batches"], gap["skipped_existing"]) == (450, 300, 3, 150)


def test_missing_orders_are_ranked_without_reading_trades_again(spark):
    schema = "environment string, chain_id bigint, order_uid string"
    trades = spark.createDataFrame([("p", 1, uid(i, 1_700_000_000)) for i in range(300)], schema).mapInArrow(lambda rows: rows, schema)
    # An order may come in several versions.
    known = spark.createDataFrame([("p", 1, uid(0, 1_700_000_000))] * 2, schema)
    missing = BF.missing_traded_orders(trades, known)
    assert "MapInArrow" not in missing._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(b["uids"] for b in BF.batch_missing_orders(missing).collect()) == [43, 128, 128]


def test_outcomes_retry_dead_and_unavailable(spark):
    schema = ("environment string, chain_id bigint, observed_at timestamp, kind string, key string, attempt int, "
              "outcome string, error string")
    rows = [("p", 1, T0, "order_uid", "0xAA", 1, "error", "boom")]
    rows += [("p", 1, T0 + dt.timedelta(hours=a), "owner", "0xbb", a, "error", "boom") for a in range(1, 7)]
    rows += [("p", 1, T0, "tx_competition", "0xcc", 1, "not_found", ""), ("p", 1, T0, "tx_hash", "0xdd", 1, "not_found", "")]
    rows += [rows[0]]
    out = {r["key"]: r for r in WK.enrichment_outcomes(spark.createDataFrame(rows, schema)).collect()}
    assert out["0xaa"]["status"] == "pending" and out["0xaa"]["next_attempt_at"] == T0 + dt.timedelta(seconds=2)
    assert out["0xbb"]["status"] == "dead" and out["0xbb"]["attempts"] == 6
    assert out["0xcc"]["status"] == "unavailable_from_public_api" and out["0xdd"]["status"] == "done"
    outcomes = WK.enrichment_outcomes(spark.createDataFrame(rows, schema))
    keys = spark.createDataFrame([("p", 1, "tx_hash", "0xdd"), ("p", 1, "token", "0xee")],
                                 "environment string, chain_id bigint, kind string, key string")
    current = {r["key"]: r["status"] for r in WK.current_work(WK.work_versions(keys, outcomes)).collect()}
    assert current["0xdd"] == "done" and current["0xee"] == "pending"
    assert WK.dead_letters(outcomes).count() == 1


def manifest(spark, bundle, files, version=1):
    return spark.createDataFrame(
        [(bundle, version, "test", "v1", "production", "base", 8453, T0,
          {"orders_created_from": "", "orders_created_to": ""}, files)],
        "bundle_id string, format_version int, source string, source_schema_version string, environment string, "
        "network string, chain_id bigint, snapshot_at timestamp, coverage struct<orders_created_from:string,"
        "orders_created_to:string>, files array<struct<dataset:string,path:string,rows:bigint,sha256:string>>",
    )


def test_bundle_audit_and_order_conflicts(spark):
    u = uid(1, 1_800_000_000)
    base = {"order_uid": u, "owner": "0x" + "ab" * 20, "sell_token": "0x" + "22" * 20, "buy_token": "0x" + "33" * 20,
            "sell_amount": "100", "buy_amount": "90", "valid_to": 1_800_000_000, "kind": "sell",
            "partially_fillable": False}
    other = dict(base, buy_amount="80")
    m = manifest(spark, "b1", [("orders", "orders/a.parquet", 3, "x"), ("orders", "../orders.parquet", 0, "y")])
    m2 = manifest(spark, "b2", [("orders", "orders/a.parquet", 3, "x")])
    rows = spark.createDataFrame(
        [("b2", "orders", "orders/a.parquet", 0, json.dumps(base)),
         ("b2", "orders", "orders/a.parquet", 1, json.dumps(other)),
         ("b2", "orders", "orders/a.parquet", 2, json.dumps(base)),
         ("b2", "orders", "orders/a.parquet", 2, json.dumps(base))],
        "bundle_id string, dataset string, path string, row_index bigint, payload string",
    )
    manifests = m.unionByName(m2)
    audit = BD.audit_bundle(manifests, rows)
    valid = {r["bundle_id"]: r["bundle_valid"] for r in audit.collect()}
    assert valid == {"b1": False, "b2": True}
    assert {r["path"]: r["path_ok"] for r in audit.collect()}["../orders.parquet"] is False
    imported = BD.import_orders(manifests, rows, audit).accepted
    known = spark.createDataFrame([], "environment string, chain_id bigint, order_uid string, immutable_hash string")
    outcomes = sorted((r["row_index"], r["outcome"]) for r in BD.classify_order_imports(imported, known).collect())
    assert outcomes == [(0, "accepted"), (1, "conflict"), (2, "duplicate")]
    conflict = BD.conflicting_orders(BD.classify_order_imports(imported, known), imported, imported).collect()
    assert [(r["row_index"], r["record_key"]) for r in conflict] == [(1, u)]
    old, new = (json.loads(conflict[0][name]) for name in ("existing_payload", "incoming_payload"))
    assert (old["buyAmount"], new["buyAmount"]) == ("90", "80") and {**old, "buyAmount": "80"} == new


def test_reorg_retracts_rpc_trades(spark):
    heads = spark.createDataFrame([("p", 1, 123, "0x" + "66" * 32)],
                                  "environment string, chain_id bigint, block_number bigint, block_hash string")
    reorged = spark.createDataFrame([("p", 1, 123, "0x" + "aa" * 32)],
                                    "environment string, chain_id bigint, block_number bigint, block_hash string")
    ckpt = spark.createDataFrame([("p", 1, 123)], "environment string, chain_id bigint, block_number bigint")
    trades = spark.createDataFrame(
        [("p", 1, "0x" + "77" * 32, 0, uid(1, 5), 123, "0x" + "66" * 32, "rpc"),
         ("p", 1, "0x" + "78" * 32, 0, uid(2, 5), 0, "", "api"),
         ("p", 1, "0x" + "79" * 32, 0, uid(3, 5), 124, "0x" + "66" * 32, "rpc")],
        "environment string, chain_id bigint, tx_hash string, log_index int, order_uid string, block_number bigint, "
        "block_hash string, source string",
    )
    assert CV.canonical_trades(trades, heads, ckpt).count() == 2
    assert CV.canonical_trades(trades, reorged, ckpt).count() == 1
    no_ckpt = ckpt.limit(0)
    assert [r["source"] for r in CV.canonical_trades(trades, heads, no_ckpt).collect()] == ["api"]


def test_retention_rewrites_work_items(spark, tmp_path):
    from auctionlake.plans.lake import Lake
    from auctionlake.plans.retention import expire_work_items
    from auctionlake.session import checkpoint_root

    checkpoint_root(spark)
    lake = Lake(spark, str(tmp_path / "lake"))
    schema = ("environment string, chain_id bigint, observed_at timestamp, kind string, key string, attempt int, "
              "outcome string, error string")
    attempts = spark.createDataFrame(
        [("p", 1, T0, "owner", "0xdone", 1, "ok", ""), ("p", 1, T0, "owner", "0xopen", 1, "error", "boom")], schema
    )
    outcomes = WK.enrichment_outcomes(attempts)
    keys = spark.createDataFrame([("p", 1, "owner", "0xdone"), ("p", 1, "owner", "0xopen")],
                                 "environment string, chain_id bigint, kind string, key string")
    lake.append("work_items", WK.work_versions(keys, outcomes))
    expired = expire_work_items(lake, outcomes, T0 + dt.timedelta(days=1))
    assert [r["status"] for r in expired.collect()] == ["done"]
    left = {r["key"] for r in lake.read("work_items").collect()}
    assert left == {"0xopen"}
    lake.append("work_items", WK.work_versions(keys.where("key = '0xdone'"), WK.enrichment_outcomes(attempts.limit(0))))
    again = {r["key"]: r["status"] for r in WK.current_work(lake.read("work_items")).collect()}
    assert again["0xdone"] == "pending"


def test_canonical_trades_read_the_trades_once(spark):
    trades = spark.createDataFrame(
        [("p", 1, "chain", 5, "0xa", "rpc"), ("p", 1, "replaced", 5, "0xb", "rpc"), ("p", 1, "ahead", 9, "0xc", "rpc"), ("p", 1, "api", 0, "", "api"),
         ("q", 1, "no checkpoint", 5, "0xa", "rpc"), ("q", 1, "api", 0, "", "api"), ("q", 1, "unknown", 5, "0xa", None)],
        "environment string, chain_id bigint, order_uid string, block_number bigint, block_hash string, source string",
    )
    heads = spark.createDataFrame([("p", 1, 5, "0xa"), ("p", 1, 9, "0xc"), ("q", 1, 5, "0xa")], "environment string, chain_id bigint, block_number bigint, block_hash string")
    committed = spark.createDataFrame([("p", 1, 7)], "environment string, chain_id bigint, block_number bigint")
    found = CV.canonical_trades(trades, heads, committed)
    assert found.columns == trades.columns
    assert sorted((r["environment"], r["order_uid"]) for r in found.collect()) == [("p", "api"), ("p", "chain"), ("q", "api")]
    # One table each.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 3


def test_trades_learn_their_fork_along_with_their_block_time(spark):
    events = spark.createDataFrame(
        [("p", 1, "chain", 5, "0xa", "rpc"), ("p", 1, "replaced", 5, "0xb", "rpc"), ("p", 1, "no header", 6, "0xa", "rpc"), ("p", 1, "no hash", 5, None, "rpc"),
         ("p", 1, "no height", None, "0xa", "rpc"), (None, 1, "no scope", 5, "0xa", "rpc"), ("p", 1, "chain", 5, "0xa", "rpc")],
        "environment string, chain_id bigint, order_uid string, block_number bigint, block_hash string, source string",
    )
    heads = spark.createDataFrame([("p", 1, 5, "0xa", T0), (None, 1, 5, "0xa", T0)], "environment string, chain_id bigint, block_number bigint, block_hash string, block_timestamp timestamp")
    committed = spark.createDataFrame([("p", 1, 7)], "environment string, chain_id bigint, block_number bigint")
    timed = DE.attach_block_time(events, heads)
    found, want = (CV.canonical_trades(rows, heads, committed) for rows in (timed, timed.drop("on_current_fork")))
    assert found.columns == want.columns and sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    assert [r["order_uid"] for r in found.collect()] == ["chain", "chain"]
    # The headers are read once for both.
    reads = [rows._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") for rows in (found, want)]
    assert reads == [3, 4]
