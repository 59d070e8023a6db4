"""Jobs that write: replays add nothing, the checkpoint moves last and never back, the
streaming ingest ends where the batch ingest does, bundle imports resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from auctionlake.catalog import Warehouse
from auctionlake.plans import bundle_import as BI
from auctionlake.plans.ingest import ChainIngest
from auctionlake.plans.lake import Lake
from auctionlake.session import checkpoint_root
from auctionlake.streaming import jobs as SJ


def test_ingest_replay_adds_nothing(spark, data_root, tmp_path):
    checkpoint_root(spark)
    folder = os.path.join(data_root, "sf0.001")
    t = Warehouse.of(spark, folder).tables
    lake = Lake(spark, str(tmp_path / "lake"))
    job = ChainIngest(spark, lake)
    first = job.run(t.deployments, t.checkpoints, t.block_headers, t.rpc_logs).collect()
    assert first and all(r["new_checkpoint"] == r["to_block"] >= r["from_block"] for r in first)
    stored = {name: lake.read(name).count() for name in ("raw_rpc_logs", "decoded_events", "trades", "work_items")}
    again = job.run(t.deployments, t.checkpoints, t.block_headers, t.rpc_logs).collect()
    assert again == []
    assert {name: lake.read(name).count() for name in stored} == stored
    committed = {(r["environment"], r["chain_id"]): r["block_number"] for r in job.committed(t.checkpoints).collect()}
    for r in first:
        assert committed[(r["environment"], r["chain_id"])] == r["to_block"]


def test_repair_fails_only_the_scope_without_a_header(spark, data_root, tmp_path):
    w = Warehouse.of(spark, os.path.join(data_root, "sf0.001"))
    t, key = w.tables, ["environment", "chain_id", "transaction_hash", "log_index", "block_hash"]
    main = (F.col("environment") == "production") & (F.col("chain_id") == 1)
    ranges = w.checkpoints.select("environment", "chain_id", F.lit(0).alias("from_block"), F.col("block_number").alias("to_block"))
    lake = Lake(spark, str(tmp_path / "lake"))
    rows = ChainIngest(spark, lake).repair(t.deployments, t.block_headers.where(~main), t.rpc_logs, ranges)
    enabled = t.deployments.where("enabled").select("environment", "chain_id").distinct()
    want = w.decoded.accepted.where(~main).join(enabled, key[:2], "left_semi").join(ranges, key[:2])
    want = {tuple(r) for r in want.where("block_number <= to_block").select(*key).collect()}
    got = [tuple(r) for r in rows.join(enabled, key[:2], "left_semi").select(*key).collect()]
    assert len(got) == len(set(got)) > 10 and set(got) == want
    assert not lake.read("raw_rpc_logs").where(main).count() and not lake.exists("indexing_checkpoints")


def test_stream_ingest_matches_batch(spark, data_root, tmp_path):
    checkpoint_root(spark)
    folder = os.path.join(data_root, "sf0.001")
    t = Warehouse.of(spark, folder).tables
    batch_lake = Lake(spark, str(tmp_path / "batch"))
    job = ChainIngest(spark, batch_lake)
    ranges = job.run(t.deployments, t.checkpoints, t.block_headers, t.rpc_logs).collect()
    starts = {(r["environment"], r["chain_id"]): r["from_block"] for r in ranges}
    key = ["environment", "chain_id", "transaction_hash", "log_index", "block_hash"]
    batch = {tuple(r) for r in batch_lake.read("decoded_events").select(*key).distinct().collect()}
    streamed = SJ.stream_ingest_logs(spark, folder, Lake(spark, str(tmp_path / "stream"))).select(*key, "block_number").collect()
    # The batch decodes from each scope's checkpoint on; the stream has the older events too.
    assert {tuple(r)[:5] for r in streamed if r["block_number"] >= starts.get(tuple(r)[:2], float("inf"))} == batch
    last = job.committed(t.checkpoints).select("environment", "chain_id", F.col("block_number").alias("last"))
    decoded = Warehouse.of(spark, folder).decoded.accepted.join(last, key[:2]).where("block_number <= last")
    assert sorted(tuple(r)[:5] for r in streamed) == sorted(map(tuple, decoded.select(*key).collect()))


def test_bundle_import_resumes(spark, data_root, tmp_path):
    checkpoint_root(spark)
    folder = os.path.join(data_root, "sf0.1")
    lake = Lake(spark, str(tmp_path / "lake"))

    class Stops(Lake):
        def append(self, table, df):
            if table == "import_files":
                raise InterruptedError
            super().append(table, df)

    # The first import stops before it marks any file as complete.
    with pytest.raises(InterruptedError):
        BI.import_bundles(spark, folder, Stops(spark, lake.root))
    stopped = {name: lake.read(name).count() for name in ("orders", "import_trades", "import_quotes", "work_items")}
    first = BI.import_bundles(spark, folder, lake).collect()
    assert {name: lake.read(name).count() for name in stopped} == stopped
    assert [r["status"] for r in first] == ["complete"] and first[0]["accepted"] > 0
    orders = lake.read("orders").count()
    second = BI.import_bundles(spark, folder, lake).collect()
    assert [(r["accepted"], r["duplicates"], r["rejected"], r["conflicts"]) for r in second] == [(0, 0, 0, 0)]
    assert lake.read("orders").count() == orders
    assert lake.read("import_runs").count() == 2


def raw_chain(spark, read):
    """Made-up deployments, headers and logs of one contract; ``read`` counts each log read."""
    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    abi = '[{"type":"event","name":"Settlement","inputs":[{"name":"solver","type":"address","indexed":true}]}]'
    topic = "0x40338ce1a7c49204f0099533b1e9a7ee0a3d261f84974ab7af36105b8c4e9db4"
    contract, seen = "0x" + "ab" * 20, dt.datetime(2025, 5, 1)
    deployments = spark.createDataFrame(
        [("p", 1, "main", "Settlement", contract, 1, 0, True, abi)],
        "environment string, chain_id bigint, chain_key string, contract_name string, address string, from_block bigint, finality_blocks bigint, enabled boolean, abi string",
    )
    headers = spark.createDataFrame(
        [("p", 1, seen, hex(n), f"0x{n:064x}", f"0x{n - 1:064x}", hex(1_700_000_000 + n)) for n in range(1, 6)],
        "environment string, chain_id bigint, observed_at timestamp, number string, hash string, parentHash string, timestamp string",
    )
    schema = ("environment string, chain_id bigint, observed_at timestamp, address string, topics array<string>, data string, blockNumber string, "
              "blockHash string, transactionHash string, transactionIndex string, logIndex string, removed boolean")
    logs = [("p", 1, seen, contract, [topic, "0x" + "0" * 24 + "cd" * 20], "0x", hex(n), f"0x{n:064x}", f"0x{n + 100:064x}", "0x0", "0x0", False) for n in range(1, 6)]
    logs.append((*logs[0][:3], "no address", *logs[0][4:]))
    return deployments, headers, spark.createDataFrame(logs, schema).mapInArrow(counted, schema)


def test_landing_checks_each_log_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)
    _, _, logs = raw_chain(spark, read)
    lake = Lake(spark, str(tmp_path / "lake"))
    assert ChainIngest(spark, lake).land_logs(logs).count() == 5
    assert lake.read("rejected_rpc_logs").count() == 1
    assert read.value == 6


def test_repair_checks_each_log_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)
    deployments, headers, logs = raw_chain(spark, read)
    lake = Lake(spark, str(tmp_path / "lake"))
    ranges = spark.createDataFrame([("p", 1, 2, 4)], "environment string, chain_id bigint, from_block bigint, to_block bigint")
    repaired = ChainIngest(spark, lake).repair(deployments, headers, logs, ranges)
    assert sorted(row["block_number"] for row in repaired.collect()) == [2, 3, 4]
    assert lake.read("rejected_rpc_logs").count() == 1
    assert read.value == 6
