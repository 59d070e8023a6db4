"""Bundles written to disk, damaged in different ways, and restored."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from auctionlake.plans.bundle_files import _row_counts, check_bundles, restore_bundles, write_bundles
from auctionlake.plans.lake import Lake

A, B, C = ("0x" + c * 40 for c in "abc")
HASH = "0x" + "1" * 64
TIME = dt.datetime(2025, 4, 1, 12, 0, 0, 123456)
ORDERS = (
    "environment string, chain_id long, order_uid string, owner string, sell_token string, buy_token string, receiver string, sell_amount string, "
    "buy_amount string, valid_to long, app_data_hash string, fee_amount string, kind string, partially_fillable boolean, status string, class string, "
    "creation_date timestamp"
)


def test_bundles_come_back_and_damaged_ones_are_refused(spark, tmp_path):
    """Four scopes with one invented order each: one stays sound, three are damaged."""
    uid = lambda n: "0x" + f"{n:064x}" + "a" * 40 + "0000000f"
    order = lambda n: ("é|x", n, uid(n), A, B, C, None, str(2**256 - 1 - n), "5", 15, "", "0", "sell", False, "open", "limit", TIME)
    orders = spark.createDataFrame([order(n) for n in (1, 2, 3, 4)], ORDERS)
    members = spark.createDataFrame([("é|x", 1, 7, uid(1)), ("é|x", 1, 7, uid(9)), ("é|x", 1, 8, "junk")], "environment string, chain_id long, auction_id long, order_uid string")
    networks = spark.createDataFrame([("é|x", 1, "one")], "environment string, chain_id long, network string")
    target = tmp_path / "bundles"
    datasets = {"orders": orders, "auction_orders": members, "auctions": members.select("environment", "chain_id", "auction_id").limit(0)}
    listed = write_bundles(spark, datasets, networks, str(target))
    assert {(r.chain_id, r.dataset, r.rows) for r in listed.collect()} == {
        (n, name, {"orders": 1, "auction_orders": 3 if n == 1 else 0, "auctions": 0}[name]) for n in (1, 2, 3, 4) for name in datasets
    }
    with pytest.raises(FileExistsError):
        write_bundles(spark, datasets, networks, str(target))

    folders = {}
    for manifest in target.glob("bundle=*/*.json"):
        content = json.loads(manifest.read_text())
        folders[content["chain_id"]] = (manifest, content)
    assert len(folders) == 4 and all(content["format_version"] == 1 for _, content in folders.values())

    def edited(chain, **changes):
        manifest, content = folders[chain]
        content["files"][0] |= changes
        (manifest.parent / f".{manifest.name}.crc").unlink()  # else the file system notices the edit
        manifest.write_text(json.dumps(content))

    edited(2, rows=2)
    edited(3, path="../" + folders[3][1]["files"][0]["path"])
    edited(4, sha256="0" * 64)
    errors = {r.chain_id: r.error.split(":")[0] for r in check_bundles(spark, str(target)).select("chain_id", "error").distinct().collect()}
    assert errors == {1: "", 2: "row count mismatch", 3: "unsafe path", 4: "checksum mismatch"}

    lake = Lake(spark, str(tmp_path / "lake"))
    restored = restore_bundles(spark, str(target), lake)
    assert [tuple(r) for r in restored.select(*orders.columns).collect()] == [order(1)]
    assert {(r.auction_id, r.order_uid) for r in lake.read("restored_auction_orders").collect()} == {(7, uid(1)), (7, uid(9))}
    assert lake.read("restore_rejects").count() == 1
    sizes = lambda: [lake.read(name).count() for name in ("restored_orders", "restored_auction_orders", "restore_rejects")]
    before = sizes()
    assert restore_bundles(spark, str(target), lake).count() == 1 and sizes() == before
    assert {r.status for r in lake.read("restored_files").where(F.col("error") == "").collect()} == {"complete"}


def test_files_are_read_once_for_accepted_and_refused_rows(spark, tmp_path):
    """Invented auctions: one without id is refused, a repeated one stays, empty scopes are left out."""
    read = []

    class Watched(Lake):
        def append(self, table, df):
            read.extend((table, file) for file in df.inputFiles())
            super().append(table, df)

    auctions = spark.createDataFrame([("main", 1, 7, 70), ("main", 1, 7, 70), ("main", 1, None, 80), ("main", 2, 8, None)], "environment string, chain_id long, auction_id long, block_number long")
    orders = spark.createDataFrame([], ORDERS)
    networks = spark.createDataFrame([], "environment string, chain_id long, network string")
    target, lake = tmp_path / "bundles", Watched(spark, str(tmp_path / "lake"))
    write_bundles(spark, {"orders": orders, "auctions": auctions}, networks, str(target))
    assert restore_bundles(spark, str(target), lake).count() == 0
    stored = lake.read("restored_auctions").select("chain_id", "auction_id", "block_number").collect()
    assert sorted(map(tuple, stored)) == [(1, 7, 70), (1, 7, 70), (2, 8, 0)]
    refused = lake.read("restore_rejects").select("chain_id", "dataset", "reason", "payload").collect()
    assert [(*r[:3], json.loads(r[3])) for r in refused] == [(1, "auctions", "missing auction id", {"environment": "main", "chain_id": 1, "block_number": 80})]
    assert read and not [x for x in read if str(target) in x[1]]


def test_rows_are_counted_by_file_and_scope_in_one_pass(spark, tmp_path):
    rows = [("main", 1), ("main", 1), (None, 1), ("main", None)]
    spark.createDataFrame(rows, "environment string, chain_id long").coalesce(1).write.parquet(str(tmp_path / "rows"))
    counts = _row_counts(spark, str(tmp_path), by="environment string, chain_id long").select("environment", "chain_id", "rows").collect()
    assert {tuple(r) for r in counts} == {("main", 1, 2), (None, 1, 1), ("main", None, 1)}
    assert [r.rows for r in _row_counts(spark, str(tmp_path)).collect()] == [4]
