"""Histories of looked-up keys and checks of API trades on rows written by hand."""

import datetime as dt

from auctionlake.operators.canonical import verify_api_trades
from auctionlake.plans.lake import Lake
from auctionlake.plans.work_history import record_work_history

T0 = dt.datetime(2025, 4, 1)
ATTEMPTS = ("environment string, chain_id bigint, observed_at timestamp, kind string, key string, attempt int, "
            "outcome string, error string")


def test_history_keeps_finished_keys_finished(spark, tmp_path):
    hour = dt.timedelta(hours=1)
    rows = [("p", 1, T0, "owner", "0xAA", 1, "error", "slow"),
            ("p", 1, T0 + hour, "owner", "0xaa", 2, "ok", ""),
            ("p", 1, T0 + 2 * hour, "owner", "0xaa", 1, "error", "late"),
            ("p", 1, T0, "token", "0xbb", 6, "error", "gone"),
            ("p", 1, T0, "token", "0xbb", 6, "error", "gone"),
            ("p", 1, T0, "tx_competition", "0xcc", 1, "not_found", None)]
    attempts, lake = spark.createDataFrame(rows, ATTEMPTS), Lake(spark, str(tmp_path / "lake"))
    got = {(r["key"], int(r["revision"])): (r["status"], r["error"], r["next_attempt_at"], r["is_current"])
           for r in record_work_history(lake, attempts).collect()}
    top = 2**64
    assert got == {
        ("0xaa", 0): ("pending", "", None, False),
        ("0xaa", 12): ("pending", "late", T0 + 2 * hour + dt.timedelta(seconds=2), False),
        ("0xaa", top - 1): ("done", "", None, True),
        ("0xbb", 0): ("pending", "", None, False),
        ("0xbb", top - 2): ("dead", "gone", None, True),
        ("0xcc", 0): ("pending", "", None, False),
        ("0xcc", top - 3): ("unavailable_from_public_api", "", None, True),
    }
    record_work_history(lake, attempts)
    assert lake.read("work_history").count() == 7
    assert [r["key"] for r in lake.read("dead_letters").collect()] == ["0xbb"]


def test_api_trades_against_the_chain(spark):
    terms = "owner string, sell_token string, buy_token string, sell_amount string, buy_amount string"
    api = spark.createDataFrame(
        [("p", 1, tx, "u", "o", "s", "b", "5", "7") for tx in ("good", "good", "other", "new", "gone", "never")],
        f"environment string, chain_id bigint, tx_hash string, order_uid string, {terms}")
    chain = spark.createDataFrame(
        [("p", 1, "good", "u", 10, "h10", "o", "s", "b", "5", "7"), ("p", 1, "good", "u", 10, "h10", "o", "s", "b", "6", "7"),
         ("p", 1, "other", "u", 10, "h10", "o", "s", "b", "5", "8"), ("p", 1, "new", "u", 30, "h30", "o", "s", "b", "5", "7"),
         ("p", 1, "gone", "u", 10, "old", "o", "s", "b", "5", "7")],
        f"environment string, chain_id bigint, transaction_hash string, order_uid string, block_number bigint, block_hash string, {terms}")
    heads = spark.createDataFrame([("p", 1, 10, "h10"), ("p", 1, 30, "h30")],
                                  "environment string, chain_id bigint, block_number bigint, block_hash string")
    checkpoints = spark.createDataFrame([("p", 1, 20)], "environment string, chain_id bigint, block_number bigint")
    got = sorted((r["tx_hash"], r["verdict"]) for r in verify_api_trades(api, chain, heads, checkpoints).collect())
    assert got == [("gone", "orphaned"), ("good", "confirmed"), ("never", "missing"), ("new", "pending"), ("other", "differs")]
