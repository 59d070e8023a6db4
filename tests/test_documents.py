"""Order, trade, competition and metadata documents, including malformed ones."""

import datetime as dt
import json


from auctionlake.operators import competitions as CP
from auctionlake.operators import metadata as MD
from auctionlake.operators import orders as OR
from auctionlake.operators import trades as TR

T0 = dt.datetime(2025, 3, 1)
ENVELOPE = "environment string, chain_id bigint, observed_at timestamp, endpoint string, source_key string, payload string"


def docs(spark, rows):
    return spark.createDataFrame([("production", 1, T0 + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows)], ENVELOPE)


def order(owner="ab" * 20, expiry=1628091247, **extra):
    uid = "0x" + "11" * 32 + owner + f"{expiry:08x}"
    o = {"uid": uid, "owner": "0x" + owner.upper(), "sellToken": "0x" + "22" * 20, "buyToken": "0x" + "33" * 20,
         "sellAmount": "100", "buyAmount": str(2**200), "validTo": expiry, "kind": "sell", "partiallyFillable": False}
    o.update(extra)
    return o


def test_orders_validate_and_default(spark):
    good = order(status="open")
    page = [order(owner="cd" * 20, status="fulfilled", feeAmount="5"), order(owner="cd" * 20, validTo=1)]
    rows = [
        ("order", "k1", json.dumps(good)),
        ("account_orders", "k2", json.dumps(page)),
        ("order", "k3", '{"errorType":"NotFound","description":"order was not found"}'),
        ("order", "k4", json.dumps(good)[:40]),  # truncated body, made up for the test
        ("order", "k5", json.dumps(order(sellAmount=12345))),
    ]
    split = OR.normalize_orders(docs(spark, rows))
    acc = split.accepted.orderBy("observed_at").collect()
    assert [r["sell_amount"] for r in acc] == ["100", "100", "12345"]
    first = acc[0]
    assert first["owner"] == "0x" + "ab" * 20 and first["buy_amount"] == str(2**200)
    assert first["fee_amount"] == "0" and first["sell_token_balance"] == "erc20" and first["class"] == "unknown"
    assert first["creation_date"] == first["observed_at"]
    assert acc[1]["fee_amount"] == "5"
    reasons = sorted(r["reason"] for r in split.rejected.collect())
    assert reasons == ["missing uid", "missing uid", "uid expiry does not match validTo"]


def test_current_orders_and_status_events(spark):
    rows = [("order", "k", json.dumps(order(status=s))) for s in ("open", "open", "fulfilled")]
    orders = OR.normalize_orders(docs(spark, rows)).accepted
    cur = OR.current_orders(orders).collect()
    assert len(cur) == 1 and cur[0]["status"] == "fulfilled"
    events = OR.order_status_events(orders).orderBy("event_type").collect()
    assert [e["event_type"] for e in events] == ["status:fulfilled", "status:open"]
    assert events[1]["event_timestamp"] == T0 + dt.timedelta(minutes=1)


def test_api_trades_sum_fees_exactly(spark):
    trade = {"orderUid": "0x" + "11" * 56, "owner": "0x" + "aa" * 20, "sellToken": "0x" + "22" * 20,
             "buyToken": "0x" + "33" * 20, "sellAmount": "10", "buyAmount": "20", "transactionHash": "0x" + "cc" * 32,
             "executedProtocolFees": [{"amount": str(2**255), "policy": {"volume": {"factor": 0.0002}}},
                                      {"amount": str(2**255 - 1), "token": "0x" + "44" * 20, "policy": "surplus"},
                                      {"policy": {"b": 1, "a": 2}}]}
    bad = dict(trade)
    del bad["owner"]
    split = TR.normalize_api_trades(docs(spark, [("trades:order", "k", json.dumps([trade, bad]))]))
    row = split.accepted.first()
    assert row["fee_amount"] == str(2**256 - 1) and row["log_index"] == 0 and row["block_hash"] == ""
    assert split.rejected.first()["reason"] == "bad owner"
    fees = TR.explode_protocol_fees(split.accepted).orderBy("fee_index").collect()
    assert [f["token"] for f in fees] == ["0x" + "22" * 20, "0x" + "44" * 20, "0x" + "22" * 20]
    assert [f["amount"] for f in fees] == [str(2**255), str(2**255 - 1), "0"]
    assert [f["policy"] for f in fees] == ['{"volume":{"factor":0.0002}}', '"surplus"', '{"a":2,"b":1}']


def test_winner_precedence_and_transactions(spark):
    h1, h2 = "0x" + "a1" * 32, "0x" + "b2" * 32
    payloads = [
        {"auctionId": 1, "solutions": [{"solver": "0x" + "01" * 20, "ranking": 1},
                                       {"solverAddress": "0x" + "02" * 20, "isWinner": True, "txHash": h2}],
         "transactionHashes": [h1, h2, h1]},
        {"auction_id": 2, "competition": {"solutions": [{"solver": "0x" + "01" * 20, "ranking": 2},
                                                        {"solver": "0x" + "02" * 20, "ranking": 1}]},
         "transaction_hashes": h1},
        {"auctionId": 3, "solutions": [{"solver": "0x" + "01" * 20}, {"solver": "0x" + "03" * 20}],
         "transactionHash": h2, "auctionStartBlock": 0, "auction": {"block": 77, "orders": [
             "0x" + "11" * 56, {"orderUid": "0x" + "12" * 56, "kind": "sell"}, 42, "0xdead", None]}},
        {"auctionId": 4, "solutions": [], "transactionHashes": ["not-a-hash"], "referenceScores": {"b": "2", "a": "1"}},
    ]
    parsed = CP.parse_competitions(docs(spark, [("competition:tx", str(i), json.dumps(p)) for i, p in enumerate(payloads)]))
    wins = {r["auction_id"]: (r["solution_index"], r["winner"]) for r in CP.select_winning_solution(parsed).collect()}
    assert wins == {1: (1, "0x" + "02" * 20), 2: (1, "0x" + "02" * 20), 3: (1, "0x" + "03" * 20)}
    current = CP.current_competitions(parsed)
    txs = sorted((r["auction_id"], r["tx_index"], r["tx_hash"]) for r in CP.explode_competition_transactions(current).collect())
    assert txs == [(1, 0, h1), (1, 1, h2), (2, 0, h1), (3, 0, h2)]
    heads = {r["auction_id"]: r for r in CP.normalize_competitions(current).collect()}
    assert heads[1]["tx_hash"] == h2 and heads[2]["tx_hash"] == h1 and heads[3]["auction_block"] == 77
    assert heads[4]["winner"] == "" and heads[4]["tx_hash"] == "" and heads[4]["reference_score"] == '{"a":"1","b":"2"}'
    uids = sorted(r["order_uid"] for r in CP.explode_auction_orders(current).collect())
    assert uids == ["0x" + "11" * 56, "0x" + "12" * 56]
    sols = {(r["auction_id"], r["solution_index"]): r["is_winner"] for r in CP.explode_solutions(current).collect()}
    assert sols[(1, 0)] is False and sols[(1, 1)] is True and sols[(3, 1)] is True and sols[(3, 0)] is False


def test_token_metadata_decoding(spark):
    def dyn(text: bytes) -> str:
        body = text.hex()
        return "0x" + f"{32:064x}" + f"{len(text):064x}" + body + "0" * ((-len(body)) % 64)

    calls = [
        ("0x" + "aa" * 20, "0x95d89b41", dyn(b"USDC")),
        ("0x" + "aa" * 20, "0x06fdde03", dyn(b"USD Coin")),
        ("0x" + "aa" * 20, "0x313ce567", "0x" + f"{6:064x}"),
        ("0x" + "bb" * 20, "0x95d89b41", "0x" + b"MKR".hex() + "0" * 58),
        ("0x" + "bb" * 20, "0x313ce567", "0x" + f"{300:064x}"),
        ("0x" + "cc" * 20, "0x95d89b41", "0x"),
        ("0x" + "cc" * 20, "0x06fdde03", "0x" + "0" * 64),
        ("0x" + "cc" * 20, "0x313ce567", "0x"),
    ]
    df = spark.createDataFrame(
        [("production", 1, T0, *c) for c in calls],
        "environment string, chain_id bigint, observed_at timestamp, token string, selector string, result string",
    )
    got = {r["token"]: (r["symbol"], r["name"], r["decimals"]) for r in MD.build_token_metadata(df).collect()}
    assert got == {"0x" + "aa" * 20: ("USDC", "USD Coin", 6), "0x" + "bb" * 20: ("MKR", "", 255)}


def test_native_prices_keep_written_text(spark):
    rows = [("native_price", "0xAB" + "cd" * 19, '{"price":7.7e-05}'), ("native_price", "0x" + "ab" * 20, "{}"),
            ("native_price", "0x" + "ab" * 20, '{"price":null}'), ("native_price", "0x" + "ab" * 20, "0.5")]
    got = [r["native_price"] for r in MD.snapshot_native_prices(docs(spark, rows)).orderBy("observed_at").collect()]
    assert got == ["7.7e-05", "0.5"]
