"""Small invented documents with the expected rows written out by hand."""

import datetime as dt
import hashlib
import json

from auctionlake.operators import backfill as BF
from auctionlake.operators import bundles as BN
from auctionlake.operators import competitions as CP
from auctionlake.operators import metadata as MD
from auctionlake.operators import orders as OR
from auctionlake.operators import trades as TR

T0 = dt.datetime(2025, 4, 1)
ENVELOPE = "environment string, chain_id bigint, observed_at timestamp, endpoint string, source_key string, payload string"
A, B, C = ("0x" + c * 40 for c in "abc")
H1, H2 = ("0x" + c * 64 for c in "12")


def competitions(spark, *payloads):
    rows = [("p", 1, T0, "competition:tx", H1, json.dumps(p)) for p in payloads]
    return CP.parse_competitions(spark.createDataFrame(rows, ENVELOPE))


def test_winning_solution(spark):
    flagged = {"auctionId": 1, "solutions": [{"solver": A, "ranking": 1}, {"solver": B, "isWinner": True}]}
    ranked = {"auction_id": 2, "competition": {"solutions": [{"solver": A, "ranking": 2}, {"solverAddress": B.upper(), "ranking": 1}, {"solver": C}]}}
    plain = {"auctionId": 3, "solutions": [{"solver": A}, {"solver": C}]}
    large = {"auctionId": 9007199254740993000, "solutions": [{"solver": A}]}
    none = {"auctionId": 4, "solutions": []}
    got = CP.select_winning_solution(competitions(spark, flagged, ranked, plain, none, large)).collect()
    assert {(r.auction_id, r.solution_index, r.winner) for r in got} == {
        (1, 1, B), (2, 1, B), (3, 1, C), (9007199254740993000, 0, A)
    }


def test_settling_transactions(spark):
    repeated = {"auctionId": 1, "transactionHashes": [H2, "junk", H1, H2.upper().replace("0X", "0x")]}
    bare = {"auctionId": 2, "transaction_hashes": H1}
    single = {"auctionId": 3, "transactionHash": H2}
    none = {"auctionId": 4}
    parsed = CP.current_competitions(competitions(spark, repeated, bare, single, none))
    got = CP.explode_competition_transactions(parsed).collect()
    assert {(r.auction_id, r.tx_hash, r.tx_index) for r in got} == {(1, H2, 0), (1, H1, 1), (2, H1, 0), (3, H2, 0)}


def test_token_answers(spark):
    word = lambda n: f"{n:064x}"
    text = lambda s: "0x" + word(32) + word(len(s)) + s.encode().hex().ljust(64, "0")
    calls = [
        (A, "0x95d89b41", text("ABC")), (A, "0x06fdde03", text("")), (A, "0x313ce567", "0x" + word(300)),
        (B, "0x95d89b41", "0x" + "XYZ".encode().hex().ljust(64, "0")), (B, "0x06fdde03", "0x"),
        (C, "0x95d89b41", "0x"), (C, "0x06fdde03", "0x" + word(0) * 2),
    ]
    schema = "environment string, chain_id bigint, observed_at timestamp, token string, selector string, result string"
    frame = spark.createDataFrame([("p", 1, T0, *c) for c in calls], schema)
    got = {(r.token, r.symbol, r["name"], r.decimals) for r in MD.build_token_metadata(frame).collect()}
    assert got == {(A, "ABC", "", 255), (B, "XYZ", "", 0)}


def test_app_data_text_stays_text(spark):
    manifests = spark.createDataFrame([("b", "p", 1, T0)], "bundle_id string, environment string, chain_id bigint, snapshot_at timestamp")
    values = [{"b": "é", "a": 1}, '{"b": "é", "a": 1}', "plain é"]
    rows = [("b", "app_data", "f", i, json.dumps({"app_data_hash": H1, "full_app_data": v}, ensure_ascii=False)) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "bundle_id string, dataset string, path string, row_index bigint, payload string")
    got = {r.row_index: r.full_app_data for r in BN.import_app_data(manifests, frame, None).accepted.collect()}
    assert got == {
        0: r'{"a":1,"b":"\u00e9"}', 1: r'"{\"b\": \"\u00e9\", \"a\": 1}"', 2: r'"plain \u00e9"',
    }


def test_traders_are_sorted(spark):
    rows = [("p", 2, B), ("p", 2, A), ("p", 1, C), ("p", 2, B.upper()), ("a", 9, A), ("p", 1, ""), ("p", 1, None)]
    got = BF.distinct_traders(spark.createDataFrame(rows, "environment string, chain_id bigint, owner string")).collect()
    assert [(r.environment, r.chain_id, r.owner) for r in got] == [("a", 9, A), ("p", 1, C), ("p", 2, A), ("p", 2, B)]


UID = "0x" + "1" * 64 + "a" * 40 + "0000000f"
TERMS = {"uid": UID, "owner": A, "sellToken": B, "buyToken": C, "sellAmount": "007", "buyAmount": "5", "validTo": 15, "kind": "sell", "partiallyFillable": False}


def test_orders(spark):
    """Invented orders: one bare, one with every optional field in another case, and five to refuse."""
    full = TERMS | {
        "owner": A.upper().replace("0X", "0x"), "receiver": C, "appData": H1, "appDataHash": H2, "feeAmount": "9", "status": "open", "partiallyFillable": True,
    }
    refused = [TERMS | {"uid": "0x12"}, TERMS | {"owner": B}, TERMS | {"validTo": 16}, {k: v for k, v in TERMS.items() if k != "kind"}, {"errorType": "NotFound"}]
    bodies = [TERMS, full, [TERMS | {"appData": "{}"}, TERMS | {"appData": H1}], *refused]
    docs = spark.createDataFrame([("p", 1, T0, "order", UID, json.dumps(body)) for body in bodies], ENVELOPE)
    found = OR.normalize_orders(docs)
    columns = ["receiver", "app_data_hash", "fee_amount", "partially_fillable", "status", "sell_amount", "valid_to"]
    got = found.accepted.select("order_uid", "owner", *columns).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        (UID, A, None, "", "0", False, "unknown", "7", 15), (UID, A, C, H2, "9", True, "open", "7", 15),
        (UID, A, None, "", "0", False, "unknown", "7", 15), (UID, A, None, H1, "0", False, "unknown", "7", 15),
    ], key=str)
    assert found.rejected.count() == len(refused)
    record = (
        f'{{"appDataHash":"{H1}","buyAmount":"5","buyToken":"{C}","kind":"sell","owner":"{A}","partiallyFillable":false,'
        f'"receiver":null,"sellAmount":"007","sellToken":"{B}","uid":"{UID}","validTo":15}}'
    )
    [hashed] = found.accepted.where(found.accepted.app_data_hash == H1).select("immutable_hash").collect()
    assert hashed[0] == hashlib.sha256(record.encode()).hexdigest()


def test_api_trades_and_their_fees(spark):
    """Invented trades: fees add up whatever their token; a fee without one is in the sold token."""
    trade = {"orderUid": UID, "owner": A, "sellToken": B, "buyToken": C, "sellAmount": "10", "buyAmount": "20", "txHash": H1}
    fees = [{"amount": "3", "policy": {"b": 1, "a": "x"}}, {"token": C, "amount": str(2**255), "policy": "flat"}]
    bodies = [[trade | {"executedProtocolFees": fees, "logIndex": 4, "blockNumber": 9}, {"owner": A}], [], {"errorType": "NotFound"}]
    docs = spark.createDataFrame([("p", 1, T0, "trades:order", UID, json.dumps(body)) for body in bodies], ENVELOPE)
    found = TR.normalize_api_trades(docs)
    got = found.accepted.select("tx_hash", "log_index", "block_number", "block_hash", "sell_amount", "fee_amount").collect()
    assert [tuple(r) for r in got] == [(H1, 4, 9, "", "10", str(2**255 + 3))]
    fees = TR.explode_protocol_fees(found.accepted).select("fee_index", "token", "amount", "policy").collect()
    assert sorted(map(tuple, fees)) == [(0, B, "3", '{"a":"x","b":1}'), (1, C, str(2**255), '"flat"')]
