"""ABI decoding over whole tables: encode in the test, decode with Spark, compare."""

import json


from auctionlake.functions import abi as A
from auctionlake.operators import decode as DE

TRADE = "Trade(address indexed owner,address sellToken,address buyToken,uint256 sellAmount,uint256 buyAmount,uint256 feeAmount,bytes orderUid)"
MERKLE = "MerkleRootSet(address indexed owner,bytes32 root,(uint256,bytes) proof)"


def word(n: int) -> str:
    return f"{n:064x}"


def addr_word(a: str) -> str:
    return "0" * 24 + a[2:]


def bytes_tail(b: bytes) -> str:
    body = b.hex()
    pad = (-len(body)) % 64
    return word(len(b)) + body + "0" * pad


def routed(spark, rows):
    return spark.createDataFrame(rows, "signature string, topics array<string>, data string, event_name string")


def test_trade_round_trip_and_rejects(spark):
    spec = A.parse_signature(TRADE)
    owner, sell, buy = "0x" + "11" * 20, "0x" + "22" * 20, "0x" + "33" * 20
    uid = bytes.fromhex("44" * 56)
    head = addr_word(sell) + addr_word(buy) + word(100) + word(2**256 - 1) + word(2)
    good = "0x" + head + word(6 * 32) + bytes_tail(uid)
    shifted = "0x" + head + word(7 * 32) + bytes_tail(uid)  # offset that also counts the indexed owner
    truncated = good[:-64]
    topics = [spec.topic, "0x" + addr_word(owner)]
    df = routed(spark, [
        ("k", topics, good, "Trade"),
        ("k", topics, shifted, "Trade"),
        ("k", topics, truncated, "Trade"),
        ("k", topics[:1], good, "Trade"),
    ])
    split = DE.decode_args(df, {"k": spec})
    args = [json.loads(r["args"]) for r in split.accepted.collect()]
    expected = {
        "owner": owner, "sellToken": sell, "buyToken": buy, "sellAmount": 100, "buyAmount": 2**256 - 1,
        "feeAmount": 2, "orderUid": "0x" + "44" * 56,
    }
    assert args == [expected, expected]
    reasons = sorted(r["reason"] for r in split.rejected.collect())
    assert reasons == ["data does not fit the event", "wrong topic count"]


def test_dynamic_tuple_event(spark):
    spec = A.parse_signature(MERKLE)
    proof = bytes(range(40))
    data = "0x" + "ab" * 32 + word(64) + word(7) + word(64) + bytes_tail(proof)
    df = routed(spark, [("m", [spec.topic, "0x" + addr_word("0x" + "aa" * 20)], data, "MerkleRootSet")])
    got = json.loads(DE.decode_args(df, {"m": spec}).accepted.first()["args"])
    assert got == {"owner": "0x" + "aa" * 20, "root": "0x" + "ab" * 32, "proof": {"0": 7, "1": "0x" + proof.hex()}}


def test_signed_and_array_arguments(spark):
    spec = A.parse_signature("Moved(int256 delta,uint64[] steps,string note)")
    steps = [1, 2, 2**64 - 1]
    note = "naïve".encode()
    head = word((-5) % 2**256) + word(96) + word(96 + 32 * 4)
    data = "0x" + head + word(3) + "".join(word(s) for s in steps) + bytes_tail(note)
    df = routed(spark, [("x", [spec.topic], data, "Moved")])
    got = json.loads(DE.decode_args(df, {"x": spec}).accepted.first()["args"])
    assert got == {"delta": -5, "steps": steps, "note": "naïve"}


def test_trade_arguments_are_parsed_once(spark):
    args = json.dumps({
        "owner": "0x" + "ab" * 20, "sellToken": "0x" + "01" * 20, "buyToken": "0x" + "02" * 20, "sellAmount": "007", "buyAmount": "0",
        "feeAmount": "5", "orderUid": "0x" + "cd" * 56,
    })
    decoded = spark.createDataFrame(
        [("p", 1, "0x01", 0, "0x02", 3, "Trade", args, None, None, False)],
        "environment string, chain_id bigint, transaction_hash string, log_index int, block_hash string, block_number bigint, event_name string, "
        "args string, block_timestamp timestamp, observed_at timestamp, removed boolean",
    )
    trades = DE.extract_trades(decoded).accepted
    assert [(r["sell_amount"], r["buy_amount"], r["fee_amount"]) for r in trades.collect()] == [("7", "0", "5")]
    assert trades._jdf.queryExecution().optimizedPlan().toString().lower().count("from_json") == 1
