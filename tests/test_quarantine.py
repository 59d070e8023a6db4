"""Refused records on small invented documents."""

import datetime as dt
import json

from auctionlake.operators import orders as OR
from auctionlake.operators import trades as TR
from auctionlake.plans.lake import Lake
from auctionlake.plans.quarantine import quarantine

ENVELOPE = "environment string, chain_id bigint, observed_at timestamp, endpoint string, source_key string, payload string"
A, B, TX = "0x" + "a" * 40, "0x" + "b" * 40, "0x" + "1" * 64
UID = "0x" + "1" * 64 + "a" * 40 + "0000000f"
TERMS = {"owner": A, "sellToken": A, "buyToken": B, "sellAmount": "1", "buyAmount": "2"}
ORDER = TERMS | {"uid": UID, "validTo": 15, "kind": "sell", "partiallyFillable": False}
TRADE = TERMS | {"orderUid": UID, "txHash": TX}


def test_each_record_is_on_one_side_and_kept_once(spark, tmp_path):
    def docs(*bodies):
        texts = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
        return spark.createDataFrame([("p", 1, dt.datetime(2025, 4, 1), "x", "k", text) for text in texts], ENVELOPE)

    stages = {
        # Text cut short, a bare number, and an order without its uid are refused; an empty page holds nothing.
        "orders": OR.normalize_orders(docs(ORDER, ORDER, [ORDER, {"owner": A}], [], '{"uid": "0x', "7")),
        "trades": TR.normalize_api_trades(docs([TRADE, {}], [], TRADE, "[{", "[]")),
    }
    lake = Lake(spark, str(tmp_path / "lake"))
    for _ in range(2):
        got = {r.stage: (r.seen, r.accepted, r.rejected) for r in quarantine(lake, stages).collect()}
        assert got == {"orders": (6, 3, 3), "trades": (4, 1, 3)}
        kept = lake.read("quarantine")
        assert kept.count() == 6 and kept.where("reason is null or reason = ''").count() == 0
        assert {json.loads(r.record).get("object") for r in kept.where("stage = 'orders'").collect()} == {'{"owner":"' + A + '"}', '{"uid": "0x', "7"}
