"""Netting, derived prices, app report and replaced blocks on small invented rows; expected values
are worked out by hand."""

from datetime import date, datetime, timedelta, timezone

from auctionlake.operators import reorgs as RO
from auctionlake.operators import valuation as VA

K = ("test", 1)
DAY = datetime(2025, 3, 1, tzinfo=timezone.utc)
BIG = 2**256 - 1


def at(hours):
    return DAY + timedelta(hours=hours)


def frame(spark, data, ddl):
    return spark.createDataFrame([(*K, *row) for row in data], f"environment string, chain_id long, {ddl}")


def rows(df):
    return sorted((tuple(r) for r in df.drop("environment", "chain_id").collect()), key=str)


def test_settlement_netting(spark):
    trades = [
        ("t1", 1, 5, "h5", "u1", "a", "b", str(BIG), "10"),
        ("t1", 2, 5, "h5", "u2", "a", "b", str(BIG), "20"),
        ("t1", 3, 5, "h5", "u3", "b", "a", "50", "7"),
        ("t2", 1, 5, "h5", "u1", "a", "b", "1", "1"),  # the same log again, in a higher block
        ("t2", 1, 6, "h6", "u1", "a", "b", "3", "4"),
        ("t3", 1, 6, "h6", "u4", "c", "c", "9", "9"),
    ]
    ddl = "transaction_hash string, log_index int, block_number long, block_hash string, order_uid string, sell_token string, buy_token string, sell_amount string, buy_amount string"
    assert rows(VA.settlement_netting(frame(spark, trades, ddl))) == [
        ("t1", "a", 3, str(2 * BIG), "7", "7", str(7 - 2 * BIG)), ("t1", "b", 3, "50", "30", "30", "-20"),
        ("t2", "a", 1, "3", "0", "0", "-3"), ("t2", "b", 1, "0", "4", "0", "4"), ("t3", "c", 1, "9", "9", "9", "0"),
    ]
    assert rows(VA.settlement_netting(frame(spark, [], ddl))) == []


TRADES = "order_uid string, block_timestamp timestamp, sell_token string, buy_token string, sell_amount string, buy_amount string"
RESPONSES = "endpoint string, source_key string, observed_at timestamp, payload string"


def test_prices_spread_from_reported_ones(spark):
    trades = [
        ("u1", at(1), "0xb", "0xa", "10", "30"), ("u2", at(2), "0xA", "0xb", "10", "10"),  # b: (30 + 10) x 2 / 20
        ("u3", at(3), "0xc", "0xb", "8", "2"), ("u4", at(3), "0xc", "0xd", "1", "1"),  # c: from b alone; d: from c
        ("u5", at(4), "0xb", "0xb", "1", "9"), ("u6", None, "0xb", "0xa", "1", "9"), ("u7", at(4), "0xb", "0xa", "0", "9"),
        ("u8", at(25), "0xb", "0xa", "1", "1"), ("u9", at(5), "0xe", "0xf", "1", "1"),  # no price that day, or ever
    ]
    prices = [("native_price", "0xa", at(0), "1"), ("native_price", "0xA", at(23), "2"), ("native_price", "0xe", at(5), "0")]
    got = VA.token_price_history(frame(spark, trades, TRADES), frame(spark, prices, RESPONSES))
    day = date(2025, 3, 1)
    assert rows(got) == [(day, "0xa", 0, 2.0, 0), (day, "0xb", 1, 4.0, 2), (day, "0xc", 2, 1.0, 1), (day, "0xd", 3, 1.0, 1)]


def test_app_report(spark):
    orders = [("u1", "o1", at(0), "0x1"), ("u2", "o1", at(0), "0x1"), ("u3", "o2", at(1), "0X1"), ("u4", "o1", at(0), "0x2"), ("u5", "o3", at(0), "0x9")]
    documents = [("0x1", '{"appCode":"Caf\\u00e9 ","x":{"appCode":"inner"}}'), ("0x2", '{"appCode":5,"x":NaN}'), ("0x3", '{"appCode":"unused"}')]
    trades = [
        ("u1", at(2), "0xa", "0xb", "10", "1"), ("u1", at(1), "0xa", "0xb", "1", "1"), ("u3", at(3), "0xb", "0xa", "10", "1"),
        ("u4", None, "0xa", "0xb", "10", "1"), ("unknown", at(1), "0xa", "0xb", "10", "1"),
    ]
    got = VA.app_report(
        frame(spark, orders, "order_uid string, owner string, creation_date timestamp, app_data_hash string"),
        frame(spark, documents, "app_data_hash string, full_app_data string"),
        frame(spark, trades, TRADES), frame(spark, [("native_price", "0xa", at(1.5), "3")], RESPONSES),
    )
    assert rows(got) == [("", 2, 2, 1, 1, None, 0.0), ("Café ", 3, 2, 2, 3, 5400.0, 30.0)]


def test_trace_reorgs(spark):
    headers = [
        (7, "a", at(1)), (7, "b", at(2)), (7, "a", at(3)), (7, "a", at(3)), (7, "c", at(5)),  # a came back before c took over
        (8, "d", at(2)), (9, "e", at(4)), (12, "f", at(5)), (30, "g", at(50)), (9, "h", at(50)),
    ]
    trades = [
        (7, "a", "t1", "u1"), (7, "a", "t1", "u1"), (7, "a", "t2", "u1"), (7, "b", "t3", "u1"),
        (12, "f", "t1", "u1"), (9, "e", "t2", "u1"), (7, "c", "t3", "u2"),
    ]
    scopes = spark.createDataFrame([(*K, 3), (*K, 5), ("other", 1, 1)], "environment string, chain_id long, finality_blocks int")
    got = RO.trace_reorgs(
        scopes, frame(spark, headers, "block_number long, block_hash string, observed_at timestamp"),
        frame(spark, trades, "block_number long, block_hash string, transaction_hash string, order_uid string"),
    ).drop("replaced_at")
    assert rows(got) == [(7, "a", "c", 5, True, 2, 1), (7, "b", "c", 1, False, 1, 1), (9, "e", "h", 21, True, 1, 1)]
