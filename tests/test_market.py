"""Market reports on small invented rows; expected values are worked out by hand."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from auctionlake.functions import amounts as A
from auctionlake.operators import market as MK

K = ("test", 1)
DAY = datetime(2025, 3, 1, tzinfo=timezone.utc)
BIG = 2**256 - 1
TRADES = (
    "environment string, chain_id long, tx_hash string, log_index int, order_uid string, block_timestamp timestamp, owner string, "
    "sell_token string, sell_amount string, buy_amount string, source string"
)


def at(hours):
    return DAY + timedelta(hours=hours)


def rows(df, *columns):
    out = df.select(*columns) if columns else df
    return sorted((tuple(r) for r in out.collect()), key=str)


def test_exact_arithmetic(spark):
    cases = [(BIG, BIG, 3), (7, 3, 2), (0, 5, 9), (BIG, BIG, BIG - 1), (1, 1, 0), (10**40, 10**30 + 1, 10**26)]
    frame = spark.createDataFrame([tuple(map(str, c)) for c in cases] + [(None, "1", "1")], "a string, b string, c string")
    got = frame.select("a", "b", "c", A.ratio("a", "b", "c").alias("down"), A.ratio("a", "b", "c", up=True).alias("up"), A.minus("b", "a").alias("less")).collect()
    for r in got:
        if r.a is None:
            assert (r.down, r.up, r.less) == (None, None, None)
            continue
        a, b, c = int(r.a), int(r.b), int(r.c)
        assert r.less == str(b - a)
        assert (r.down, r.up) == ((str(a * b // c), str(-(-a * b // c))) if c else (None, None))
    total = frame.agg(A.exact_sum("a").alias("a"), A.exact_sum("b").alias("b")).first()
    assert (int(total.a), int(total.b)) == (sum(c[0] for c in cases), sum(c[1] for c in cases) + 1)


def test_order_execution(spark):
    trades = [
        (*K, "t1", 4, "sell", at(5), "o", "a", "10", "21", "rpc"), (*K, "t1", 0, "sell", at(1), "o", "a", "10", "21", "api"),
        (*K, "t2", 0, "sell", None, "o", "a", str(BIG), str(BIG), "api"), (*K, "t3", 1, "buy", at(1.0001), "o", "a", "30", "11", "rpc"),
        (*K, "t4", 1, "unknown", at(1), "o", "a", "1", "1", "rpc"), (*K, "t5", 1, "zero", at(1), "o", "a", "1", "1", "rpc"),
    ]
    orders = [
        (*K, "sell", "sell", "3", "7", at(4)), (*K, "buy", "buy", "100", "33", at(2)), (*K, "idle", "sell", "1", "1", at(0)), (*K, "zero", "sell", "0", "1", at(0)),
    ]
    listed = [(*K, 1, "sell"), (*K, 2, "sell"), (*K, 2, "sell"), ("other", 1, 3, "sell")]
    got = MK.order_execution(
        MK.fills(spark.createDataFrame(trades, TRADES)),
        spark.createDataFrame(orders, "environment string, chain_id long, order_uid string, kind string, sell_amount string, buy_amount string, creation_date timestamp"),
        spark.createDataFrame(listed, "environment string, chain_id long, auction_id long, order_uid string"),
    )
    sold, bought = BIG + 10, BIG + 21
    assert rows(got, "order_uid", "trades", "sold", "bought", "surplus", "auctions", "seconds_to_fill") == [
        ("buy", 1, "30", "11", "3", 0, -3600), ("sell", 2, str(sold), str(bought), str(bought + -sold * 7 // 3), 2, 3600), ("zero", 1, "1", "1", None, 0, 3600),
    ]


def test_price_as_of_equals_search_of_all_prices(spark):
    prices = [(*K, t, at(h), float(p)) for t, h, p in [("a", 1, 10), ("a", 1.5, 11), ("a", 30, 12), ("a", 30.25, 13), ("b", 2, 5)]]
    asked = [(*K, t, at(h / 4), i) for i, (t, h) in enumerate((t, h) for t in "abc" for h in range(0, 140, 3))]
    got = MK.with_price_as_of(
        spark.createDataFrame(asked, "environment string, chain_id long, token string, at timestamp, id int"),
        spark.createDataFrame(prices, "environment string, chain_id long, token string, observed_at timestamp, price double"),
    )
    want = {i: max(((t, p) for *_, token, t, p in prices if token == asked_token and t <= time), default=(None, None))[1] for *_, asked_token, time, i in asked}
    assert {r.id: r.price for r in got.collect()} == want and got.count() == len(asked)


def test_daily_market_report(spark):
    trades = [
        (*K, "t1", 1, "u1", at(2), "x", "a", "10", "1", "rpc"), (*K, "t2", 1, "u2", at(3), "x", "A", "5", "1", "rpc"),
        (*K, "t3", 1, "u3", at(26), "y", "b", "7", "1", "rpc"), (*K, "t4", 1, "u4", None, "y", "a", "7", "1", "api"),
    ]
    fees = [(*K, "t1", 1, "u1", 0, "a", "2"), (*K, "t3", 1, "u3", 0, "b", "2"), (*K, "t4", 1, "u4", 0, "a", "9")]
    # Prices of 0 and of text that is no number are as if never observed.
    bodies = [("0xa", 1, '{"price": 2.0}'), ("0xA", 2.5, "3"), ("0xa", 2.75, "0"), ("0xa", 2.8, '{"price": null}'), ("0xa", 2.5, "2.5")]
    responses = [(*K, "native_price", token, at(h), body) for token, h, body in bodies]
    hexed = spark.createDataFrame(trades, TRADES).withColumn("sell_token", F.concat(F.lit("0x"), "sell_token"))
    got = MK.daily_market_report(
        hexed,
        spark.createDataFrame(fees, "environment string, chain_id long, tx_hash string, log_index int, order_uid string, fee_index int, token string, amount string").withColumn("token", F.concat(F.lit("0x"), "token")),
        spark.createDataFrame(responses, "environment string, chain_id long, endpoint string, source_key string, observed_at timestamp, payload string"),
    )
    assert rows(got.drop("environment", "chain_id")) == [(date(2025, 3, 1), 2, 1, 35.0, 4.0, 0), (date(2025, 3, 2), 1, 1, 0.0, 0.0, 1)]


def test_solver_scoreboard(spark):
    frame = lambda data, ddl: spark.createDataFrame([(*K, *r) for r in data], f"environment string, chain_id long, {ddl}")
    got = MK.solver_scoreboard(
        frame([(1, "s1"), (2, "s1"), (3, "s2"), (4, "")], "auction_id long, winner string"),
        frame([(1, "s1", "100"), (1, "s2", "99"), (1, "s1", "20"), (2, "s1", "x"), (2, "s2", "5"), (3, "s2", "9"), (3, "S1", "10")], "auction_id long, solver string, score string"),
        frame([(1, "t1"), (1, "t9"), (3, "t3")], "auction_id long, tx_hash string"),
        frame([("t1", "s1"), ("t8", "s3")], "tx_hash string, solver string"),
        frame([("t1", "u1"), ("t1", "u1"), ("t1", "u2"), ("t7", "u1")], "tx_hash string, order_uid string"),
    )
    assert rows(got.drop("environment", "chain_id")) == [("s1", 3, 2, 1, 1, 2, "1"), ("s2", 3, 1, 1, 0, 0, "-1"), ("s3", 0, 0, 0, 1, 0, "0")]


def test_order_book_equals_every_order_at_every_midnight(spark):
    orders = [  # uid, kind, amount, created, ended, in hours
        ("full", "sell", 100, 0, 200), ("part", "sell", BIG, 5, 100), ("huge", "sell", BIG, 24, 96), ("buy", "buy", 50, 30, 60),
        ("old", "sell", 9, -500, 49), ("brief", "sell", 9, 25, 47), ("none", "other", 9, 0, 200), ("undated", "sell", 9, 0, 200),
    ]
    fills = [("full", 40, 30), ("full", 60, 72), ("part", 1, 25), ("part", 2, 26), ("buy", 20, 48), ("old", 8, -400), ("undated", 9, None), ("buy", 1, 59)]
    frame = spark.createDataFrame(
        [(*K, uid, kind, "a", "b", str(n), str(n), at(c), at(e)) for uid, kind, n, c, e in orders],
        "environment string, chain_id long, order_uid string, kind string, sell_token string, buy_token string, sell_amount string, buy_amount string, creation_date timestamp, ended_at timestamp",
    )
    trades = spark.createDataFrame(
        [(*K, "t", i, uid, None if h is None else at(h), "o", "a", str(n), str(n), "rpc") for i, (uid, n, h) in enumerate(fills)], TRADES
    )
    want = []
    for day in range(1, 7):
        left = {
            (uid, kind): n - sum(f for u, f, h in fills if u == uid and (h is None or h <= 24 * day))
            for uid, kind, n, created, ended in orders if created <= 24 * day < ended and kind != "other"
        }
        left = {k: v for k, v in left.items() if v > 0}
        if left:
            want.append((date(2025, 3, 1 + day).isoformat(), len(left), *(str(sum(v for (_, k), v in left.items() if k == kind)) for kind in ("sell", "buy"))))
    got = MK.order_book(frame, trades, date(2025, 3, 2), date(2025, 3, 7))
    assert rows(got.select(F.date_format("book_time", "yyyy-MM-dd"), "open_orders", "sell_left", "buy_left")) == want
