import random

from pyspark.sql import functions as F

from auctionlake.llm import decontaminate
from auctionlake.llm.decontaminate import benchmark_overlaps


def words(rng, n):
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def test_finds_planted_passages_only(spark):
    rng = random.Random(2)
    items = [(i, words(rng, rng.choice((9, 15, 40, 60)))) for i in range(30)]
    docs, want = [], {}
    for d in range(200):
        text = words(rng, rng.choice((0, 5, 80, 600)))
        if d % 4 == 0:
            item_id, passage = items[d % 30]
            passage = list(passage)
            if len(passage) > 9:
                for at in range(5 + d % 3, len(passage), 9):
                    passage[at] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = passage
            want[d, item_id] = at
        docs.append((d, ", ".join(text).upper()))
    docs += [(1000, None), (None, ""), (1001, " ".join(["same"] * 3000))]
    benchmark = [(i, " ".join(t)) for i, t in items] + [(98, None), (99, "w1 w2 w3"), (None, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clashing"))
    got = benchmark_overlaps(frame, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == set(want)
    for r in got:
        at, length = want[r.doc_id, r.item_id], len(dict(items)[r.item_id])
        assert at <= r.first_token <= at + 9 and at + length - 12 <= r.last_token < at + length
        assert r.identity >= 0.8


def test_finds_passages_with_any_fifth_of_their_words_replaced(spark):
    rng = random.Random(5)
    items = [(i, words(rng, rng.choice((8, 10, 15, 20, 25, 40)))) for i in range(600)]
    docs = []
    for item_id, passage in items:
        copy = list(passage)
        for at in rng.sample(range(len(copy)), len(copy) // 5):
            copy[at] = "changed"
        docs.append((item_id, " ".join(words(rng, rng.choice((0, 30))) + copy + words(rng, rng.choice((0, 30))))))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i, _ in items]


def test_finds_passages_in_scripts_without_spaces(spark):
    items = [(1, "春天来了花园里的花都开了"), (2, "きのうはともだちとえいがをみました"), (3, "เมื่อวานนี้เราไปตลาดด้วยกัน"), (4, "𠀀𠀁𠀂𠀃𠀄𠀅𠀆𠀇𠀈")]
    docs = [(i, f"前文{text}後文 and more") for i, text in items] + [(5, "天气很好我们去公园散步吧")]
    frames = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    assert sorted((r.doc_id, r.item_id, r.identity) for r in benchmark_overlaps(*frames).collect()) == [(i, i, 1.0) for i, _ in items]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c d e f g h i j k l")], "item_id long, text string")
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert benchmark_overlaps(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in benchmark_overlaps(docs.union(docs), items).collect()][0][:4] == (1, 7, 0, 11)


def test_finds_what_a_search_of_all_places_finds(spark):
    """Documents with stretches of items from any place and of any length: those of 18 tokens (or
    the whole item) with four fifths of them equal count, shorter ones don't."""
    rng = random.Random(8)
    items = [(i, words(rng, rng.choice((12, 30, 60)))) for i in range(20)]
    docs = []
    for d in range(300):
        _, item = items[d % 20]
        length = rng.choice((8, 9, 12, 18, 24))
        start = rng.choice((0, len(item) - length, rng.randint(0, max(0, len(item) - length))))
        docs.append((d, words(rng, 30) + item[max(0, start) : max(0, start) + length] + words(rng, 30)))

    def best(doc, item):
        """The greatest share of equal tokens of any 18 in a row, or of the item if it is shorter."""
        size = min(18, len(item))
        return max(
            sum(doc[at + i] == item[first + i] for i in range(size)) / size
            for first in range(len(item) - size + 1) for at in range(len(doc) - size + 1)
        )

    want = {(d, d % 20) for d, text in docs if best(text, items[d % 20][1]) >= 0.8}
    frames = [spark.createDataFrame([(i, " ".join(t)) for i, t in rows], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(*frames).collect()}
    assert got == want and 0 < len(want) < 250


def test_blocks_of_the_benchmark_change_nothing(spark, monkeypatch):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(4)]
    docs = [(i, f"before {text} after") for i, text in items] + [(9, "none of these words is in any item at all")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, decontaminate.benchmark_overlaps(*frames).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_TOKENS", 30)
    assert [row[:2] for row in whole] == [(i, i) for i in range(4)]
    assert sorted(map(tuple, decontaminate.benchmark_overlaps(*frames).collect())) == whole
