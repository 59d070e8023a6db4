from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from auctionlake.llm.mixing import mix_sources


def water_fill(sizes, weights, epochs):
    """Targets by resharing what capped sources cannot take, step by step."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    total, done = sum(sizes.values()), {}
    while True:
        free = [n for n in names if n not in done]
        left = total - sum(done.values())
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = [n for n in free if share[n] > epochs * sizes[n]]
        if not over:
            return done | share
        done |= {n: epochs * sizes[n] for n in over}


def test_targets_and_words_taken(spark):
    rows = []
    for s, (name, docs) in enumerate([("b", 900), ("a", 40), ("é", 300), ("Z", 5), (None, 200), ("empty", 3)]):
        rows += [(s * 1000 + i, " ".join(["w"] * (i % 37 + 1)) if name != "empty" else None, name) for i in range(docs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clashing"))
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in got:
        assert r.size == len((r.text or "").split())
        assert 0 <= r.repeats <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.repeats
        target[r.source] = r.target
        longest[r.source] = max(longest[r.source], r.size)
    want = water_fill(sizes, (5, 2, 1), 3)
    for name in sizes:
        assert target[name] == pytest.approx(want[name])
        assert abs(taken[name] - want[name]) <= longest[name] / 2 + 1e-6
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.repeats) for r in again) == sorted((r.doc_id, r.repeats) for r in got)


def test_no_documents_and_no_words(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    [row] = mix_sources(spark.createDataFrame([(None, None, None)], schema)).collect()
    assert (row.size, row.source_size, row.target) == (0, 0, 0.0)


def test_empty_texts_keep_to_the_limit(spark):
    rows = [(i, "w w" if i % 5 == 0 else "", "a") for i in range(200)] + [(1000 + i, "w " * 50, "b") for i in range(100)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_epochs=3).collect()
    assert {r.repeats for r in got if r.source == "a"} == {3}
