import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from auctionlake.llm import ranked_search as RS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def full_ranking(docs, items, k):
    """Every item scored against every document."""
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 25 + (75 * c.total() * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                for t in terms_of(text) if c[t]
            )
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_equals_full_ranking(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "The", "É", "é", "x_y", "don't", *(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(8))])
    docs = [(i, " ".join(word() for _ in range(rng.choice((1, 5, 40, 200))))) for i in range(700)]
    docs += [(2000 + i, docs[7][1]) for i in range(40)] + [(3000, None), (3001, ""), (3002, "-- !"), (None, docs[7][1])]
    items = [(i, " ".join(word() for _ in range(rng.choice((1, 3, 30))))) for i in range(40)]
    items += [(50, docs[7][1]), (51, "absent"), (52, ""), (53, None), (54, "the the the w1")]
    frames = [spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    found = RS.ranked_search(frames[0].withColumn("terms", F.lit("clashing")).repartition(3), frames[1].union(frames[1]), k=10)
    assert sorted(map(tuple, found.collect())) == full_ranking(docs, items, 10)
    monkeypatch.setattr(RS, "BLOCK_BYTES", 1000)
    assert sorted(map(tuple, RS.ranked_search(*frames, k=3).collect())) == full_ranking(docs, items, 3)
    assert RS.ranked_search(frames[0].limit(0), frames[1]).count() == 0
    assert RS.ranked_search(frames[0], frames[1].limit(0)).count() == 0


def test_reading_stops_once_no_unseen_document_can_reach_the_best():
    n = 50_000
    docs = np.tile(np.arange(n), 2)
    terms = np.repeat([0, 1], n)
    impacts = np.concatenate([np.arange(n, 0, -1), np.arange(n, 0, -1)])
    lists = RS.ImpactLists(terms, docs, impacts, 2, n)
    asked = []
    look_up = lists.look_up
    lists.look_up = lambda terms, repeats, part: asked.extend(part) or look_up(terms, repeats, part)
    none = np.zeros(0, np.int64)
    scores, ids = lists.top(np.array([0, 1]), np.array([1, 2]), np.arange(n) + 5, 4, (none, none))
    assert (scores.tolist(), ids.tolist()) == ([3 * n, 3 * n - 3, 3 * n - 6, 3 * n - 9], [5, 6, 7, 8])
    assert len(asked) == RS.FIRST_DEPTH and not lists.seen.any()


def test_long_texts_are_counted_in_stretches(monkeypatch):
    text = ("Ab1 é-c " * 50).encode()
    whole = RS.count_terms(text)
    monkeypatch.setattr(RS, "STRETCH_BYTES", 7)
    assert RS.count_terms(text) == whole == {b"ab1": 50, "é".encode(): 50, b"c": 50}
