import base64
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from auctionlake.llm.versions import compare_versions, differences, paragraph_digests, peel, sketch


def paragraphs(rng, n):
    return "\n".join(" ".join(f"w{rng.randint(0, 9999)}" for _ in range(rng.randint(0, 12))) for _ in range(n))


def test_peeling_recovers_exactly_what_differs():
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, 60, 3000):
        shared, a, b = (rng.integers(0, 1 << 63, size, np.uint64) for size in (500, n, n // 2))
        sides = [(np.zeros(500 + len(x), np.int64), np.concatenate([shared, x])) for x in (a, b)]
        made = [sketch(*side, 1, 3 * (n + 8)) for side in sides]
        _, digests, way, stuck = peel(made[0].minus(made[1]))
        assert not len(stuck)
        assert set(digests[way == 1].tolist()) == set(a.tolist()) and set(digests[way == -1].tolist()) == set(b.tolist())
        assert differences(*sides, 1).tolist() == [[n, n // 2]]
    assert len(peel(sketch(np.zeros(900, np.int64), a[:900], 1, 24))[3]) == 1


def test_digests_of_a_text_do_not_depend_on_its_neighbours():
    rng = random.Random(2)
    texts = [t.encode() for t in ("", "a", " \n\n ", "same same\nsame same", *(paragraphs(rng, n) for n in range(40)))]
    of, digests = paragraph_digests(texts)
    for i, text in enumerate(texts):
        alone = paragraph_digests([text])[1].tolist()
        assert digests[of == i].tolist() == alone and len(set(alone)) == len(alone)


def test_likeness_equals_that_of_the_sets(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        text, other = paragraphs(rng, i * 3), paragraphs(rng, i)
        rows.append((i, text, text[: len(text) // 2] + other, other))
    rows += [(100, None, "", "a b"), (101, "same", "same", None), (None, "x " * 400_000, "x " * 399_990, "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")
    got = compare_versions(frame.withColumn("fingerprint", F.lit("clashing")), {"edit": "edited", "next": "next"}).collect()
    assert len(got) == len(rows)
    sets = lambda t: set(paragraph_digests([(t or "").encode()])[1].tolist())
    for r, (doc_id, text, edited, other) in zip(got, rows, strict=True):
        a, b, c = sets(text), sets(edited), sets(other)
        assert r.doc_id == doc_id
        assert r.near_edit == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert r.near_next == pytest.approx(len(a & c) / len(a | c) if a | c else 1)
        assert (r.fingerprint == r.fingerprint_edit) == (a == b)
        assert len(base64.b64decode(r.fingerprint)) == 24 * 16
    assert compare_versions(frame.limit(0), {"edit": "edited"}).count() == 0
