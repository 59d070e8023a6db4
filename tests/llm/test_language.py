import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from auctionlake.llm.language import fit_languages, predict_language

ALPHABETS = {"aa": "abcdeé ", "bb": "abcdefg ", "cc": "xyzéß "}


def text_in(rng, lang, n):
    return "".join(rng.choice(ALPHABETS[lang]) for _ in range(n))


def plain_bits(training, text):
    """PPM code length with nested dictionaries, byte by byte."""
    seen = defaultdict(Counter)
    for t in training:
        data = b"   " + t.encode()
        for i in range(3, len(data)):
            for k in range(4):
                seen[data[i - k : i]][data[i]] += 1
    data, total = b"   " + text.encode(), 0.0
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            here = seen.get(data[i - k : i])
            if here is None:
                continue
            room = sum(here.values()) + len(here)
            if data[i] in here:
                total += math.log2(room / here[data[i]])
                break
            total += math.log2(room / len(here))
        else:
            total += 8
    return total


def test_code_lengths_match_plain_trees_and_languages_are_told_apart(spark):
    rng = random.Random(4)
    rows = [(i, text_in(rng, lang, 200), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    labelled = spark.createDataFrame([*rows, (98, None, "aa"), (99, "zzz", None)], "doc_id long, text string, lang string")
    trees = fit_languages(labelled)
    assert trees.languages == ["aa", "bb", "cc"]
    texts = ["abc éé", "g", "qqq ß abc", text_in(rng, "cc", 700_000), "", text_in(rng, "aa", 30)]
    bits = trees.code_lengths([t.encode() for t in texts])
    for row in (0, 1, 2, 4, 5):
        want = [plain_bits([t for _, t, own in rows if own == lang], texts[row]) for lang in trees.languages]
        assert bits[row] == pytest.approx(want, rel=1e-5)
    assert bits[3] == pytest.approx(sum(trees.code_lengths([b"   "[:0] + texts[3].encode()])), rel=1e-6)
    held = [(i, text_in(rng, lang, 80).upper(), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 10)]
    held += [(100, None, "und"), (101, "", "und"), (102, "12 $$ 3", "und")]
    frame = spark.createDataFrame(held, "doc_id long, text string, lang string").withColumn("score", F.lit("clashing"))
    got = predict_language(frame, trees).collect()
    assert np.mean([r.lang_pred == r.lang for r in got]) > 0.95
    assert all(0 <= r.score <= 1 and (r.score == 0) == (r.lang_pred == "und") for r in got)


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert predict_language(docs, fit_languages(empty)).first().lang_pred == "und"
