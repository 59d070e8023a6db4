import random

import numpy as np
from pyspark.sql import functions as F

from auctionlake.llm.boosting import fit_trees
from auctionlake.llm.quality import fit_quality, score_quality


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(3000, 5))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    trees = fit_trees(rows[:2000], labels[:2000])
    assert np.mean((trees.scores(rows[2000:]) > 0.5) == labels[2000:]) > 0.95
    assert fit_trees(rows, np.ones(3000)).scores(rows[:2]).min() > 0.99
    assert len(fit_trees(rows[:0], labels[:0]).scores(rows[:3])) == 3


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)

    def text(good):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
        return ". ".join(words) if good else " ".join(w.upper() + rng.choice(["!!", "$$$"]) for w in words)

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    frame = spark.createDataFrame([*rows, (900, None, 0), (901, "x", None)], "doc_id long, text string, label int")
    trees = fit_quality(frame.where("doc_id % 5 > 0"))
    docs = frame.where("doc_id % 5 = 0").withColumn("score", F.lit("clashing name"))
    got = score_quality(docs, trees).where("label is not null").collect()
    assert np.mean([(r.score >= 0.3) == r.label for r in got if r.text]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    again = fit_quality(frame.where("doc_id % 5 > 0").repartition(9))
    assert np.array_equal(again.leaf, trees.leaf)
    assert score_quality(docs.limit(0), fit_quality(frame.limit(0))).count() == 0
