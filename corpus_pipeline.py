"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame; ``run``
writes each result under the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from auctionlake.llm.decontaminate import drop_contaminated
from auctionlake.llm.mixing import mix_sources
from auctionlake.llm.personal_data import redact
from auctionlake.llm.quality import fit_quality, score_quality
from auctionlake.llm.queries import QUALITY_THRESHOLD, labelled_quality, read
from auctionlake.llm.simhash import drop_near_duplicates
from auctionlake.session import new_run_folder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    trees = fit_quality(labelled_quality(spark, sf_dir, docs))
    return score_quality(docs, trees).where(F.col("score") >= QUALITY_THRESHOLD).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def keep_benchmarks_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths brought up to date."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's share asks for, numbered by
    ``epoch`` from 1."""
    mixed = mix_sources(docs, weights=(5, 2, 1), max_epochs=3).where("repeats > 0")
    return mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), "repeats"))).drop("repeats")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_benchmarks_out),
    ("personal data", redact_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the mix."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
