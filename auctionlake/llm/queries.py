"""Corpus reports: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.llm.alignment import align_tokens, with_link_counts
from auctionlake.llm.chat import format_conversations
from auctionlake.llm.decontaminate import benchmark_overlaps
from auctionlake.llm.language import fit_languages, predict_language
from auctionlake.llm.licenses import find_licenses
from auctionlake.llm.mixing import mix_sources
from auctionlake.llm.personal_data import with_personal_data
from auctionlake.llm.quality import fit_quality, score_quality
from auctionlake.llm.ranked_search import ranked_search
from auctionlake.llm.simhash import near_duplicate_groups
from auctionlake.llm.token_counts import count_tokens
from auctionlake.llm.vocabularies import Vocabulary
from auctionlake.llm.warc import indexed_captures, read_captures, write_archives, write_index
from auctionlake.operators.joins import small
from auctionlake.plans.lake import Lake
from auctionlake.session import new_run_folder

QUALITY_THRESHOLD = 0.3
LABELLED_ROWS = 20_000
CONTEXT_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document falls in, by the CRC-32 of its id as text; -1 without id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(-1))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; fold 1 of 3 is held out from learning."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(3) == 1).alias("held_out"))
    trees = fit_languages(docs.where("not held_out"))
    return predict_language(docs.drop("lang"), trees).drop("text")


def labelled_quality(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """(text, label) of about ``LABELLED_ROWS`` documents outside the held-out fold 0 of 5.

    The sample is drawn from the labels, so that only its texts are looked up.
    """
    labels = read(spark, data_dir, "labels").where((_fold(5) != 0) & F.col("quality").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    keep = int(min(1.0, LABELLED_ROWS / max(1, labels.count())) * (1 << 30))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < keep)
    return docs.select("doc_id", "text").join(small(sample), "doc_id").select("text", "label")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document; fold 0 of 5 is held out from learning."""
    docs = read(spark, data_dir, "documents")
    trees = fit_quality(labelled_quality(spark, data_dir, docs))
    scored = score_quality(docs.select("doc_id", "text"), trees)
    return scored.select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    return mix_sources(read(spark, data_dir, "documents"), weights=(5, 2, 1), max_epochs=3).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, one row per document and item."""
    return benchmark_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal logged conversation as chat-markup text."""
    return format_conversations(read(spark, data_dir, "conversations"))


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches by kind, their digest, and all spans."""
    found = with_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [
        F.expr(f"cast(size(filter(pattern_spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
        for kind in ("email", "ip", "card", "phone")
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_listed("pattern_spans").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as found in the capture index of web archives written from ``pages``."""
    folder = new_run_folder(spark, "web-archive")
    write_archives(read(spark, data_dir, "pages"), f"{folder}/archive")
    write_index(read_captures(spark, f"{folder}/archive"), f"{folder}/index")
    return indexed_captures(spark, f"{folder}/index").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "file", "offset", "length"
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in documents, with their place and how much of each matched."""
    return find_licenses(read(spark, data_dir, "documents"))


def _vocabulary(name: str, folder: str | None) -> Vocabulary:
    """A public tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None, cache: Lake | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it goes beyond a context of 2,048 tokens.
    Without a ``cache`` of earlier counts, a new one is begun."""
    counted = count_tokens(
        read(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json", tokenizers), cache or Lake.fresh(spark, "token-counts")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document, with a
    digest of the groups and how usual its links are in all documents."""
    vocabularies = (_vocabulary(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokens(read(spark, data_dir, "documents"), *vocabularies)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)
