"""Counting tokens with a cache, so that no text is encoded twice."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.llm.vocabularies import Encoder, Memory, Vocabulary
from auctionlake.operators.joins import small
from auctionlake.plans.lake import Lake
from auctionlake.session import fixed

# A text with more than this share of all rows is looked up by broadcast; there are at most as
# many such texts as the inverse, whatever the size of the table.
FREQUENT = 0.001


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(digest, n_tokens) of texts given as (digest, content)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        sizes = Memory(lambda words: map(len, encoder.ids(words)), most=500_000)
        for batch in batches:
            counts = [sum(sum(sizes.look_up(words)) for words in encoder.words(content.as_py())) for content in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return texts.mapInArrow(count, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, cache: Lake) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text).

    ``cache`` keeps the count of each text under the SHA-256 of its content, in a table for each
    tokenizer version. Only texts that it lacks are encoded, each once however many rows have
    it, and added to it; a later run over the same or a grown table encodes what is new. Content
    is compared after making each run of white space one space, where the tokenizer does that
    itself. If a run stops half-way or two run at once, the cache may get a count twice, which
    changes nothing.

    Null counts as an empty text: 0 bytes, 0 tokens. ``n_bytes`` are those of the text in UTF-8.
    Repeated rows each give a row. Other columns are ignored.
    """
    table = f"token_counts_{vocabulary.digest[:32]}"
    like = docs.sparkSession.createDataFrame([], "digest binary, n_tokens long")
    text = F.coalesce("text", F.lit(""))
    content = F.regexp_replace(text, r"[\t\n\f\r ]{2,}|[\t\n\f\r]", " ") if vocabulary.folds_spaces else text
    digest = F.unhex(F.sha2(content, 256)).alias("digest")

    rows = fixed(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest))
    copies = fixed(rows.groupBy("digest").count())
    missing = fixed(copies.select("digest").join(cache.read(table, like), "digest", "left_anti"))
    # Copies are merged before the shuffle. Where few texts are new, only those are shuffled.
    texts = docs.select(digest, content.alias("content")).groupBy("digest").agg(F.any_value("content").alias("content"))
    cache.append(table, _encode(texts.join(small(missing), "digest", "left_semi"), vocabulary))

    counts = cache.read(table, like).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    frequent = copies.where(F.col("count") > FREQUENT * rows.count()).select("digest")
    frequent = F.broadcast(fixed(counts.join(F.broadcast(frequent), "digest")))
    rest = rows.join(frequent, "digest", "left_anti").join(counts, "digest")
    return rows.join(frequent, "digest").unionByName(rest).select("doc_id", "n_bytes", "n_tokens")
