"""Finding benchmark passages in training documents with spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.operators.joins import small
from auctionlake.session import fixed

# Token positions that each seed compares; those in between may differ. However a fifth of
# the tokens of a passage of eight or more are replaced, one of these seeds fits somewhere.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
MIN_TOKENS = 8
MARGIN = 4
WINDOW = 18
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words.
UNSPACED = r"[\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"
BLOCK_TOKENS = 100_000


def _token_hashes(text: str) -> Column:
    """64-bit hashes of the lower-cased runs of letters and digits; in scripts written without
    spaces, of each letter."""
    whole = F.coalesce(F.col(text), F.lit(""))
    spaced = F.when(whole.rlike(UNSPACED), F.regexp_replace(whole, UNSPACED, " $0 ")).otherwise(whole)
    tokens = F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _seed_hashes(hashes: str, position: str) -> Column:
    """The hash of each seed laid at a position; a seed's number is part of its hash."""
    at = [[F.get(F.col(hashes), F.col(position) + F.lit(i)) for i in seed] for seed in SEEDS]
    return F.array(*[F.xxhash64(F.lit(number), *tokens) for number, tokens in enumerate(at)])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_identity: float = 0.8) -> DataFrame:
    """Benchmark passages in ``docs`` (doc_id, text), one row per document and item.

    Every position of every text is hashed under three seeds that skip fixed token
    positions, and joined with the same hashes of ``benchmark`` (item_id, text). Around a
    hit, the tokens of item and document are compared one by one: first up to 18 of them,
    then, if too few agree, the whole item. At least ``min_identity`` of either must agree,
    so a passage is found with up to a fifth of its words replaced, wherever they are.

    Columns: doc_id, item_id, first_token and last_token (where in the document, from 0),
    hits (positions confirmed) and identity (the best share of equal tokens).

    The benchmark is the query set: it is joined in blocks of about 100,000 tokens, each
    small enough to broadcast, however many there are. Null texts have no tokens. Items
    shorter than 8 tokens match nothing: so few words recur by chance.
    Repeated rows count as one; rows with a null id share one result. Other columns are
    ignored.
    """
    items = fixed(benchmark.select("item_id", _token_hashes("text").alias("item")).distinct().withColumn("key", F.xxhash64("item_id", "item")))
    tokens = items.agg(F.sum(F.size("item"))).first()[0] or 0
    blocks = int(tokens // BLOCK_TOKENS) + 1
    # From here to the confirmed hits all expressions compile into one stage, so that tokens
    # are looked up in place; a function with a lambda would copy them for every position.
    tokens_of = docs.select("doc_id", _token_hashes("text").alias("doc"))
    last = F.size("doc") - 1 - min(s[-1] for s in SEEDS)
    positions = tokens_of.select("doc_id", "doc", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    keyed = positions.select("doc_id", "doc", "at", F.explode(_seed_hashes("doc", "at")).alias("seed"))
    found = None
    for block in range(blocks):
        part = items.where((F.pmod("key", F.lit(blocks)) == block) & (F.size("item") >= MIN_TOKENS))
        seeds = part.select(
            "key", "item", F.posexplode("item").alias("item_at", "token")
        )
        seeds = seeds.select("key", "item", "item_at", F.posexplode(_seed_hashes("item", "item_at")).alias("number", "seed"))
        spans = F.get(F.array(*[F.lit(s[-1]) for s in SEEDS]), F.col("number"))
        # The window never runs past the item's end, so it holds as many tokens wherever the hit is.
        start = F.greatest(F.lit(0), F.least(F.col("item_at") - MARGIN, F.size("item") - WINDOW))
        seeds = seeds.where(F.col("item_at") + spans < F.size("item")).select(
            "key", "item_at", "seed", F.size("item").alias("length"), start.alias("from"), F.slice("item", start + 1, WINDOW).alias("near"),
        )
        hits = keyed.join(F.broadcast(seeds), "seed").withColumn("start", F.expr("at - item_at + `from`"))
        equal = sum(
            F.coalesce((F.get("near", F.lit(i)) == F.get("doc", F.col("start") + i)).cast("int"), F.lit(0))
            for i in range(WINDOW)
        )
        # Only where the window differs too much is the stretch kept that the whole item would cover.
        begin, near = F.expr("at - item_at"), equal / F.size("near")
        hits = hits.select(
            "doc_id", "key", "start", begin.alias("begin"), F.size("near").alias("width"), F.size("doc").alias("doc_size"), near.alias("near"),
            F.when(near < min_identity, F.slice("doc", F.greatest(begin, F.lit(0)) + 1, F.col("length") + F.least(begin, F.lit(0)))).alias("stretch"),
        )
        hits = hits.join(F.broadcast(part), "key")
        pairs = F.zip_with("stretch", F.slice("item", F.lit(1) - F.least("begin", F.lit(0)), F.size("item")), lambda a, b: a == b)
        whole = F.when(F.col("stretch").isNotNull(), F.size(F.filter(pairs, lambda same: same)) / F.size("item"))
        hits = hits.select("*", F.coalesce(whole, "near").alias("identity")).where(F.col("identity") >= min_identity)
        start, width = (F.when(F.col("stretch").isNull(), F.col(a)).otherwise(b) for a, b in (("start", F.col("begin")), ("width", F.size("item"))))
        hits = hits.select(
            "doc_id", "item_id", F.greatest(start, F.lit(0)).alias("start"), F.least(start + width, "doc_size").alias("end"), "identity"
        )
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "item_id").agg(
        F.min("start").alias("first_token"),
        (F.max("end") - 1).alias("last_token"),
        F.count("*").alias("hits"),
        F.max("identity").alias("identity"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_identity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage. Rows without a doc_id
    stay, as the passage can't be traced to one of them."""
    leaks = benchmark_overlaps(docs, benchmark, min_identity).select("doc_id").distinct()
    return docs.join(small(fixed(leaks)), "doc_id", "left_anti").select(*docs.columns)
