"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.llm.text import word_count
from auctionlake.operators.joins import small
from auctionlake.session import fixed

BUCKETS = 1 << 14


def _draw(seed: int) -> Column:
    """A row's fixed place in the random order of its source, from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.lit("|"), "text"), 2)


def source_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """(source, source_size) with each source's ``target`` number of words.

    Sources take ``weights`` in turn, by name with null last. The words of all sources are
    shared out by weight; a source stops at ``max_epochs`` times its own size and what it
    can't take goes to the others by weight, until none is above. That point is a water
    level: sources stop in order of limit over weight, so running sums find it at once.
    One row per source passes through one task here, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("place", (F.row_number().over(by_name) - 1) % len(weights)).select(
        "source",
        "source_size",
        F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place")).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("limit"),
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    unmet = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighed.withColumn("level", left / unmet)
    # The level holds from the first source that it leaves below its limit.
    final = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    return level.withColumn("water", final.over(everyone)["level"]).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("water") * F.col("weight"), F.col("limit"))).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 17
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source, any others) with ``size``,
    ``source_size``, ``target`` and ``repeats``, the times the mix takes it.

    A source whose target is 2.3 times its size takes each document twice, and once more
    those that come first in a seeded random order until 0.3 of its words are reached, to
    within half a document. The same rows and seed give the same mix, however the rows are
    split. Only one number per source, the place in that order where the extra repetition
    ends, meets the documents, so texts are never shuffled. Null and empty texts have size
    0 and are repeated like others. A null source is a source. Exact repeats of a row are
    taken alike.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "repeats")]
    docs = docs.select(*own)
    sizes = fixed(docs.select("source", word_count().alias("size"), _draw(seed).alias("draw")))
    width = (1 << 62) // BUCKETS
    buckets = sizes.groupBy("source", F.expr(f"draw div {width}").alias("bucket")).agg(F.sum("size").alias("held"))
    sources = buckets.groupBy("source").agg(F.sum("held").alias("source_size"))
    shares = source_targets(sources, weights, max_epochs).select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("ratio"),
    )
    shares = fixed(
        shares.withColumn("whole", F.floor(F.col("ratio") + 1e-9)).withColumn(
            "extra", F.greatest(F.lit(0.0), (F.col("ratio") - F.col("whole")) * F.col("source_size"))
        )
    )
    shares = small(shares)

    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossing = (
        buckets.withColumn("upto", F.sum("held").over(running))
        .join(shares, F.col("source").eqNullSafe(F.col("of")))
        .where("upto - held <= extra and extra < upto and extra >= 0.5")
        .select("of", "bucket", (F.col("upto") - F.col("held")).alias("before"), "extra")
    )
    in_order = Window.partitionBy("of").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        sizes.join(small(crossing), F.col("source").eqNullSafe(F.col("of")) & F.expr(f"draw div {width} = bucket"))
        .withColumn("upto", F.col("before") + F.sum("size").over(in_order))
        .groupBy("of", "bucket")
        .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("extra"), F.col("draw"))).alias("last"))
        .select("of", F.coalesce("last", F.expr(f"bucket * {width} - 1")).alias("last"))
    )
    plan = shares.join(ends.withColumnRenamed("of", "ended"), F.col("of").eqNullSafe(F.col("ended")), "left").select(
        "of", "source_size", "target", "whole", F.coalesce("last", F.lit(-1)).alias("last")
    )
    return docs.join(small(fixed(plan)), F.col("source").eqNullSafe(F.col("of"))).select(
        *own,
        word_count().alias("size"),
        "source_size",
        "target",
        (F.col("whole") + (_draw(seed) <= F.col("last")).cast("long")).alias("repeats"),
    )
