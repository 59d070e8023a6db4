"""Connected groups of a link table, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.session import fixed


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Re-link each node's neighbours to the smallest node among it and them.

    With ``larger_only`` the larger neighbours move (a "large star"); otherwise the node
    and its smaller neighbours do. The minimum is aggregated before it is joined back,
    so a hub with many links is never one task's window.
    """
    ways = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger_only:
        ways = ways.unionByName(links.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = ways.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    if larger_only:
        moved = ways.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = (
            ways.join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
        )
    return moved.where("high > low").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b; long) that is not itself
    the smallest of its group; root is that smallest node.

    Alternates large and small stars until nothing moves, which takes a number of turns
    that grows with the logarithm of the longest chain. Nulls and self-links are ignored;
    an empty table gives an empty result.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    now, before = fixed(now), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        now = fixed(_stars(_stars(now, larger_only=True), larger_only=False))
