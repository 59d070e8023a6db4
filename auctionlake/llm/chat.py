"""Formatting logged conversations, keeping only the longest snapshot of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.session import fixed


def _numbered(turns: DataFrame) -> DataFrame:
    """Distinct turns with their position, and hashes of all turns up to each.

    A prefix hash is the XOR of hashes of (position, role, text), so it is a running
    aggregate over the sorted turns; two seeds make 128 bits.
    """
    content = ["position", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumn("position", F.row_number().over(order))
        .withColumn("prefix_a", F.bit_xor(F.xxhash64(F.lit(1), *content)).over(upto))
        .withColumn("prefix_b", F.bit_xor(F.xxhash64(F.lit(2), *content)).over(upto))
        .withColumn("goes_on", F.lead("position").over(order).isNotNull())
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies) of the conversations that no longer one begins with.

    Of conversations with equal turns the smallest conv_id stays; ``copies`` counts them.
    """
    prefix = ["position", "prefix_a", "prefix_b"]
    marked = fixed(_numbered(turns).select("conv_id", *prefix, "goes_on"))
    whole = marked.where("not goes_on").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    continued = marked.where("goes_on").select(*prefix).distinct()
    return whole.join(continued, prefix, "left_anti").select("conv_id", F.col("position").alias("n_turns"), "copies")


def format_conversations(turns: DataFrame, part_chars: int = 4_000_000) -> DataFrame:
    """Chat-markup text of every maximal conversation in ``turns`` (conv_id, turn, role, text).

    Logs often hold a conversation again after each turn. A conversation whose turns are
    the first turns of a longer one, or equal those of one with a smaller id, is left out.

    Columns: conv_id, part, text, n_turns, copies. A conversation is one row (part 0)
    unless its text exceeds ``part_chars``; then parts in order make up the text, so no row
    grows without bound. Each turn is rendered as ``<|im_start|>role``, its text and
    ``<|im_end|>``; the same markers inside a text get a space after ``<`` so that they
    can't end a turn. A null role is rendered as ``unknown``, a null text as empty. Turns
    sort by number, nulls first, ties by role and text; repeated rows count once. Turns
    with a null conv_id form one conversation. Other columns are ignored.
    """
    kept = maximal_conversations(turns)
    body = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
    role = F.replace(F.coalesce("role", F.lit("unknown")), F.lit("<|im_"), F.lit("< |im_"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rendered = (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .select(
            "conv_id",
            F.row_number().over(order).alias("position"),
            F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), body, F.lit("<|im_end|>\n")).alias("said"),
            F.sum(F.length(F.coalesce("text", F.lit("")))).over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ).alias("chars"),
        )
        .withColumn("part", F.expr(f"chars div {int(part_chars)}"))
    )
    parts = rendered.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("position", "said"))).alias("said"))
    kept = kept.withColumnRenamed("conv_id", "kept_id")
    return parts.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id"))).select(
        "conv_id", "part", F.array_join("said.said", "").alias("text"), "n_turns", "copies"
    )
