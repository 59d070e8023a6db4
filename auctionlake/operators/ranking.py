"""Row numbers within large groups without sending a group to one task.

``row_number()`` over ``Window.partitionBy(scope)`` moves every row of a scope into
one task; a single chain can hold millions of rows. Here the rows are instead sorted
globally on a unique key (a range shuffle that splits even one hot scope across many
tasks), each sorted partition counts its rows, and a running total over those counts
(one row per partition, a few thousand at most) turns positions inside a partition
into positions inside the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def group_row_numbers(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``group`` when rows are
    ordered by ``order``. ``group`` + ``order`` must identify a row uniquely, so the
    result does not depend on how the data is split."""
    ordered = df.orderBy(*[F.col(g).asc() for g in group], *order)
    tagged = ordered.withColumn("__mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("__mid"), _POS_BITS).alias("__part"),
        F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("__pos"),
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
    ).select("__part", F.coalesce("__before", F.lit(0)).alias("__before"))
    numbered = tagged.join(F.broadcast(offsets), "__part").withColumn(
        "__global", F.col("__before") + F.col("__pos")
    )
    first = numbered.groupBy(*group).agg(F.min("__global").alias("__first"))
    return (
        numbered.join(first, list(group))
        .withColumn(name, (F.col("__global") - F.col("__first") + 1).cast("bigint"))
        .drop("__mid", "__part", "__pos", "__before", "__global", "__first")
    )
