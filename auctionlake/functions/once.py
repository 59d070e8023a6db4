"""Costly values computed once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: list[Column | str], *values: Column) -> DataFrame:
    """``columns`` of each row, then the named ``values``, each computed once.

    The values are computed in a projection, where Spark compiles them, and pass a generator,
    below which later filters are not pushed. Inside the generator they would be interpreted. It is
    an outer one, since Spark puts a filter on the values, computed a second time, before others.
    """
    rows = df.select(*columns, F.array(F.struct(*values)).alias("__values"))
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != "__values"], F.inline_outer("__values"))
