"""Column expressions on document text shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def word_count(text: str = "text") -> Column:
    """Number of runs of anything but ASCII whitespace; 0 for null."""
    words = F.array_remove(F.split(F.col(text), r"[\x20\x09-\x0D]+"), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def schema_with(df: DataFrame, **added: str) -> T.StructType:
    """The schema of ``df`` followed by new fields, given by name and type."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in added.items())).fields])
