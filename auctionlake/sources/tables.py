"""Reading input tables.

Inputs are Parquet tables named after what they hold (``rpc_logs``, ``order_docs``,
...). Zone-less timestamps are read as UTC instants so that every later comparison
and output uses ``timestamp``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auctionlake.session import prepare

SCOPE = ["environment", "chain_id"]

INPUT_TABLES = (
    "deployments",
    "checkpoints",
    "block_headers",
    "rpc_logs",
    "order_docs",
    "trade_docs",
    "competition_docs",
    "api_responses",
    "token_calls",
    "bundle_manifests",
    "bundle_rows",
    "fetch_attempts",
)


class Split(NamedTuple):
    """Rows that passed validation and rows that did not, with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def as_utc(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamp columns to UTC timestamps."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.col(f.name).cast("timestamp").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` (a file or a folder of parts)."""
    prepare(spark)
    return as_utc(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
