"""The contract registry: which addresses to decode, and with which events.

The registry (``deployments``) is configuration: one row per chain scope and contract,
with the contract's ABI. Topic hashes depend only on the distinct ABI texts, so those
few texts are read on the driver, parsed once, and joined back as a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.functions import abi as A
from auctionlake.functions import hexcols as H
from auctionlake.operators.joins import BROADCAST_ROW_LIMIT
from auctionlake.sources.tables import SCOPE

# Distinct ABI texts are configuration; a registry with more than this is refused.
MAX_DISTINCT_ABIS = 10_000


def _key(spec: A.EventSpec) -> str:
    args = ",".join(f"{p.type.canonical}{' indexed' if p.indexed else ''} {p.name}" for p in spec.params)
    return f"{spec.name}({args})"


class Registry:
    """The registry's ABIs parsed once: the distinct ABI texts are read in one small
    job (bounded by ``MAX_DISTINCT_ABIS``), with how many registry rows use each, so
    the size of the (scope, address, topic) table is known without another job."""

    def __init__(self, spark: SparkSession, deployments: DataFrame):
        rows = deployments.groupBy("abi").count().limit(MAX_DISTINCT_ABIS + 1).collect()
        if len(rows) > MAX_DISTINCT_ABIS:
            raise ValueError("registry holds too many distinct ABIs")
        self.specs: dict[str, A.EventSpec] = {}
        catalog = []
        n_rows = 0
        for r in rows:
            events = A.events_of_abi(r["abi"])
            n_rows += r["count"] * len(events)
            for spec in events:
                self.specs.setdefault(_key(spec), spec)
                catalog.append((r["abi"], spec.name, spec.topic, _key(spec)))
        self.n_rows = n_rows
        catalog_df = spark.createDataFrame(catalog, "abi string, event_name string, topic0 string, signature string")
        self.events = (
            deployments.join(F.broadcast(catalog_df), "abi")
            .select(
                *SCOPE,
                "contract_name",
                H.with_prefix("address").alias("contract_address"),
                "event_name",
                "topic0",
                "signature",
            )
            .dropDuplicates(SCOPE + ["contract_address", "topic0"])
        )

    def events_for_join(self) -> DataFrame:
        """The (scope, address, topic) table, broadcast when its known size allows."""
        return F.broadcast(self.events) if self.n_rows <= BROADCAST_ROW_LIMIT else self.events


def event_specs(deployments: DataFrame) -> dict[str, A.EventSpec]:
    """Parsed events of every ABI in the registry, keyed by their signature text."""
    return Registry(deployments.sparkSession, deployments).specs


def contract_events(spark: SparkSession, deployments: DataFrame) -> DataFrame:
    """One row per (scope, contract address, event topic): contract and event names and
    the signature used to decode it."""
    return Registry(spark, deployments).events


def enabled_scopes(deployments: DataFrame) -> DataFrame:
    return deployments.where(F.col("enabled")).select(*SCOPE).distinct()


def scope_start_blocks(deployments: DataFrame) -> DataFrame:
    """Per enabled scope, the lowest ``from_block`` of its contracts."""
    return deployments.where(F.col("enabled")).groupBy(*SCOPE).agg(F.min("from_block").alias("start_block"))


def contract_addresses(deployments: DataFrame) -> DataFrame:
    return deployments.select(*SCOPE, H.with_prefix("address").alias("contract_address")).distinct()
