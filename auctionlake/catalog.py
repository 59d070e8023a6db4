"""Derived views over one folder of input tables.

``Warehouse`` builds, lazily and once per instance, every intermediate result the
reports share: landed logs and headers, the contract registry, decoded events, trades
from both sources, current orders, competitions, and so on. Each is a lazy DataFrame;
nothing is computed until a report is collected or written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.operators import backfill as BF
from auctionlake.operators import canonical as CV
from auctionlake.operators import chain_state as CS
from auctionlake.operators import competitions as CP
from auctionlake.operators import decode as DE
from auctionlake.operators import metadata as MD
from auctionlake.operators import orders as OR
from auctionlake.operators import registry as RG
from auctionlake.operators import trades as TR
from auctionlake.operators import work as WK
from auctionlake.operators.joins import BROADCAST_ROW_LIMIT
from auctionlake.sources import rpc as RPC
from auctionlake.sources.tables import INPUT_TABLES, SCOPE, Split, Tables


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Modification times and sizes of the input tables, to notice changed inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in INPUT_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            out.append((name, fs.getFileStatus(path).getModificationTime(), summary.getLength(), summary.getFileCount()))
    return tuple(out)


class Warehouse:
    """Lazy derived views over the input tables of ``data_dir``.

    Building these plans costs driver time (thousands of expression nodes), so
    :meth:`of` hands out one instance per session and folder for as long as the input
    files are unchanged; only plans are shared, never computed data.
    """

    _instances: dict[tuple, Warehouse] = {}

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """The shared instance for ``data_dir`` in this session (rebuilt when any input
        table's files change)."""
        key = (id(spark), data_dir.rstrip("/"), _fingerprint(spark, data_dir))
        if key not in cls._instances:
            cls._instances = {k: v for k, v in cls._instances.items() if k[:2] != key[:2]}
            cls._instances[key] = cls(spark, data_dir)
        return cls._instances[key]

    # Chain data -------------------------------------------------------------------

    @cached_property
    def landed_logs(self) -> Split:
        return RPC.land_rpc_logs(self.tables.rpc_logs)

    @cached_property
    def landed_headers(self) -> Split:
        return RPC.land_block_headers(self.tables.block_headers)

    @cached_property
    def current_headers(self) -> DataFrame:
        return CS.current_block_headers(self.landed_headers.accepted)

    @cached_property
    def checkpoints(self) -> DataFrame:
        return CS.committed_checkpoints(self.tables.checkpoints)

    @cached_property
    def contract_registry(self) -> RG.Registry:
        return RG.Registry(self.spark, self.tables.deployments)

    @property
    def registry(self) -> DataFrame:
        return self.contract_registry.events

    @property
    def event_specs(self) -> dict:
        return self.contract_registry.specs

    @cached_property
    def routed(self) -> DataFrame:
        reg = self.contract_registry
        return DE.route_logs(self.landed_logs.accepted, reg.events, reg.n_rows <= BROADCAST_ROW_LIMIT)

    @cached_property
    def decoded(self) -> Split:
        return DE.decode_logs(self.routed, self.event_specs, self.current_headers)

    @cached_property
    def rpc_trades(self) -> DataFrame:
        return DE.extract_trades(self.decoded.accepted).accepted

    @cached_property
    def settlements(self) -> DataFrame:
        return DE.extract_settlements(self.decoded.accepted)

    @cached_property
    def interactions(self) -> DataFrame:
        return DE.extract_interactions(self.decoded.accepted)

    @cached_property
    def order_events(self) -> DataFrame:
        return DE.extract_order_events(self.decoded.accepted)

    # Trades ----------------------------------------------------------------------

    @cached_property
    def api_trades(self) -> Split:
        return TR.normalize_api_trades(self.tables.trade_docs)

    @cached_property
    def trades(self) -> DataFrame:
        """Every trade row of every source (all versions)."""
        return TR.all_trades(self.rpc_trades, self.api_trades.accepted)

    @cached_property
    def current_trades(self) -> DataFrame:
        return TR.current_trades(self.trades)

    @cached_property
    def canonical_trades(self) -> DataFrame:
        return CV.canonical_trades(self.current_trades, self.current_headers, self.checkpoints)

    @cached_property
    def canonical_settlements(self) -> DataFrame:
        rows = self.settlements.withColumnRenamed("transaction_hash", "tx_hash")
        return CV.canonical_block_rows(rows, SCOPE + ["tx_hash", "log_index"], self.current_headers, self.checkpoints)

    @cached_property
    def canonical_interactions(self) -> DataFrame:
        rows = self.interactions.withColumnRenamed("transaction_hash", "tx_hash")
        return CV.canonical_block_rows(rows, SCOPE + ["tx_hash", "log_index"], self.current_headers, self.checkpoints)

    # Orders ----------------------------------------------------------------------

    @cached_property
    def orders(self) -> Split:
        return OR.normalize_orders(self.tables.order_docs)

    @cached_property
    def current_orders(self) -> DataFrame:
        return OR.current_orders(self.orders.accepted)

    # Competitions ----------------------------------------------------------------

    @cached_property
    def parsed_competitions(self) -> DataFrame:
        return CP.parse_competitions(self.tables.competition_docs)

    @cached_property
    def current_competitions(self) -> DataFrame:
        return CP.current_competitions(self.parsed_competitions)

    @cached_property
    def competition_transactions(self) -> DataFrame:
        return CP.explode_competition_transactions(self.current_competitions)

    @cached_property
    def auction_orders(self) -> DataFrame:
        return CP.explode_auction_orders(self.current_competitions)

    # Metadata --------------------------------------------------------------------

    @cached_property
    def native_prices(self) -> DataFrame:
        return MD.snapshot_native_prices(self.tables.api_responses)

    @cached_property
    def token_metadata(self) -> DataFrame:
        return MD.build_token_metadata(self.tables.token_calls)

    @cached_property
    def known_tokens(self) -> DataFrame:
        """Distinct non-empty sell and buy tokens of current orders and current trades."""
        parts = []
        for df in (self.current_orders, self.current_trades):
            parts.append(
                df.select(*SCOPE, F.explode(F.array("sell_token", "buy_token")).alias("token"))
            )
        union = parts[0].unionByName(parts[1])
        return (
            union.select(*SCOPE, F.lower("token").alias("token"))
            .where(F.col("token").isNotNull() & (F.col("token") != ""))
            .distinct()
        )

    # Work keys -------------------------------------------------------------------

    @cached_property
    def outcomes(self) -> DataFrame:
        return WK.enrichment_outcomes(self.tables.fetch_attempts)

    def missing_traded_orders(self) -> DataFrame:
        """Finds the missing orders at each call, so that no computed rows are shared."""
        return BF.missing_traded_orders(self.trades, self.orders.accepted)
