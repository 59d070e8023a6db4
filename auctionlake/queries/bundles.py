"""Bundle reports: audit, the eight dataset adapters, order classification, import
outcome per bundle, the row archive, and the reconciliation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.catalog import Warehouse
from auctionlake.operators import bundles as BD
from auctionlake.operators.registry import enabled_scopes
from auctionlake.queries.events import _settlements_without_competitions, _trades_without_orders
from auctionlake.sources.tables import SCOPE, Split


class BundleViews:
    """Audit and adapted rows of every bundle in a data folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, rows: DataFrame | None = None, known_orders: DataFrame | None = None
    ):
        self.w = Warehouse.of(spark, data_dir)
        t = self.w.tables
        self.manifests = t.bundle_manifests
        self.audit = BD.audit_bundle(self.manifests, t.bundle_rows)
        self.rows = t.bundle_rows if rows is None else rows
        self.known_orders = known_orders

    def adapt(self, dataset: str, only_valid: bool = True) -> Split:
        """Adapted rows of one dataset; ``only_valid`` keeps to bundles that pass the
        audit (what an import writes)."""
        adapter = ADAPTERS[dataset]
        return adapter(self.manifests, self.rows, self.audit if only_valid else None)

    def classified(self) -> DataFrame:
        known = self.w.current_orders if self.known_orders is None else self.known_orders
        return BD.classify_order_imports(self.adapt("orders").accepted, known)

    def summary(self, classified: DataFrame | None = None) -> DataFrame:
        """Per bundle: status, outcome counts and the first error. ``classified`` orders can be given
        where they are already known."""
        classified = self.classified() if classified is None else classified
        errors = BD.bundle_errors(self.audit)
        counts = None
        for dataset in BD.DATASETS:
            split = self.adapt(dataset)
            if dataset == "orders":
                c = classified.groupBy("bundle_id").agg(
                    F.count_if(F.col("outcome") == "accepted").alias("accepted"),
                    F.count_if(F.col("outcome") == "duplicate").alias("duplicates"),
                    F.count_if(F.col("outcome") == "conflict").alias("conflicts"),
                )
                c = c.withColumn("rejected", F.lit(0).cast("bigint"))
            else:
                c = split.accepted.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("accepted")).select(
                    "bundle_id",
                    "accepted",
                    F.lit(0).cast("bigint").alias("duplicates"),
                    F.lit(0).cast("bigint").alias("conflicts"),
                    F.lit(0).cast("bigint").alias("rejected"),
                )
            r = split.rejected.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("rejected")).select(
                "bundle_id",
                F.lit(0).cast("bigint").alias("accepted"),
                F.lit(0).cast("bigint").alias("duplicates"),
                F.lit(0).cast("bigint").alias("conflicts"),
                "rejected",
            )
            part = c.unionByName(r)
            counts = part if counts is None else counts.unionByName(part)
        totals = counts.groupBy("bundle_id").agg(
            *[F.sum(c).alias(c) for c in ("accepted", "duplicates", "rejected", "conflicts")]
        )
        m = self.manifests.select("bundle_id", *SCOPE, "format_version")
        out = m.join(errors, "bundle_id", "left").join(totals, "bundle_id", "left")
        valid = F.coalesce(F.col("bundle_valid"), F.lit(False))
        error = (
            F.when(valid, F.lit(""))
            .when(F.col("format_version") != BD.SUPPORTED_FORMAT, F.lit("unsupported format_version"))
            .otherwise(F.coalesce(F.col("first_file_error"), F.lit("repeated (dataset, path) entry")))
        )

        def count(c: str):
            return F.when(valid, F.coalesce(F.col(c), F.lit(0).cast("bigint"))).otherwise(F.lit(0).cast("bigint"))

        return out.select(
            "bundle_id",
            *SCOPE,
            F.when(valid, F.lit("complete")).otherwise(F.lit("failed")).alias("status"),
            *[count(c).alias(c) for c in ("accepted", "duplicates", "rejected", "conflicts")],
            error.alias("error"),
        )


ADAPTERS = {
    "orders": BD.import_orders,
    "trades": BD.import_trades,
    "order_events": BD.import_order_events,
    "auctions": BD.import_auctions,
    "auction_orders": BD.import_auction_orders,
    "solver_competitions": BD.import_competitions,
    "app_data": BD.import_app_data,
    "quotes": BD.import_quotes,
}


def audit_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: listed and present rows, path and dataset checks, bundle validity."""
    return BundleViews(spark, data_dir).audit.drop("file_pos")


def import_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle order rows adapted to order rows."""
    return BundleViews(spark, data_dir).adapt("orders").accepted.select(
        *BD.ROW_KEY, *SCOPE, "order_uid", "owner", "sell_token", "buy_token", "sell_amount", "buy_amount",
        "valid_to", "app_data_hash", "fee_amount", "kind", "partially_fillable", "creation_date",
        "immutable_hash", "source",
    )


def import_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle trade rows adapted to trade rows."""
    return BundleViews(spark, data_dir).adapt("trades").accepted


def import_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle order-event rows with derived ids."""
    return BundleViews(spark, data_dir).adapt("order_events", only_valid=False).accepted


def import_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle auction rows."""
    return BundleViews(spark, data_dir).adapt("auctions", only_valid=False).accepted


def import_auction_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle auction membership pairs."""
    return BundleViews(spark, data_dir).adapt("auction_orders", only_valid=False).accepted


def import_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle competition headers."""
    return BundleViews(spark, data_dir).adapt("solver_competitions", only_valid=False).accepted


def import_app_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle app-data rows as canonical JSON."""
    return BundleViews(spark, data_dir).adapt("app_data", only_valid=False).accepted


def import_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle quote rows."""
    return BundleViews(spark, data_dir).adapt("quotes", only_valid=False).accepted


def classify_order_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each imported order accepted, duplicate or conflict against known orders."""
    return BundleViews(spark, data_dir).classified().select(
        *BD.ROW_KEY, *SCOPE, "order_uid", "outcome", "conflict_type"
    )


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bundle: import outcome counts, status and first error."""
    return BundleViews(spark, data_dir).summary().select(
        "bundle_id", "status", "accepted", "duplicates", "rejected", "conflicts", "error"
    )


def archive_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bundle row as canonical JSON keyed by its hash."""
    t = Warehouse.of(spark, data_dir).tables
    return BD.archive_export_rows(t.bundle_manifests, t.bundle_rows)


def pending_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files a resumed import still has to process, against the import ledger
    kept beside the inputs (``import_files``); with no ledger, every listed file."""
    t = Warehouse.of(spark, data_dir).tables
    ledger = spark.createDataFrame(
        [], "bundle_id string, dataset string, path string, sha256 string, status string, updated_at timestamp"
    )
    path = f"{data_dir.rstrip('/')}/import_files.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        ledger = spark.read.parquet(path).select(*ledger.columns)
    return BD.pending_import_files(t.bundle_manifests, ledger)


CHECKS = ("trades_have_orders", "settlements_have_competitions", "no_import_conflicts")


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three pass/fail checks per enabled scope; zero counts appear."""
    views = BundleViews(spark, data_dir)
    w = views.w
    trades = _trades_without_orders(w).groupBy(*SCOPE).count().withColumn("check_name", F.lit(CHECKS[0]))
    settlements = (
        _settlements_without_competitions(w).groupBy(*SCOPE).count().withColumn("check_name", F.lit(CHECKS[1]))
    )
    conflicts = (
        views.classified()
        .where(F.col("outcome") == "conflict")
        .groupBy(*SCOPE)
        .count()
        .withColumn("check_name", F.lit(CHECKS[2]))
    )
    counts = trades.unionByName(settlements).unionByName(conflicts)
    grid = enabled_scopes(w.tables.deployments).crossJoin(
        spark.createDataFrame([(c,) for c in CHECKS], "check_name string")
    )
    joined = grid.join(counts, SCOPE + ["check_name"], "left")
    n = F.coalesce(F.col("count"), F.lit(0).cast("bigint"))
    return joined.select(
        *SCOPE,
        "check_name",
        (n == 0).alias("passed"),
        n.alias("count"),
        F.when(n == 0, F.lit("")).otherwise(F.lit("unmatched records")).alias("detail"),
    )


AUDIT_BUNDLE_SQL = r"""
WITH files AS (
  SELECT bundle_id, format_version, f.dataset AS dataset, f.path AS path, f.rows AS listed_rows
  FROM (SELECT bundle_id, format_version, unnest(files) AS f FROM bundle_manifests)
),
present AS (
  SELECT bundle_id, path, count(*) AS actual_rows
  FROM (SELECT DISTINCT bundle_id, path, row_index FROM bundle_rows) GROUP BY 1, 2
),
checked AS (
  SELECT f.bundle_id, f.format_version, f.dataset, f.path, f.listed_rows, p.actual_rows,
         coalesce(length(f.path) > 0 AND NOT starts_with(f.path, '/') AND NOT starts_with(f.path, '\')
                  AND NOT regexp_matches(f.path, '^[A-Za-z]:')
                  AND NOT regexp_matches(f.path, '(^|[/\\])\.\.([/\\]|$)'), false) AS path_ok,
         f.dataset IN ('orders', 'trades', 'order_events', 'auctions', 'auction_orders', 'solver_competitions',
                       'app_data', 'quotes') AS known_dataset
  FROM files f LEFT JOIN present p USING (bundle_id, path)
),
valid AS (
  SELECT *, path_ok AND known_dataset AND coalesce(actual_rows = listed_rows, false) AS file_valid FROM checked
)
SELECT bundle_id, dataset, path, listed_rows, actual_rows, path_ok, known_dataset, file_valid,
       bool_and(file_valid) OVER (PARTITION BY bundle_id)
         AND format_version = 1
         AND max(n) OVER (PARTITION BY bundle_id) = 1 AS bundle_valid
FROM (SELECT *, count(*) OVER (PARTITION BY bundle_id, dataset, path) AS n FROM valid)
"""
