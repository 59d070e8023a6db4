"""The resumable bundle import job.

Import: files whose ledger already says ``complete`` are skipped; the rest of each
valid bundle is adapted per dataset, orders are classified against the known orders
(duplicates are not written, conflicts go to quarantine and never replace a known
order), every row is archived as canonical JSON, imported order uids become work
items, each file gets a ledger row, and the run ledger is written last. Running again
over finished files appends nothing and reports zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.operators import bundles as BD
from auctionlake.operators import work as WK
from auctionlake.operators.versions import latest_by_key
from auctionlake.plans.ingest import _new_rows
from auctionlake.plans.lake import Lake
from auctionlake.queries.bundles import BundleViews
from auctionlake.session import fixed
from auctionlake.sources.tables import SCOPE

FILE_KEY = ["bundle_id", "dataset", "path", "sha256"]


def append_rows(lake: Lake, table: str, rows: DataFrame) -> None:
    """Append imported rows that the table does not hold yet, by their place in the bundle."""
    stored = lake.read(table, rows).select(*BD.ROW_KEY)
    lake.append(table, rows.join(stored, BD.ROW_KEY, "left_anti"))


def import_bundles(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Import every bundle of ``data_dir`` into ``lake``; returns one row per bundle."""
    base = BundleViews(spark, data_dir)
    # Each step below reads these; they are computed once.
    base.audit, current = fixed(base.audit), fixed(base.w.current_orders)
    files = BD.manifest_files(base.manifests)
    ledger_like = files.select(*FILE_KEY).withColumn("status", F.lit("")).withColumn(
        "updated_at", F.current_timestamp()
    )
    ledger = lake.read("import_files", ledger_like)
    done = latest_by_key(ledger, FILE_KEY, [F.col("updated_at").desc()]).where(F.col("status") == "complete")
    pending_files = files.join(done.select(*FILE_KEY), FILE_KEY, "left_anti")
    pending_rows = fixed(base.rows.join(pending_files.select("bundle_id", "path").distinct(), ["bundle_id", "path"], "left_semi"))

    imported_like = BD.import_orders(base.manifests, base.rows.limit(0), base.audit).accepted
    # Orders of unfinished files come from an import that stopped; they are not yet known.
    unfinished = pending_files.select("bundle_id", "path").distinct()
    earlier = lake.read("orders", imported_like).join(unfinished, ["bundle_id", "path"], "left_anti").select(*SCOPE, "order_uid", "immutable_hash")
    known = current.select(*SCOPE, "order_uid", "immutable_hash").unionByName(earlier)
    known = latest_by_key(known, SCOPE + ["order_uid"], [F.col("immutable_hash").asc()])
    views = BundleViews(spark, data_dir, rows=pending_rows, known_orders=known)
    views.audit = base.audit

    classified = fixed(views.classified())
    orders = views.adapt("orders").accepted
    accepted = orders.join(classified.where(F.col("outcome") == "accepted").select(*BD.ROW_KEY), BD.ROW_KEY, "left_semi")
    append_rows(lake, "orders", accepted)
    # What was just imported is known too: a later row of the same order may conflict with it.
    compared = current.unionByName(lake.read("orders", imported_like), allowMissingColumns=True)
    conflicts = BD.conflicting_orders(classified, orders, compared).withColumn("detected_at", F.current_timestamp())
    append_rows(lake, "import_conflicts", conflicts)
    for dataset in BD.DATASETS:
        if dataset != "orders":
            append_rows(lake, f"import_{dataset}", views.adapt(dataset).accepted)
    archive = BD.archive_export_rows(base.manifests, pending_rows)
    lake.append("raw_export_rows", _new_rows(lake, "raw_export_rows", archive, ["bundle_id", "dataset", "row_hash"]))
    keys = accepted.select(*SCOPE, F.lit("order_uid").alias("kind"), F.col("order_uid").alias("key"))
    versions = WK.new_key_versions(keys)
    lake.append("work_items", _new_rows(lake, "work_items", versions, ["work_id", "revision"]))

    valid = base.audit.select("bundle_id", "bundle_valid").distinct()
    file_rows = pending_files.join(valid, "bundle_id", "left").select(
        *FILE_KEY,
        F.when(F.coalesce("bundle_valid", F.lit(False)), F.lit("complete")).otherwise(F.lit("failed")).alias("status"),
        F.current_timestamp().alias("updated_at"),
    )
    lake.append("import_files", file_rows)
    summary = views.summary(classified).select("bundle_id", *SCOPE, "status", "accepted", "duplicates", "rejected", "conflicts",
                                     "error")
    run = summary.withColumn("updated_at", F.current_timestamp()).checkpoint(eager=True)
    # The run ledger is written last. A crash before this point imports nothing twice:
    # finished files are skipped, and appends skip the rows that unfinished ones have stored.
    lake.append("import_runs", run)
    return run.drop("updated_at", "error")
