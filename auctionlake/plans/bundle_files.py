"""Bundles on disk: writing one per chain scope, and restoring scopes from them.

A bundle is a folder with Parquet files and a manifest, written last, that lists each file's
dataset, relative path, rows and SHA-256. All scopes are written in one pass per dataset. A bundle
is restored only if every listed file is there, unchanged and complete; otherwise it is refused
whole, while the others go on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.operators import bundles as BD
from auctionlake.operators.joins import BROADCAST_ROW_LIMIT, small
from auctionlake.operators.versions import latest_by_key
from auctionlake.plans.bundle_import import FILE_KEY, append_rows
from auctionlake.plans.lake import Lake, gathered
from auctionlake.queries.bundles import ADAPTERS
from auctionlake.session import fixed, stored
from auctionlake.sources.tables import SCOPE

MANIFEST = (
    "bundle_id string, format_version int, source string, source_schema_version string, environment string, network string, "
    "chain_id bigint, snapshot_at timestamp, coverage struct<orders_created_from: string, orders_created_to: string>, "
    "files array<struct<dataset: string, path: string, rows: bigint, sha256: string>>"
)
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Keeps files well below the 2 GB that can be hashed in one piece.
ROWS_PER_FILE = 1_000_000


def _bundle_id(run: str) -> Column:
    """A scope's bundle in one export, written like a UUID."""
    digest = F.md5(F.concat_ws("|", F.lit(run), "environment", "chain_id"))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    """(file, sha256) of every Parquet file under a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    return files.select(F.col("_metadata.file_path").alias("file"), F.sha2("content", 256).alias("sha256"))


def _row_counts(spark: SparkSession, *folders: str, by: str = "") -> DataFrame:
    """(file, rows) of every Parquet file under the folders that has rows; no column is read, but for
    those of the schema ``by``, whose values the rows of a file are counted by."""
    reader = spark.read.schema(by or "none string").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    rows = reader.parquet(*folders)
    return rows.groupBy(F.col("_metadata.file_path").alias("file"), *(rows.columns if by else [])).agg(F.count(F.lit(1)).alias("rows"))


def write_bundles(spark: SparkSession, datasets: dict[str, DataFrame], networks: DataFrame, target: str) -> DataFrame:
    """Write ``datasets``, which have a scope, as one bundle per scope under ``target``, which must
    be empty. ``networks`` names the network of each scope. Returns one row per scope and dataset
    with the rows that the manifests list, 0 included."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(root) and fs.listStatus(root):
        raise FileExistsError(f"export target is not empty: {target}")
    run = uuid.uuid4().hex
    for name, rows in datasets.items():
        placed = rows.select("*", _bundle_id(run).alias("bundle"), F.lit(name).alias("dataset"))
        gathered(placed, ["bundle", "dataset"]).write.mode("append").option("compression", "zstd").option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("bundle", "dataset").parquet(target)
    place = "bundle=([^/]+)/(dataset=([^/]+)/.*)$"
    # The files tell which scopes have rows; no dataset is computed again for it.
    counts = fixed(_row_counts(spark, target, by="environment string, chain_id bigint"))
    scopes = counts.select(*SCOPE).distinct()
    files = _contents(spark, target).join(counts.groupBy("file").agg(F.sum("rows").alias("rows")), "file").select(
        F.regexp_extract("file", place, 1).alias("bundle_id"),
        F.struct(F.regexp_extract("file", place, 3).alias("dataset"), F.regexp_extract("file", place, 2).alias("path"), "rows", "sha256").alias("file"),
    )
    created = datasets["orders"].groupBy(*SCOPE).agg(
        *[F.date_format(edge("creation_date"), MICROSECONDS).alias(name) for edge, name in ((F.min, "orders_created_from"), (F.max, "orders_created_to"))]
    )
    manifests = fixed(
        scopes.join(created, SCOPE, "left").join(networks, SCOPE, "left").withColumn("bundle_id", _bundle_id(run))
        .join(files.groupBy("bundle_id").agg(F.sort_array(F.collect_list("file")).alias("files")), "bundle_id")
        .select(
            "bundle_id", F.lit(BD.SUPPORTED_FORMAT).alias("format_version"), F.lit("auctionlake").alias("source"), F.lit("v1").alias("source_schema_version"),
            "environment", F.coalesce("network", F.lit("")).alias("network"), "chain_id", F.current_timestamp().alias("snapshot_at"),
            F.struct("orders_created_from", "orders_created_to").alias("coverage"), "files",
        )
    )
    manifests.withColumn("bundle", F.col("bundle_id")).repartition("bundle").write.mode("append").option(
        "timestampFormat", MICROSECONDS
    ).partitionBy("bundle").json(target)
    listed = manifests.select(*SCOPE, "files", F.explode(F.array(*map(F.lit, datasets))).alias("dataset"))
    rows = F.expr("aggregate(filter(files, f -> f.dataset = dataset), 0L, (n, f) -> n + f.rows)")
    return listed.select(*SCOPE, "dataset", rows.alias("rows"))


def check_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Every file that the manifests under ``source`` list, with the ``error`` of its bundle: '' if
    the whole bundle may be restored, else the first thing wrong with it."""
    reader = spark.read.schema(MANIFEST).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    manifests = reader.json(source).select("*", F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("folder"))
    listed = BD.manifest_files(manifests).join(small(manifests.select("bundle_id", "folder")), "bundle_id")
    listed = listed.withColumn("file", F.concat_ws("/", "folder", "path"))
    found = listed.join(_contents(spark, source).withColumnRenamed("sha256", "found"), "file", "left")
    wrong = (
        F.when(F.col("format_version") != BD.SUPPORTED_FORMAT, "unsupported format_version")
        .when(~BD.path_ok(F.col("path")), F.concat(F.lit("unsafe path: "), "path"))
        .when(~F.col("dataset").isin(*BD.DATASETS), F.concat(F.lit("unknown dataset: "), "dataset"))
        .when(F.col("found").isNull(), F.concat(F.lit("missing file: "), "path"))
        .when(~F.col("found").eqNullSafe(F.col("sha256")), F.concat(F.lit("checksum mismatch: "), "path"))
    )
    found = fixed(found.withColumn("wrong", wrong))
    # Files are opened only where all bytes of the bundle are as listed.
    sound = found.groupBy("folder").agg(F.count("wrong").alias("n")).where("n = 0").select("folder").collect()
    counts = _row_counts(spark, *[row["folder"] for row in sound]) if sound else spark.createDataFrame([], "file string, rows long")
    counted = found.join(counts, "file", "left")
    counted = counted.withColumn("wrong", F.coalesce("wrong", F.when(F.coalesce("rows", F.lit(0)) != F.col("listed_rows"), F.concat(F.lit("row count mismatch: "), "path"))))
    per_bundle = counted.groupBy("bundle_id").agg(F.coalesce(F.min(F.struct(F.col("wrong").isNull(), "file_pos", "wrong"))["wrong"], F.lit("")).alias("error"))
    return fixed(found.drop("found", "wrong").join(per_bundle, "bundle_id"))


def _payloads(spark: SparkSession, files: DataFrame, dataset: str) -> DataFrame | None:
    """The rows of a dataset's files as JSON, with their bundle and place in it. Spark opens files by
    their names, so these pass through the driver; rows never do."""
    listed = files.where(F.col("dataset") == dataset).select("file", "bundle_id", "dataset", "path")
    names = [row["file"] for row in listed.select("file").toLocalIterator()]
    if not names:
        return None
    rows = spark.read.option("mergeSchema", "true").parquet(*names)
    payload = F.to_json(F.struct(*rows.columns), {"timestampFormat": MICROSECONDS})
    placed = rows.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"), payload.alias("payload"))
    return placed.join(F.broadcast(listed) if len(names) <= BROADCAST_ROW_LIMIT else listed, "file").drop("file")


def restore_bundles(spark: SparkSession, source: str, lake: Lake) -> DataFrame:
    """Restore every sound bundle under ``source`` into ``lake`` and return its orders, one row per
    scope and order.

    Each dataset goes into the table ``restored_<dataset>`` by the rules of bundle imports, refused
    rows into ``restore_rejects``. ``restored_files`` and ``restored_bundles`` tell what was done;
    files that are complete there are not read again, so running again changes nothing.
    """
    files = check_bundles(spark, source)
    now = F.current_timestamp().alias("updated_at")
    ledger = files.select(*FILE_KEY, F.when(F.col("error") == "", "complete").otherwise("failed").alias("status"), "error", now)
    earlier = lake.read("restored_files", ledger)
    done = latest_by_key(earlier, FILE_KEY, [F.col("updated_at").desc()]).where("status = 'complete'").select(*FILE_KEY)
    pending = fixed(files.join(done, FILE_KEY, "left_anti"))
    manifests = small(fixed(pending.select("bundle_id", *SCOPE, "snapshot_at").distinct()))
    for dataset in BD.DATASETS:
        rows = _payloads(spark, pending.where("error = ''"), dataset)
        if rows is not None:
            # Both tables take their rows from one stored copy, so that each file is read and parsed once.
            adapted = ADAPTERS[dataset](manifests, rows, None, stored)
            append_rows(lake, f"restored_{dataset}", adapted.accepted)
            append_rows(lake, "restore_rejects", adapted.rejected.withColumn("dataset", F.lit(dataset)))
        # A file counts as done once its rows are stored.
        here = F.col("dataset") == dataset
        lake.append("restored_files", ledger.where(here).join(pending.select(*FILE_KEY), FILE_KEY, "left_semi"))
    runs = pending.groupBy("bundle_id", *SCOPE).agg(F.max("error").alias("error"), F.sum("listed_rows").alias("listed_rows"))
    lake.append("restored_bundles", runs.withColumn("updated_at", F.current_timestamp()))
    like = ADAPTERS["orders"](manifests, spark.createDataFrame([], "bundle_id string, dataset string, path string, row_index long, payload string"), None).accepted
    return latest_by_key(lake.read("restored_orders", like), SCOPE + ["order_uid"], [F.col("snapshot_at").desc(), F.col("bundle_id"), F.col("path"), F.col("row_index")])
