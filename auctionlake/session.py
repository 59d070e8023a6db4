"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Chain data is stored and compared in UTC; every job runs with this session zone.
SESSION_ZONE = "UTC"

# The JVM never compiles methods above this size and interprets them row by row. Spark then splits
# long expressions, such as those that decode logs, into smaller methods.
LARGEST_COMPILED_METHOD = "8000"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the transforms rely on: UTC session time zone, generated code that the JVM compiles."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) != LARGEST_COMPILED_METHOD:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", LARGEST_COMPILED_METHOD)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. In local mode, when it is
    unset, a fresh private folder is made once and registered with the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="auctionlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fixed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps and
    retries after a lost executor read the same rows instead of computing them anew."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once like :func:`fixed`, but as Parquet: for many rows, of which later steps read
    only some columns or some rows."""
    path = new_run_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A path under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "auctionlake", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings used in tests and examples."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", SESSION_ZONE)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return prepare(builder.getOrCreate())
