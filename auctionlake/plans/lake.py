"""A folder of append-only Parquet tables written by the batch and streaming jobs.

Tables are folders of Parquet parts, partitioned by chain scope where they have one.
Appends are the only writes, except for rewrites that produce a new generation of a
table (retention). Versioned tables are resolved on read, so replaying a batch after
a failure leaves the current state unchanged.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from auctionlake.session import checkpoint_root
from auctionlake.sources.tables import SCOPE


# Tables with a block height are also partitioned by height bucket, so reads limited to
# a block range skip every other folder. A fast chain adds a few hundred thousand blocks a
# day: smaller buckets would make writes spend their time on opening tiny files.
BLOCK_BUCKET = 1_000_000


def block_bucket(col: Column) -> Column:
    return F.floor(col / F.lit(BLOCK_BUCKET)).cast("bigint")


def gathered(df: DataFrame, parts: list[str]) -> DataFrame:
    """``df`` with the rows of a folder brought together before it is partitioned by ``parts``, so
    that a write makes a few files a folder and not one from each task. Large folders stay split."""
    return df.hint("rebalance", *parts) if parts else df


class Lake:
    """Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Lake:
        """A new, empty lake under the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _generation(self, table: str) -> int:
        """The newest generation of a rewritten table (0: never rewritten)."""
        fs, root = self._fs(self.root)
        if not fs.exists(root):
            return 0
        prefix = f"{table}__gen"
        gens = [
            int(st.getPath().getName()[len(prefix):])
            for st in fs.listStatus(root)
            if st.getPath().getName().startswith(prefix) and st.getPath().getName()[len(prefix):].isdigit()
        ]
        return max(gens, default=0)

    def path(self, table: str) -> str:
        """The folder of the table's current generation."""
        gen = self._generation(table)
        return f"{self.root}/{table}" if gen == 0 else f"{self.root}/{table}__gen{gen}"

    def rewrite(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the table's next generation; later reads and appends use it.
        Earlier generations are left in place for readers still using them."""
        target = f"{self.root}/{table}__gen{self._generation(table) + 1}"
        out, parts = self._partitioned(df.drop("block_bucket"))
        writer = gathered(out, parts).write.mode("errorifexists").option("compression", "zstd")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(target)
        return target

    def exists(self, table: str) -> bool:
        fs, hpath = self._fs(self.path(table))
        return bool(fs.exists(hpath)) and bool(fs.listStatus(hpath))

    @staticmethod
    def _partitioned(df: DataFrame):
        """The frame to write and its partition columns: scope, then height bucket."""
        if not all(c in df.columns for c in SCOPE):
            return df, []
        if "block_number" in df.columns:
            return df.withColumn("block_bucket", block_bucket(F.col("block_number"))), [*SCOPE, "block_bucket"]
        return df, list(SCOPE)

    def append(self, table: str, df: DataFrame) -> None:
        out, parts = self._partitioned(df)
        writer = gathered(out, parts).write.mode("append").option("compression", "zstd")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(table))

    def append_new(self, table: str, rows: DataFrame, where: Column | None = None) -> None:
        """Append the rows that the table does not hold yet, told apart by their whole
        content, so that a job which stopped half-way can run again. ``where`` narrows the
        stored rows to compare with."""
        marked = rows.withColumn("row_hash", F.sha2(F.to_json(F.struct(*rows.columns)), 256))
        stored = self.read(table, marked, where=where).select("row_hash")
        self.append(table, marked.join(stored, "row_hash", "left_anti"))

    def read(self, table: str, like: DataFrame | None = None, where: Column | None = None) -> DataFrame:
        """The table shaped like ``like`` (columns, order and types: partition folders
        lose the exact type of the scope columns), or an empty frame like it when the
        table has no rows yet. ``where`` is applied before shaping, so filters on scope
        and height prune folders."""
        if not self.exists(table):
            if like is None:
                raise FileNotFoundError(self.path(table))
            return like.limit(0)
        if like is None:
            df = self.spark.read.parquet(self.path(table))
            return df if where is None else df.where(where)
        schema = StructType(list(like.schema.fields))
        if "block_number" in like.columns and all(c in like.columns for c in SCOPE):
            schema = StructType(list(like.schema.fields) + [StructField("block_bucket", LongType())])
        df = self.spark.read.schema(schema).parquet(self.path(table))
        if where is not None:
            df = df.where(where)
        return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in like.dtypes])

    def local_folder(self, name: str) -> str:
        """A sub-folder for job state (stream checkpoints), made on local file systems."""
        path = f"{self.root}/_state/{name}"
        if "://" not in path or path.startswith("file:"):
            os.makedirs(path.replace("file:", ""), exist_ok=True)
        return path
