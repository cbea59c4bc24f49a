"""Layered Parquet storage (bronze, silver, gold, marts) on shared storage.

The lake root is read from the session: ``cinelake.lake.dir`` if set, else a
``cinelake`` folder inside the cluster's ``spark.checkpoint.dir``. Both must
name storage every executor can reach; nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_CONF = "cinelake.lake.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote session exposes no SparkContext
        current = None
    if current:
        # SparkContext appends an application folder; use the configured parent.
        return posixpath.dirname(current.rstrip("/"))
    return None


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake, from the session's settings."""
    root = spark.conf.get(LAKE_CONF, None)
    if root:
        return root.rstrip("/")
    ck = checkpoint_root(spark)
    if not ck:
        raise RuntimeError(
            f"no shared folder configured: set {LAKE_CONF} or {CHECKPOINT_CONF} on the session"
        )
    return ck.rstrip("/") + "/cinelake"


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the table at ``path`` with the rows of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no such path; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def parquet_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a layer's table by name."""
    return spark.read.parquet(posixpath.join(root, name))


@dataclass(frozen=True)
class Lake:
    """Paths of one lake: ``<root>/<layer>/<table>``."""

    spark: SparkSession
    root: str

    @classmethod
    def for_session(cls, spark: SparkSession, namespace: str | None = None) -> "Lake":
        root = lake_root(spark)
        return cls(spark, posixpath.join(root, namespace) if namespace else root)

    @classmethod
    def for_input(cls, spark: SparkSession, input_root: str) -> "Lake":
        """A lake kept apart per input folder, so runs over different inputs never mix."""
        base = posixpath.basename(input_root.rstrip("/")) or "input"
        digest = hashlib.sha1(input_root.rstrip("/").encode()).hexdigest()[:10]
        safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in base)
        return cls.for_session(spark, f"{safe}-{digest}")

    def path(self, layer: str, name: str) -> str:
        return posixpath.join(self.root, layer, name)

    def write(
        self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame reading it back."""
        path = self.path(layer, name)
        parquet_sink(df, path, partition_by)
        return self.spark.read.parquet(path)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))


def table_counts(tables: dict[str, DataFrame], name_col: str = "table_name", extra: dict[str, str] | None = None) -> DataFrame:
    """One row per table with its row count, computed by Spark from the tables."""
    frames = []
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("rows"))
        cols = [F.lit(v).alias(k) for k, v in (extra or {}).items()]
        frames.append(row.select(*cols, F.lit(name).alias(name_col), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class VersionedTable:
    """A table rewritten as numbered versions, with an append-only commit log.

    Each commit writes a new folder ``<root>/data/seq=<n>`` and then appends
    its log rows; readers take the highest committed version. A commit that
    stops before its log rows are written leaves the previous version
    current, and the retried commit overwrites the same folder. A table is
    never overwritten while it is being read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/log"

    def data_path(self, seq: int) -> str:
        return f"{self.root}/data/seq={seq}"

    def log(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.log_path)

    def last_seq(self) -> int | None:
        log = self.log()
        if log is None:
            return None
        row = log.agg(F.max("seq").alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def current(self) -> DataFrame | None:
        seq = self.last_seq()
        return None if seq is None else self.spark.read.parquet(self.data_path(seq))

    def next_seq(self) -> int:
        last = self.last_seq()
        return 0 if last is None else last + 1

    def commit(self, df: DataFrame, log_rows: DataFrame) -> DataFrame:
        """Write ``df`` as the next version, then record ``log_rows`` (any columns) with its number."""
        seq = self.next_seq()
        parquet_sink(df, self.data_path(seq))
        log_rows.withColumn("seq", F.lit(seq).cast("long")).write.mode("append").parquet(self.log_path)
        return self.spark.read.parquet(self.data_path(seq))
