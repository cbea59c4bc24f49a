"""Staged tables: results written once to shared storage and read back.

A staged table cuts the lineage of a long job, so a lost executor costs a
re-read instead of a recomputation. The shuffle files of a written table are
removed at once, so a long job holds only its current step's. Tables go to a new folder under the
session's ``spark.checkpoint.dir``; expire old ``staged-*`` folders with the
cluster's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelake.sources.lake import checkpoint_root


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staging_path(spark: SparkSession, name: str) -> str:
    """A new path on storage that every executor shares."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("no shared folder configured: set spark.checkpoint.dir on the session")
    return f"{root.rstrip('/')}/staged-{uuid.uuid4().hex}/{name}"


# Spark's own switch to remove shuffle files as soon as the query that wrote them has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and return a DataFrame that reads it."""
    spark = df.sparkSession
    path = staging_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
