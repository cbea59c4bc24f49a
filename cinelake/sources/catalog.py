"""Serving tables in the Spark catalog, and SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cinelake.operators.columns import lower_names


def match_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to a target schema by name, ignoring case and order.

    Extra columns drop; a missing nullable column is null; types are cast.
    """
    target = StructType([StructField(f.name.lower(), f.dataType, True) for f in schema.fields])
    aligned = lower_names(df).to(target)
    return aligned.toDF(*[f.name for f in schema.fields])


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, table: str, schema: StructType, location: str | None = None) -> None:
    """Create a Parquet catalog table with the given schema if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{loc}")


def bulk_load(spark: SparkSession, df: DataFrame, table: str, overwrite: bool = True) -> DataFrame:
    """Load rows into an existing catalog table, matching columns by name.

    ``overwrite=True`` replaces the table's rows, so a rerun never piles up copies.
    Returns the loaded table.
    """
    target = spark.table(table)
    match_by_name(df, target.schema).write.insertInto(table, overwrite=overwrite)
    return spark.table(table)


def sql_query(spark: SparkSession, text: str, database: str | None = None) -> DataFrame:
    """Run SQL over the catalog and lower-case the result's column names.

    Tables without a database are looked up in ``database``; the session's own current database stays.
    """
    if database is None:
        return lower_names(spark.sql(text))
    own = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return lower_names(spark.sql(text))
    finally:
        spark.catalog.setCurrentDatabase(own)
