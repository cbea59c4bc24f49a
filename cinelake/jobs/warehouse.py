"""Warehouse jobs: landing, silver, gold, checks, catalog load and the full refresh.

Each public job takes the session and the raw-feed folder. Jobs that write
tables put them in the lake kept for that input folder and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.jobs.common import lake_for, raw_feeds, resolve_as_of, served_tables, silver_tables
from cinelake.plans import bronze as bronze_plan
from cinelake.plans import gold as gold_plan
from cinelake.plans import quality
from cinelake.plans import silver as silver_plan
from cinelake.sources.catalog import bulk_load, ensure_table, sql_query
from cinelake.sources.lake import Lake, table_counts
from cinelake.sources.raw import RawFeeds, feeds_from_csv, read_table

# Catalog load order: dimensions before the facts that refer to them.
LOAD_ORDER = ("dim_movies", "dim_platform", "dim_location", "dim_theatre", "fact_streaming", "fact_theatre")
SILVER_TABLES = ("ott", "location", "theatre")


def run_silver(feeds: RawFeeds, lake: Lake) -> dict[str, DataFrame]:
    """Validate the feeds, then write the three silver tables (overwriting) and read them back."""
    quality.require_feed_columns(quality.feed_schema_report(feeds))
    built = silver_plan.build_silver(feeds)
    return {name: lake.write(df, "silver", name) for name, df in built.items()}


# Columns each fact is sorted by within its files, so that Parquet row-group
# statistics let filters on them (the dashboard's year range) skip data.
FACT_SORT = {"fact_streaming": ("release_year",), "fact_theatre": ("city",)}


def run_gold(silver: dict[str, DataFrame], lake: Lake, as_of: _dt.date) -> dict[str, DataFrame]:
    """Write the four dimensions, then the two facts, and read all six back.

    Facts are sorted within each task by their filter column (no shuffle),
    which keeps row-group statistics selective for pushed-down filters.
    """
    dims = {name: lake.write(df, "gold", name) for name, df in gold_plan.build_dimensions(silver, as_of).items()}
    facts = {
        name: lake.write(df.sortWithinPartitions(*FACT_SORT[name]), "gold", name)
        for name, df in gold_plan.build_facts(silver).items()
    }
    return {**dims, **facts}


def database_for(lake: Lake) -> str:
    """Catalog database name for a lake."""
    base = re.sub(r"[^0-9a-zA-Z_]", "_", lake.root.rstrip("/").rsplit("/", 1)[-1]).lower()
    return f"cinelake_{base}"


def load_warehouse(spark: SparkSession, gold: dict[str, DataFrame], lake: Lake, database: str | None = None) -> dict[str, str]:
    """Load the gold tables into catalog tables of the same names.

    Missing tables are created with the gold schemas; columns match by name
    ignoring case and order; each load replaces the table's rows. Returns the
    qualified table names.
    """
    db = database or database_for(lake)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{lake.path('catalog', '_db')}'")
    loaded = {}
    for name in LOAD_ORDER:
        full = f"{db}.{name}"
        ensure_table(spark, full, gold[name].schema, lake.path("catalog", name))
        bulk_load(spark, gold[name], full, overwrite=True)
        loaded[name] = full
    return loaded


def _write_one(spark: SparkSession, root: str, layer: str, name: str, df: DataFrame) -> DataFrame:
    return lake_for(spark, root).write(df, layer, name)


# --- landing and raw checks -------------------------------------------------


def bronze_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every raw file in bronze, unchanged, with its file name; rows per manifest file."""
    feeds = raw_feeds(spark, root)
    landed = bronze_plan.land_bronze(feeds, lake_for(spark, root))
    return bronze_plan.landing_counts(landed, feeds.manifest)


def feed_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Required columns per manifest file; one error names every missing one."""
    report = quality.feed_schema_report(raw_feeds(spark, root))
    quality.require_feed_columns(report)
    return report


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks and unparsable numbers per column of the four raw feeds."""
    names = ("title_feed", "film_metadata", "film_locations", "theatre_list")
    return quality.raw_quality_report({n: read_table(spark, root, n) for n in names})


def raw_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    names = ("title_feed", "film_metadata", "film_locations", "theatre_list", "video_stats")
    return quality.raw_duplicate_report({n: read_table(spark, root, n) for n in names})


def late_arrivals(spark: SparkSession, root: str, grace_days: int = 1) -> DataFrame:
    """Late catalog rows per file and weekly extract."""
    return quality.late_arrivals(read_table(spark, root, "title_feed"), grace_days)


# --- silver -----------------------------------------------------------------


def silver_ott(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the silver title table."""
    return _write_one(spark, root, "silver", "ott", silver_plan.silver_ott(raw_feeds(spark, root)))


def silver_location(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the silver location table."""
    return _write_one(spark, root, "silver", "location", silver_plan.silver_location(raw_feeds(spark, root)))


def silver_theatre(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the silver theatre table."""
    return _write_one(spark, root, "silver", "theatre", silver_plan.silver_theatre(raw_feeds(spark, root)))


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Validate, route by manifest tag, write the three silver tables; rows per table."""
    written = run_silver(raw_feeds(spark, root), lake_for(spark, root))
    return table_counts(written)


# --- gold -------------------------------------------------------------------


def _gold_one(spark: SparkSession, root: str, name: str, as_of) -> DataFrame:
    gold = gold_plan.build_gold(silver_tables(spark, root), resolve_as_of(as_of))
    return _write_one(spark, root, "gold", name, gold[name])


def gold_dim_platform(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the platform dimension."""
    return _gold_one(spark, root, "dim_platform", None)


def gold_dim_movies(spark: SparkSession, root: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Write and return the movie dimension, stamped with the run date."""
    return _gold_one(spark, root, "dim_movies", as_of)


def gold_dim_location(spark: SparkSession, root: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Write and return the location dimension, stamped with the run date."""
    return _gold_one(spark, root, "dim_location", as_of)


def gold_dim_theatre(spark: SparkSession, root: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Write and return the theatre dimension, stamped with the run date."""
    return _gold_one(spark, root, "dim_theatre", as_of)


def gold_fact_streaming(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the streaming fact."""
    return _gold_one(spark, root, "fact_streaming", None)


def gold_fact_theatre(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the theatre fact."""
    return _gold_one(spark, root, "fact_theatre", None)


def gold_build(spark: SparkSession, root: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Write silver, then the six gold tables; rows per gold table."""
    lake = lake_for(spark, root)
    silver = run_silver(raw_feeds(spark, root), lake)
    gold = run_gold(silver, lake, resolve_as_of(as_of))
    return table_counts(gold)


def gold_integrity_check(spark: SparkSession, root: str, as_of: _dt.date | str | None = None) -> DataFrame:
    """Build gold and report every integrity check; any failure ends the run in one error."""
    lake = lake_for(spark, root)
    silver = run_silver(raw_feeds(spark, root), lake)
    gold = run_gold(silver, lake, resolve_as_of(as_of))
    return quality.require_integrity(quality.gold_integrity_checks(gold, silver))


def audit_platform_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per platform id of one gold build."""
    gold = served_tables(spark, root)
    return quality.audit_platform_rows(gold["fact_streaming"])


def audit_theatre_cities(spark: SparkSession, root: str) -> DataFrame:
    """Theatre dimension rows of the first five cities by name."""
    gold = served_tables(spark, root)
    return quality.audit_theatre_cities(gold["dim_theatre"])


# --- catalog load and full refresh -------------------------------------------


def warehouse_load(spark: SparkSession, root: str, as_of: _dt.date | str | None = None, database: str | None = None) -> DataFrame:
    """Build gold, load it into catalog tables, and count the loaded rows."""
    lake = lake_for(spark, root)
    silver = run_silver(raw_feeds(spark, root), lake)
    gold = run_gold(silver, lake, resolve_as_of(as_of))
    loaded = load_warehouse(spark, gold, lake, database)
    return table_counts({name: spark.table(full) for name, full in loaded.items()})


def refresh(spark: SparkSession, raw: RawFeeds, lake: Lake, as_of: _dt.date, database: str | None = None) -> DataFrame:
    """Land bronze, build silver from bronze, build gold, check it, load the catalog.

    Stages run in order and the first failure stops the run. Every write
    overwrites, so a rerun after a stop, or with the same inputs and as_of,
    ends in the same tables. Returns rows per written table and layer.
    """
    bronze_plan.land_bronze(raw, lake)
    feeds = bronze_plan.feeds_from_bronze(lake, raw.manifest)
    silver = run_silver(feeds, lake)
    gold = run_gold(silver, lake, as_of)
    quality.require_integrity(quality.gold_integrity_checks(gold, silver))
    loaded = load_warehouse(spark, gold, lake, database)
    return (
        table_counts(silver, extra={"layer": "silver"})
        .unionByName(table_counts(gold, extra={"layer": "gold"}))
        .unionByName(table_counts({n: spark.table(f) for n, f in loaded.items()}, extra={"layer": "catalog"}))
        .select("layer", "table_name", F.col("rows").cast("long").alias("rows"))
    )


def full_refresh_run(spark: SparkSession, root: str, as_of: _dt.date | str | None = None, database: str | None = None) -> DataFrame:
    """The whole run of :func:`refresh` over the raw tables of a folder."""
    return refresh(spark, raw_feeds(spark, root), lake_for(spark, root), resolve_as_of(as_of), database)


def csv_refresh_run(
    spark: SparkSession, folder: str, manifest: DataFrame, as_of: _dt.date | str | None = None, **options
) -> DataFrame:
    """The whole run of :func:`refresh` over the CSV exports that a manifest lists, every value read as text.

    One error names every file and required column that is missing. ``options`` go to Spark's CSV reader.
    """
    required = {tag: columns for tag, (_, columns) in quality.TAG_REQUIREMENTS.items()}
    feeds = feeds_from_csv(spark, folder, manifest, required, **options)
    return refresh(spark, feeds, lake_for(spark, folder), resolve_as_of(as_of))


CURRENT_THEATRES = "SELECT theatre_name, city FROM dim_theatre WHERE is_current"


def warehouse_sql(spark: SparkSession, root: str, statement: str = CURRENT_THEATRES, as_of: _dt.date | str | None = None) -> DataFrame:
    """Load the warehouse of a folder and answer one SQL query over its tables.

    Table names need no database and match in any case; result columns are lower-cased.
    """
    lake = lake_for(spark, root)
    load_warehouse(spark, run_gold(run_silver(raw_feeds(spark, root), lake), lake, resolve_as_of(as_of)), lake)
    return sql_query(spark, statement, database_for(lake))
