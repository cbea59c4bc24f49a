"""Dashboard jobs: each takes the session and the raw-feed folder and returns a DataFrame.

The filter parameters (platform, rating, year range) default to no filter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cinelake.jobs.common import clean_catalog_rows, lake_for, raw_feeds, resolve_as_of, served_tables
from cinelake.jobs.warehouse import load_warehouse, run_gold, run_silver
from cinelake.plans import serving
from cinelake.plans.serving import Filters


def _filtered(spark: SparkSession, root: str, platform: str, rating: str, year_lo, year_hi) -> DataFrame:
    return serving.catalog_filtered(clean_catalog_rows(spark, root), Filters(platform, rating, year_lo, year_hi))


def catalog_view(spark: SparkSession, root: str) -> DataFrame:
    """Streaming facts with current movie attributes, platform name and filming city."""
    return serving.catalog_view(served_tables(spark, root))


def catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    """The serving view after the dashboard's cleanup rules."""
    return clean_catalog_rows(spark, root)


def theatre_view(spark: SparkSession, root: str) -> DataFrame:
    """Current theatres with a known city, labelled ``name (city)``."""
    return serving.theatre_view(served_tables(spark, root)["dim_theatre"])


def year_range(spark: SparkSession, root: str) -> DataFrame:
    """Bounds of the year filter: smallest and largest release year of the cleaned catalog."""
    return serving.year_range(clean_catalog_rows(spark, root))


def rating_options(spark: SparkSession, root: str) -> DataFrame:
    """Rating filter choices: All, then every rating in code-point order."""
    return serving.rating_options(clean_catalog_rows(spark, root))


def catalog_filtered(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """The cleaned catalog under the platform, rating and year filters."""
    return _filtered(spark, root, platform, rating, year_lo, year_hi)


def dashboard_kpis(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Distinct titles, platforms and cities, and rows, under the filters."""
    return serving.kpis(_filtered(spark, root, platform, rating, year_lo, year_hi))


def titles_per_year(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Distinct titles per release year under the filters."""
    return serving.titles_per_year(_filtered(spark, root, platform, rating, year_lo, year_hi))


def top_genres(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Ten most frequent genre strings under the filters."""
    return serving.top_genres(_filtered(spark, root, platform, rating, year_lo, year_hi))


def top_ratings(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Ten most frequent known ratings under the filters."""
    return serving.top_ratings(_filtered(spark, root, platform, rating, year_lo, year_hi))


def top_durations(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Ten most frequent parsed durations under the filters."""
    return serving.top_durations(_filtered(spark, root, platform, rating, year_lo, year_hi))


def rating_share(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Shares of the top ten known ratings, within those ten."""
    return serving.rating_share(_filtered(spark, root, platform, rating, year_lo, year_hi))


def platform_distribution(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Rows per platform label under the filters."""
    return serving.platform_distribution(_filtered(spark, root, platform, rating, year_lo, year_hi))


def titles_per_platform(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Distinct titles per platform label under the filters."""
    return serving.titles_per_platform(_filtered(spark, root, platform, rating, year_lo, year_hi))


def platform_share(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Each platform label's share of the filtered rows."""
    return serving.platform_share(_filtered(spark, root, platform, rating, year_lo, year_hi))


def top_theatres(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent theatre labels; the catalog filters do not apply."""
    return serving.top_theatres(serving.theatre_view(served_tables(spark, root)["dim_theatre"]))


def kpi_grid(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers for every platform and rating choice."""
    return serving.kpi_grid(clean_catalog_rows(spark, root))


def dashboard_refresh(
    spark: SparkSession,
    root: str,
    platform: str = "All",
    rating: str = "All",
    year_lo=None,
    year_hi=None,
    as_of: _dt.date | str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Whole dashboard job: build and load the serving tables, read them once, serve every series.

    The cleaned catalog is persisted so that the KPI and chart series share
    one read of the loaded tables; the series are written to the lake before
    the cache is released, and returned from there.
    """
    lake = lake_for(spark, root)
    as_of = resolve_as_of(as_of)
    silver = run_silver(raw_feeds(spark, root), lake)
    gold = run_gold(silver, lake, as_of)
    loaded = load_warehouse(spark, gold, lake, database)
    tables = {name: spark.table(full) for name, full in loaded.items()}
    clean = serving.catalog_clean(serving.catalog_view(tables)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        theatres = serving.theatre_view(tables["dim_theatre"])
        series = serving.dashboard_series(clean, theatres, Filters(platform, rating, year_lo, year_hi))
        return lake.write(series, "serving", "dashboard_series")
    finally:
        clean.unpersist()


def rating_by_platform(spark: SparkSession, root: str, platform: str = "All", rating: str = "All", year_lo=None, year_hi=None) -> DataFrame:
    """Rows per platform label and rating under the filters."""
    return serving.rating_by_platform(_filtered(spark, root, platform, rating, year_lo, year_hi))
