"""History jobs: type-2 history of listings and movies, point-in-time catalog, weekly change log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.jobs.common import lake_for
from cinelake.plans import listings, movie_history, silver
from cinelake.sources.raw import read_table


def listing_store(spark: SparkSession, root: str) -> listings.ListingHistory:
    """The stored listing history kept for one raw folder."""
    return listings.ListingHistory(spark, lake_for(spark, root).path("history", "listings"))


def scd2_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge new weekly extracts, and late rows of merged ones, into the stored history; return all versions."""
    snaps = listings.snapshots(read_table(spark, root, "title_feed"))
    return listing_store(spark, root).merge(snaps)


def listing_as_of(spark: SparkSession, root: str, as_of_date: _dt.date | str | None = None) -> DataFrame:
    """Each listing's version valid on ``as_of_date`` (default: the latest extract date)."""
    feed = read_table(spark, root, "title_feed")
    history = listings.history_from_snapshots(listings.snapshots(feed))
    if as_of_date is None:
        date = feed.select(F.max("extract_date")).scalar()
    else:
        date = F.lit(str(as_of_date)).cast("date")
    return listings.as_of(history, date)


def catalog_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per weekly extract: new, changed, unchanged and absent listing keys."""
    return listings.change_log(listings.snapshots(read_table(spark, root, "title_feed")))


def listing_churn_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Listings added to and dropped from each provider's catalog since its previous month."""
    return listings.listing_churn(read_table(spark, root, "title_feed"))


def movie_history_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay the weekly extracts that are new or changed; return every movie version with its number of facts."""
    routes = silver.manifest_routes(read_table(spark, root, "feed_manifest"))
    rows = silver.clean_catalog(
        read_table(spark, root, "title_feed"), platform_sql=silver.catalog_platform_sql(routes), keep=["extract_date"]
    ).withColumnRenamed("listed_in", "genre")
    store = movie_history.MovieHistory(spark, lake_for(spark, root).path("history", "movies"))
    store.apply(rows)
    return movie_history.version_report(store.versions(), store.facts())
