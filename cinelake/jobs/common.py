"""Shared wiring of the runnable jobs: inputs, the lake and the run date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from cinelake import __version__
from cinelake.plans import gold as gold_plan
from cinelake.plans import serving
from cinelake.plans import silver as silver_plan
from cinelake.sources.lake import Lake, read_if_exists
from cinelake.sources.raw import RawFeeds, VideoFeeds, files_state


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date:
    """The run date: given, or today's date, resolved once for the whole run."""
    if as_of is None:
        return _dt.date.today()
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of


def raw_feeds(spark: SparkSession, root: str) -> RawFeeds:
    """The catalog, film, location and theatre feeds and the manifest of a raw folder."""
    return RawFeeds.from_root(spark, root)


def video_feeds(spark: SparkSession, root: str) -> VideoFeeds:
    """The trending-video captures and the category list of a raw folder."""
    return VideoFeeds.from_root(spark, root)


def lake_for(spark: SparkSession, root: str) -> Lake:
    """The lake kept for one raw folder."""
    return Lake.for_input(spark, root)


def silver_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three silver tables as lazy plans over the raw feeds."""
    return silver_plan.build_silver(raw_feeds(spark, root))


# Raw tables that the gold tables are built from.
GOLD_INPUTS = ("title_feed", "film_metadata", "film_locations", "theatre_list", "feed_manifest")
CATALOG_VIEW = "catalog_view"


def served_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The gold tables and the catalog view that reports read, as written for the raw files of now.

    They are built when a raw file or this library's version has changed since the last call, each time
    in a folder of its own: whoever reads the previous tables is not disturbed,
    and a build that stops is not used. The view holds the joined facts, sorted
    by year within each file, so reports join nothing and skip years they don't
    show. Streaming facts carry no ids here.
    """
    lake = lake_for(spark, root)
    layer = f"served/{__version__}_{files_state(spark, root, GOLD_INPUTS)}"
    if read_if_exists(spark, lake.path(layer, "complete")) is None:
        silver = silver_tables(spark, root)
        built = {**gold_plan.build_gold(silver, resolve_as_of(None)), "fact_streaming": gold_plan.streaming_rows(silver["ott"])}
        gold = {name: lake.write(df, layer, name) for name, df in built.items()}
        lake.write(serving.catalog_view(gold).sortWithinPartitions("release_year"), layer, CATALOG_VIEW)
        lake.write(spark.range(1), layer, "complete")
    return {name: lake.read(layer, name) for name in (*gold_plan.GOLD_TABLES, CATALOG_VIEW)}


def clean_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's cleaned catalog, over the written catalog view."""
    return serving.catalog_clean(served_tables(spark, root)[CATALOG_VIEW])
