"""Jobs on what viewers watched and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.jobs.common import lake_for
from cinelake.jobs.listings import scd2_listing_history
from cinelake.plans import audience, silver
from cinelake.sources.raw import read_table


def fact_viewing(spark: SparkSession, root: str) -> DataFrame:
    """Write and return every viewing with the platforms that carried its title on that day."""
    platform_sql = silver.catalog_platform_sql(silver.manifest_routes(read_table(spark, root, "feed_manifest")))
    periods = audience.carried_periods(scd2_listing_history(spark, root), platform_sql)
    return lake_for(spark, root).write(audience.fact_viewing(read_table(spark, root, "title_ratings"), periods), "gold", "fact_viewing")


def mart_platform_audience(spark: SparkSession, root: str) -> DataFrame:
    """Write and return each platform's viewings, viewers and mean rating by month."""
    return lake_for(spark, root).write(audience.mart_platform_audience(fact_viewing(spark, root)), "marts", "mart_platform_audience")
