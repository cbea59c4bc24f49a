"""Trending-video jobs: dimensions, fact, marts and analytics over the raw-feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.jobs.common import clean_catalog_rows, lake_for, video_feeds
from cinelake.plans import forecast, insights, videos
from cinelake.sources.lake import Lake, table_counts


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return videos.fact_youtube(video_feeds(spark, root).video_stats)


def build_video_star(spark: SparkSession, root: str, lake: Lake) -> dict[str, DataFrame]:
    """Write both dimensions, then the fact, then the marts built from what was written."""
    feeds = video_feeds(spark, root)
    out: dict[str, DataFrame] = {}
    out["dim_channel"] = lake.write(videos.dim_channel(feeds.video_stats), "gold", "dim_channel")
    out["dim_category"] = lake.write(videos.dim_category(feeds.video_stats, feeds.video_category), "gold", "dim_category")
    out["fact_youtube"] = lake.write(videos.fact_youtube(feeds.video_stats), "gold", "fact_youtube")
    out["mart_top_videos"] = lake.write(videos.mart_top_videos(out["fact_youtube"]), "marts", "mart_top_videos")
    out["mart_channel_performance"] = lake.write(
        videos.mart_channel_performance(out["fact_youtube"], out["dim_channel"]), "marts", "mart_channel_performance"
    )
    out["mart_movie_performance"] = lake.write(
        insights.mart_movie_performance(clean_catalog_rows(spark, root)), "marts", "mart_movie_performance"
    )
    return out


def video_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the video star schema and its marts; rows per written table."""
    return table_counts(build_video_star(spark, root, lake_for(spark, root)))


def dim_channel(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the channel dimension (latest captured name per channel)."""
    return lake_for(spark, root).write(videos.dim_channel(video_feeds(spark, root).video_stats), "gold", "dim_channel")


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the category dimension (categories used by videos)."""
    feeds = video_feeds(spark, root)
    return lake_for(spark, root).write(videos.dim_category(feeds.video_stats, feeds.video_category), "gold", "dim_category")


def fact_youtube(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the video fact (most-viewed capture per video)."""
    return lake_for(spark, root).write(_fact(spark, root), "gold", "fact_youtube")


def mart_top_videos(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the ten most-viewed videos."""
    return lake_for(spark, root).write(videos.mart_top_videos(_fact(spark, root)), "marts", "mart_top_videos")


def mart_channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Write and return per-channel totals and engagement."""
    stats = video_feeds(spark, root).video_stats
    mart = videos.mart_channel_performance(videos.fact_youtube(stats), videos.dim_channel(stats))
    return lake_for(spark, root).write(mart, "marts", "mart_channel_performance")


def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per category: videos, total views and engagement."""
    feeds = video_feeds(spark, root)
    # Names come from the category list itself: the same names the category
    # dimension carries, from a small table whose size is cheap to check.
    return videos.category_engagement(videos.fact_youtube(feeds.video_stats), feeds.video_category)


def channel_top_videos(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's three most-viewed videos."""
    return videos.channel_top_videos(_fact(spark, root))


def video_trending_days(spark: SparkSession, root: str) -> DataFrame:
    """Per video: trending days, first and last, and days to trend."""
    return videos.video_trending_days(video_feeds(spark, root).video_stats)


def video_daily_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per video and trending day: largest views and growth since its previous day."""
    return videos.video_daily_growth(video_feeds(spark, root).video_stats)


def channel_renames(spark: SparkSession, root: str) -> DataFrame:
    """Channels captured under more than one name, with first and last names."""
    return videos.channel_renames(video_feeds(spark, root).video_stats)


def approx_daily_distinct_videos(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct trending videos per day."""
    return videos.approx_daily_distinct_videos(video_feeds(spark, root).video_stats)


def approx_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per category."""
    return videos.approx_view_quantiles(_fact(spark, root))


def category_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per category and trending day: distinct trending videos and their views."""
    return videos.category_daily_trend(video_feeds(spark, root).video_stats)


def channel_category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and category: videos, views and the channel's share of the category."""
    feeds = video_feeds(spark, root)
    stats = feeds.video_stats
    return videos.channel_category_mix(
        videos.fact_youtube(stats), videos.dim_channel(stats), videos.dim_category(stats, feeds.video_category)
    )


def video_view_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected views of every video on the day after its last trending date."""
    return forecast.video_view_forecast(video_feeds(spark, root).video_stats)
