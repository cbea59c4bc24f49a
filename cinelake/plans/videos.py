"""Trending-video star schema: channel and category dimensions, a video fact, marts and analytics.

Per-key survivors are struct aggregates (combined map-side), so a channel
that owns a large share of the videos is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.aggregates import best_per_key, ranked_top, top_per_group
from cinelake.operators.joins import broadcast_if_small

FACT_COLUMNS = (
    "video_id",
    "channel_id",
    "category_id",
    "published_date",
    "view_count",
    "like_count",
    "comment_count",
    "engagement_score",
)
# Accuracy of the approximate queries: HLL sketches with 2^14 buckets (about 0.8%
# standard error; exact while a group is small), and 1/10000 rank error for quantiles.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def ratio(numerator, denominator) -> F.Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def dim_channel(video_stats: DataFrame) -> DataFrame:
    """One row per channel with the name of its latest capture.

    Ties on the capture instant go to the largest video id, then the largest name.
    """
    latest = best_per_key(
        video_stats,
        ["channel_id"],
        ["captured_at", "video_id", "channel_title"],
        ["channel_title"],
        largest=True,
    )
    return latest.select("channel_id", "channel_title")


def dim_category(video_stats: DataFrame, video_category: DataFrame) -> DataFrame:
    """One row per category id used by a video, named from the category list (null if unlisted)."""
    used = video_stats.select("category_id").where(F.col("category_id").isNotNull()).distinct()
    names = video_category.select("category_id", "category_name").dropDuplicates(["category_id"])
    return used.join(broadcast_if_small(names), "category_id", "left").select("category_id", "category_name")


def fact_youtube(video_stats: DataFrame) -> DataFrame:
    """One row per video from its most-viewed capture (ties: the latest capture).

    Missing like and comment counts become 0; the engagement score is
    (likes + comments) / views, null when views are 0.
    """
    best = best_per_key(
        video_stats,
        ["video_id"],
        ["view_count", "captured_at"],
        ["channel_id", "category_id", "published_date", "view_count", "like_count", "comment_count"],
        largest=True,
    )
    filled = best.withColumns(
        {
            "like_count": F.coalesce(F.col("like_count"), F.lit(0)).cast("long"),
            "comment_count": F.coalesce(F.col("comment_count"), F.lit(0)).cast("long"),
        }
    )
    score = ratio(F.col("like_count") + F.col("comment_count"), F.col("view_count"))
    return filled.withColumn("engagement_score", score).select(*FACT_COLUMNS)


def mart_top_videos(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed videos, ties by video id, ranked 1..k."""
    top = ranked_top(fact, [F.col("view_count").desc(), F.col("video_id").asc()], k)
    return top.select("rank", "video_id", "channel_id", "view_count", "engagement_score")


def mart_channel_performance(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel: videos, total views, likes and comments, and engagement as a ratio of totals."""
    totals = fact.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").cast("long").alias("total_views"),
        F.sum("like_count").cast("long").alias("total_likes"),
        F.sum("comment_count").cast("long").alias("total_comments"),
    )
    out = totals.join(channels.select("channel_id", "channel_title"), "channel_id", "left")
    return out.select(
        "channel_id",
        "channel_title",
        "videos",
        "total_views",
        "total_likes",
        "total_comments",
        ratio(F.col("total_likes") + F.col("total_comments"), F.col("total_views")).alias("engagement"),
    )


def category_engagement(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Per non-null category: videos, total views and (likes + comments) / views.

    ``categories`` maps category_id to category_name (the category list or
    dimension); an unlisted id gets a null name.
    """
    totals = (
        fact.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("videos"),
            F.sum("view_count").cast("long").alias("total_views"),
            F.sum(F.col("like_count") + F.col("comment_count")).alias("_reactions"),
        )
    )
    names = broadcast_if_small(categories.select("category_id", "category_name").dropDuplicates(["category_id"]))
    return totals.join(names, "category_id", "left").select(
        "category_id",
        "category_name",
        "videos",
        "total_views",
        ratio(F.col("_reactions"), F.col("total_views")).alias("engagement"),
    )


def channel_top_videos(fact: DataFrame, k: int = 3) -> DataFrame:
    """Each channel's ``k`` most-viewed videos, ties by video id, ranked 1..k."""
    top = top_per_group(fact, ["channel_id"], [F.col("view_count").desc(), F.col("video_id").asc()], k)
    return top.select("channel_id", "rank", "video_id", "view_count")


def video_trending_days(video_stats: DataFrame) -> DataFrame:
    """Per video: distinct trending days, first and last, and days from publication to first trending."""
    per = video_stats.groupBy("video_id").agg(
        F.count_distinct("trending_date").alias("trending_days"),
        F.min("trending_date").alias("first_trending"),
        F.max("trending_date").alias("last_trending"),
        F.min("published_date").alias("_published"),
    )
    return per.select(
        "video_id",
        "trending_days",
        "first_trending",
        "last_trending",
        F.datediff("first_trending", "_published").cast("int").alias("days_to_trend"),
    )


def video_daily_growth(video_stats: DataFrame) -> DataFrame:
    """Largest views per video and trending day, and the growth since its previous trending day.

    The window runs per video over its own trending days only.
    """
    daily = video_stats.groupBy("video_id", "trending_date").agg(F.max("view_count").alias("views"))
    prev = F.lag("views").over(Window.partitionBy("video_id").orderBy("trending_date"))
    return daily.select("video_id", "trending_date", "views", (F.col("views") - prev).alias("growth"))


def channel_renames(video_stats: DataFrame) -> DataFrame:
    """Channels seen under two or more names, with the first and last name by capture time."""
    per = video_stats.groupBy("channel_id").agg(
        F.count_distinct("channel_title").alias("names"),
        F.min(F.struct("captured_at", "channel_title")).alias("_first"),
        F.max(F.struct("captured_at", "channel_title")).alias("_last"),
    )
    return per.where(F.col("names") >= 2).select(
        "channel_id",
        "names",
        F.col("_first.channel_title").alias("first_title"),
        F.col("_last.channel_title").alias("last_title"),
    )


def approx_daily_distinct_videos(video_stats: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL sketch estimate of distinct videos per trending day.

    Sketches merge map-side, and a small day is counted exactly by the
    sketch's list mode.
    """
    return video_stats.groupBy("trending_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("video_id", lg_k)).cast("double").alias("videos_estimate")
    )


def approx_view_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per category (values from the data)."""
    q = F.percentile_approx("view_count", list(QUANTILES), accuracy)
    per = fact.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(q.alias("_q"))
    return per.select(
        "category_id",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def category_daily_trend(video_stats: DataFrame) -> DataFrame:
    """Per category and trending day: distinct trending videos and the sum of their largest views.

    Captures are first reduced to one row per video and day (partial
    aggregation), so a busy category never gathers raw captures in one task.
    """
    per_video = video_stats.where(F.col("category_id").isNotNull()).groupBy(
        "category_id", "trending_date", "video_id"
    ).agg(F.max("view_count").alias("views"))
    return per_video.groupBy("category_id", "trending_date").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").cast("long").alias("views")
    )


def channel_category_mix(fact: DataFrame, channels: DataFrame, categories: DataFrame) -> DataFrame:
    """Per channel and category: videos, views, and the channel's share of the category's views.

    Videos without a category are left out; the share is null when the category has no views.
    """
    mixed = fact.where("category_id IS NOT NULL").groupBy("channel_id", "category_id")
    mixed = mixed.agg(F.count(F.lit(1)).alias("videos"), F.sum("view_count").alias("views"))
    totals = mixed.groupBy("category_id").agg(F.sum("views").alias("category_views"))
    return (
        mixed.join(totals, "category_id")
        .join(categories, "category_id", "left")
        .join(channels, "channel_id", "left")
        .select(
            "channel_id",
            "category_id",
            "channel_title",
            "category_name",
            "videos",
            "views",
            ratio(F.col("views"), F.col("category_views")).alias("category_share"),
        )
    )
