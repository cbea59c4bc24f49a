"""Forecast of a trending video's views, learned from how all videos grew.

Views add up steadily while a video trends, so the daily growth rate falls as
one over the days since it began. The factor in front is learned: the median
over all videos, for each doubling of the days. There are few such spans, so
each rests on many videos however long some of them trend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def daily_views(video_stats: DataFrame) -> DataFrame:
    """The largest views of each video per trending date, and the ``age``: days trending so far, from 1."""
    daily = video_stats.groupBy("video_id", "trending_date").agg(F.max("view_count").alias("views"))
    first = F.min("trending_date").over(Window.partitionBy("video_id"))
    return daily.withColumn("age", F.date_diff("trending_date", first) + 1).withColumn("span", F.floor(F.log2("age")))


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, ACCURACY)


def growth_by_span(daily: DataFrame) -> DataFrame:
    """Median of growth rate times age per ``span``, over all pairs of consecutive days.

    The row with a null span is the median over all of them, for spans in which no video was seen growing.
    """
    by_day = Window.partitionBy("video_id").orderBy("trending_date")
    pairs = daily.withColumns({"next_date": F.lead("trending_date").over(by_day), "next_views": F.lead("views").over(by_day)})
    grown = pairs.where("views > 0 AND date_diff(next_date, trending_date) = 1")
    rate = (F.col("next_views") / F.col("views") - 1) * F.col("age")
    return grown.select("span", rate.alias("rate")).rollup("span").agg(_median("rate").alias("rate"))


def video_view_forecast(video_stats: DataFrame) -> DataFrame:
    """Expected views of each video on the day after its last trending date, never fewer than it had.

    With no two consecutive days of any video to learn from, no growth is expected.
    """
    daily = daily_views(video_stats)
    learned = growth_by_span(daily)  # one row for each doubling of the days
    last = daily.groupBy("video_id").agg(F.max(F.struct("trending_date", "views", "age", "span")).alias("last")).select("video_id", "last.*")
    shared = last.join(F.broadcast(learned.where("span IS NOT NULL")), "span", "left")
    overall = learned.where("span IS NULL").select("rate").scalar()
    growth = F.coalesce("rate", overall, F.lit(0.0)) / F.col("age")
    return shared.select(
        "video_id",
        F.date_add("trending_date", 1).alias("forecast_date"),
        F.col("views").alias("last_views"),
        F.greatest("views", F.round(F.col("views") * (1 + growth)).cast("long")).alias("expected_views"),
    )
