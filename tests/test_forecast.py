"""View forecasts on held-out days, and on small made-up captures."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinelake.plans.forecast import video_view_forecast
from cinelake.plans.videos import video_daily_growth

STATS = "video_id string, trending_date date, view_count long"


def test_forecast_halves_the_error_of_no_growth(spark, sf001):
    stats = spark.read.parquet(os.path.join(sf001, "video_stats.parquet"))
    back = F.row_number().over(Window.partitionBy("video_id").orderBy(F.desc("trending_date")))
    days = video_daily_growth(stats).withColumn("back", back).where("back <= 2")
    last = days.groupBy("video_id").agg(
        F.max("trending_date").alias("last_date"),
        F.max(F.when(F.col("back") == 1, F.col("views"))).alias("actual"),
        F.date_diff(F.max("trending_date"), F.min("trending_date")).alias("gap"),
    )
    held = last.where("gap = 1")
    rest = stats.join(held, "video_id", "left").where("last_date IS NULL OR trending_date < last_date").select(*stats.columns)
    tested = held.join(video_view_forecast(rest), "video_id").where("actual > 0 AND last_views > 0")
    errors = tested.agg(
        F.median(F.abs(F.col("expected_views") - F.col("actual")) / F.col("actual")),
        F.median(F.abs(F.col("last_views") - F.col("actual")) / F.col("actual")),
        F.count_if(F.col("last_date") != F.col("forecast_date")),
    ).first()
    assert errors[0] < errors[1] / 3 and errors[2] == 0


def test_every_video_gets_a_forecast(spark):
    day = dt.date(2026, 2, 27)
    rows = [("once", day, 10), ("none", day, 0), ("huge", day, 2**62)]
    alone = {r[0]: tuple(r)[1:] for r in video_view_forecast(spark.createDataFrame(rows * 2, STATS)).collect()}
    assert alone == {v: (day + dt.timedelta(1), n, n) for v, _, n in rows}
    rows += [("grows", day, 100), ("grows", day + dt.timedelta(1), 150), ("grows", day + dt.timedelta(1), 140)]
    rows += [("pause", day, 100), ("pause", day + dt.timedelta(9), 90)]
    got = {r[0]: r["expected_views"] for r in video_view_forecast(spark.createDataFrame(rows, STATS)).collect()}
    assert got == {"once": 15, "none": 0, "huge": 2**62 + 2**61, "grows": 188, "pause": 95}
    assert video_view_forecast(spark.createDataFrame([], STATS)).count() == 0
