"""Viewings by platform: which platforms carried a title on the day it was watched.

A title's listings are first reduced to the periods in which each platform
carried it. There are few of these per title, however many listings it has,
so a viewing meets one row and a much-watched title multiplies nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.scalars import utc_date
from cinelake.operators.aggregates import top_per_group
from cinelake.plans.titles import spelling

OPEN_END = "DATE'9999-12-31'"


def carried_periods(history: DataFrame, platform_sql: str) -> DataFrame:
    """Per spelling of a title, the ``periods`` (``platform``, ``start``, ``end``) in which platforms carried it.

    ``history`` has the versions of listings, each valid from ``start_date``
    up to, but not on, ``end_date``. Periods of one platform never overlap.
    """
    listed = history.where("title IS NOT NULL").select(
        spelling("title").alias("spelling"),
        F.expr(platform_sql).alias("platform"),
        F.col("start_date").alias("start"),
        F.expr(f"coalesce(end_date, {OPEN_END})").alias("end"),
    )
    longest = listed.groupBy("spelling", "platform", "start").agg(F.max("end").alias("end"))
    by_start = Window.partitionBy("spelling", "platform").orderBy("start")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.coalesce(reach < F.col("start"), F.lit(True)).cast("int")
    runs = longest.withColumn("gap", gap).withColumn("run", F.sum("gap").over(by_start))
    periods = runs.groupBy("spelling", "platform", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return periods.groupBy("spelling").agg(F.collect_list(F.struct("platform", "start", "end")).alias("periods"))


def fact_viewing(ratings: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per distinct viewing and platform that carried its title that day (UTC).

    A viewing that no platform could serve has one row with a null platform.
    ``is_current`` marks ratings that the viewer did not replace by a later
    one of any spelling of the title. Null titles match nothing.
    """
    # One shuffle and one sort by viewer and spelling serve both to drop copies and to find the last rating.
    dealt = ratings.select("user_id", "rated_at", "title", "rating").repartition("user_id", spelling("title"))
    viewing = ["user_id", "spelling", "rated_at", "title", "rating"]
    watched = top_per_group(dealt.withColumn("spelling", spelling("title")), viewing, [F.col("rated_at")], 1).drop("rank")
    last_rated = F.max(F.when(F.col("rating").isNotNull(), F.col("rated_at"))).over(Window.partitionBy("user_id", "spelling"))
    replaced = F.col("spelling").isNotNull() & (F.col("rated_at") < last_rated)
    rated = watched.withColumn("is_current", F.col("rating").isNotNull() & ~F.coalesce(replaced, F.lit(False)))
    carried = F.expr("array_distinct(transform(filter(periods, p -> p.start <= day AND day < p.end), p -> p.platform))")
    served = (
        rated.withColumn("day", utc_date("rated_at"))
        .join(periods, "spelling", "left")
        .withColumn("carriers", F.coalesce(carried, F.array().cast("array<string>")))
    )
    return served.select(
        "user_id",
        "rated_at",
        F.explode_outer("carriers").alias("platform"),
        "title",
        "rating",
        F.size("carriers").cast("long").alias("platforms"),
        "is_current",
    )


def mart_platform_audience(viewing: DataFrame) -> DataFrame:
    """Viewings, viewers and the mean current rating per platform and month (UTC).

    A viewing counts fully for every platform that carried it;
    ``exclusive_viewings`` are those that no other platform could serve.
    """
    served = viewing.where("platform IS NOT NULL").withColumn("month", F.trunc(utc_date("rated_at"), "month"))
    return served.groupBy("platform", "month").agg(
        F.count(F.lit(1)).alias("viewings"),
        F.count_if(F.col("platforms") == 1).alias("exclusive_viewings"),
        F.count_distinct("user_id").alias("viewers"),
        F.avg(F.when(F.col("is_current"), F.col("rating"))).alias("mean_rating"),
    )
