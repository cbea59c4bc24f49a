"""Jobs on conformed titles: the spelling map, box office, works, named titles and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.jobs.common import lake_for, raw_feeds
from cinelake.jobs.videos import fact_youtube
from cinelake.plans import named_titles, recommend, silver, titles, works
from cinelake.sources.raw import read_table


def title_conform_map(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the map of every title spelling to its canonical one."""
    return lake_for(spark, root).write(titles.title_conform_map(silver.silver_ott(raw_feeds(spark, root))), "gold", "title_conform_map")


def fact_box_office(spark: SparkSession, root: str) -> DataFrame:
    """Write and return each film's budget and gross next to the number of platforms that stream it."""
    feeds = raw_feeds(spark, root)
    fact = titles.fact_box_office(feeds.film_metadata, silver.silver_ott(feeds), title_conform_map(spark, root))
    return lake_for(spark, root).write(fact, "gold", "fact_box_office")


def mart_genre_box_office(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the box-office results per film genre."""
    return lake_for(spark, root).write(titles.mart_genre_box_office(fact_box_office(spark, root)), "marts", "mart_genre_box_office")


def title_recommender(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Write and return the ``k`` catalog titles that each viewer is most likely to watch next."""
    lake = lake_for(spark, root)
    seen = lake.write(recommend.viewings(read_table(spark, root, "title_ratings"), title_conform_map(spark, root)), "gold", "viewings")
    return lake.write(recommend.recommend_titles(seen, k), "marts", "title_recommendations")


def work_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the work that each provider's listing belongs to."""
    lake = lake_for(spark, root)

    def save(df: DataFrame, name: str) -> DataFrame:
        return lake.write(df, "staging", f"work_{name}")

    return lake.write(works.work_identity_map(read_table(spark, root, "title_feed"), save), "gold", "work_identity_map")


def video_film_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the films and shows that trending videos name in their titles."""
    stats = read_table(spark, root, "video_stats")
    bridge = named_titles.video_film_bridge(stats, fact_youtube(spark, root), title_conform_map(spark, root))
    return lake_for(spark, root).write(bridge, "gold", "video_film_bridge")
