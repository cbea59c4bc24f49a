"""Tell apart works that share a title, and join the providers' listings of the same work."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.components import connected_components
from cinelake.plans.silver import UNKNOWN
from cinelake.plans.titles import spelling


def credited_listings(title_feed: DataFrame) -> DataFrame:
    """Each ``listing`` with the spellings of its titles and the people named beside them, once each.

    Directors and cast count alike. Rows without a title or a person give nothing.
    """
    names = F.split(F.concat_ws(",", "director", "cast"), ",")
    people = F.array_distinct(F.transform(names, lambda name: F.trim(name)))
    named = title_feed.where("title IS NOT NULL").select(
        F.struct("source_file", "show_id").alias("listing"), spelling("title").alias("spelling"), F.explode(people).alias("person")
    )
    return named.where(~F.col("person").isin("", UNKNOWN)).distinct()


def work_identity_map(title_feed: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per listing with the smallest listing of its work and the number of listings of that work.

    Listings with a title and a person in common are the same work, and so are
    those joined by a chain of such listings. A listing joined to no other is a
    work of its own. All listings that share a title and a person are linked to
    the smallest of them, so links grow with the credits, not with their pairs.
    ``save`` writes the links between rounds (see :func:`connected_components`).
    """
    credited = save(credited_listings(title_feed), "credits")
    shared = ["spelling", "person"]
    smallest = credited.groupBy(*shared).agg(F.min("listing").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    works = connected_components(credited.join(smallest, shared).select("listing", "first"), save)
    listings = title_feed.select(F.struct("source_file", "show_id").alias("listing")).distinct()
    found = listings.join(works.withColumnRenamed("node", "listing"), "listing", "left").select(
        "listing", F.coalesce("component", "listing").alias("work")
    )
    sizes = found.groupBy("work").agg(F.count(F.lit(1)).alias("listings"))
    return found.join(sizes, "work").select(
        "listing.source_file",
        "listing.show_id",
        F.col("work.source_file").alias("work_source_file"),
        F.col("work.show_id").alias("work_show_id"),
        "listings",
    )
