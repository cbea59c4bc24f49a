"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.storage import staged


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node reachable from every linked node.

    Returns ``node`` and ``component``, one row for each node that has a link.
    Rounds of star contraction link each node's neighbours to the smallest of
    them, until every component is a star around its smallest node; long
    chains take a number of rounds that grows with their logarithm. Each round
    is written to shared storage, and its joins are merged, so that no round
    passes links through the driver. Null nodes and self-links are ignored.
    """
    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u <> v")
    links = staged(_once(ends), "links")
    before = _state(links)
    while before[0]:
        links = staged(_small_star(_large_star(links)), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    centres = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _once(links: DataFrame) -> DataFrame:
    """Links as (larger, smaller), each once."""
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _state(links: DataFrame) -> tuple:
    """Number and content sum of the links, equal only when nothing changed."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    links = _once(links)
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
    return _once(moved.unionByName(least.select("u", F.col("m").alias("v"))))
