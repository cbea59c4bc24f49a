"""Connected components of a distributed set of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The smallest node reachable from each node that has a link, as ``node`` and ``component``.

    ``links`` has two columns of one orderable type, in any direction. Each
    round moves the neighbours of a node to the smallest of them, until every
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of the longest path. ``save(df, name)`` writes a table
    to shared storage and reads it back, which keeps plans short; two names
    are used in turn.
    """
    stars = save(_pairs(links.toDF("u", "v")), "links_0")
    turn, before = 0, _content(stars)
    while before[0]:
        turn = 1 - turn
        stars = save(_to_smallest(_outwards(stars)), f"links_{turn}")
        after = _content(stars)
        if after == before:
            break
        before = after
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _pairs(links: DataFrame) -> DataFrame:
    """Every link once, from its larger node to its smaller one."""
    return links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _content(links: DataFrame) -> tuple:
    """Number and hash sum of the links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _outwards(links: DataFrame) -> DataFrame:
    """Move the larger neighbours of each node to the smallest node next to it, or to itself."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    moved = both.where("v > u").join(smallest, "u")
    return _pairs(moved.select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Move each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _pairs(moved.unionByName(smallest.select("u", F.col("m").alias("v"))))
