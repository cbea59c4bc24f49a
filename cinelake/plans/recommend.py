"""Learned suggestions of titles to watch.

Viewers and titles get vectors by alternating least squares over what was
watched. A viewer's score for a title is the product of the two vectors. The
vectors of all titles are shared with every task, so viewers are scored where
they are and never joined with titles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.aggregates import best_per_key

RANGES = 4096
# Titles whose vectors are shared with every task (some 100 MB); a longer catalog is an error.
MOST_TITLES = 1_000_000
VECTOR = 16
# How much a viewing counts when the viewer gave no rating.
UNRATED = 3


def numbered(df: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct non-null values of ``key`` with consecutive numbers from 0, the same on every run."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_range", F.pmod(F.xxhash64(key), F.lit(RANGES)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))  # one row for each range
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1
    return keys.withColumn("_at", within).join(starts, "_range").select(key, (F.col("_start") + F.col("_at")).cast("int").alias(number))


def viewings(ratings: DataFrame, conform: DataFrame) -> DataFrame:
    """One row per viewer and catalog title, with the viewer's latest rating.

    Spellings of a title count as one; titles in no feed are left out.
    """
    known = ratings.join(conform, "title").select("user_id", F.col("canonical_title").alias("title"), "rated_at", "rating")
    return best_per_key(known, ["user_id", "title"], ["rated_at", "rating"], ["rating"], largest=True)


def recommend_titles(seen: DataFrame, k: int = 10, seed: int = 0) -> DataFrame:
    """The ``k`` titles with the best scores for each viewer, among those not watched yet.

    ``seen`` has ``user_id``, ``title`` and ``rating`` (1 to 5, or null), one
    row per viewer and title; it is read several times. Returns ``user_id``,
    ``rank`` (from 1), ``title`` and ``score``.
    """
    users, titles = numbered(seen, "user_id", "user"), numbered(seen, "title", "item")
    names = dict(titles.select("item", "title").limit(MOST_TITLES + 1).collect())
    if len(names) > MOST_TITLES:
        raise ValueError(f"more than {MOST_TITLES} titles")
    schema = seen.select("user_id").schema.add("rank", "integer").add("title", "string").add("score", "double")
    if not names:
        return seen.sparkSession.createDataFrame([], schema)
    watched = seen.join(users, "user_id").join(titles, "title").select(
        "user_id", "user", "item", F.coalesce("rating", F.lit(UNRATED)).cast("float").alias("weight")
    )
    als = ALS(rank=VECTOR, maxIter=10, regParam=0.05, alpha=5.0, implicitPrefs=True, seed=seed, userCol="user", itemCol="item", ratingCol="weight")
    model = als.fit(watched)
    vectors = np.zeros((len(names), VECTOR), np.float32)
    for item, vector in model.itemFactors.collect():
        vectors[item] = vector
    shared = seen.sparkSession.sparkContext.broadcast((vectors, pa.array([names[i] for i in range(len(names))])))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, names = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                scores = np.stack(batch["features"].to_numpy(zero_copy_only=False)) @ vectors.T
                for row, items in enumerate(batch["items"]):
                    scores[row, items.values.to_numpy()] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                row, rank = np.nonzero(np.isfinite(np.take_along_axis(scores, best, 1)))
                item = best[row, rank]
                columns = [batch["user_id"].take(pa.array(row)), pa.array((rank + 1).astype(np.int32)), names.take(pa.array(item))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(scores[row, item].astype(float))], names=schema.names)

    # A viewer's list is no longer than the catalog.
    lists = watched.groupBy("user_id", "user").agg(F.collect_list("item").alias("items"))
    return lists.join(model.userFactors, F.col("user") == F.col("id")).select("user_id", "items", "features").mapInArrow(scored, schema)
