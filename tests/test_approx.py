"""Approximate queries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from cinelake.jobs import videos
from cinelake.jobs.common import video_feeds
from cinelake.plans.videos import fact_youtube


def test_daily_distinct_videos_within_5_percent(spark, sf001):
    est = {r["trending_date"]: r["videos_estimate"] for r in videos.approx_daily_distinct_videos(spark, sf001).collect()}
    stats = video_feeds(spark, sf001).video_stats
    exact = {r[0]: r[1] for r in stats.groupBy("trending_date").agg(F.count_distinct("video_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_view_quantiles_within_rank_error(spark, sf001):
    got = {r["category_id"]: r for r in videos.approx_view_quantiles(spark, sf001).collect()}
    fact = fact_youtube(video_feeds(spark, sf001).video_stats).where(F.col("category_id").isNotNull())
    values = {}
    for r in fact.select("category_id", "view_count").collect():
        values.setdefault(r[0], []).append(r[1])
    assert got.keys() == values.keys()
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[cat][col]
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, col)
