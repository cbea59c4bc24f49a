"""Streams resume after a stop without loss or double counting, and upserts keep the newest row."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cinelake.jobs import streams
from cinelake.streaming import UpsertSink


@pytest.fixture()
def landing(spark, sf0001):
    """A landing folder holding the first half of two raw tables; the rest lands later."""
    folder = tempfile.mkdtemp(prefix="cinelake-landing-")
    for name, order in (("title_feed", "ingested_at"), ("video_stats", "captured_at")):
        src = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        cut = src.select(F.percentile_approx(order, 0.5)).first()[0]
        stage = tempfile.mkdtemp(prefix="cinelake-stage-")
        src.where(F.col(order) <= F.lit(cut)).coalesce(1).write.parquet(os.path.join(stage, "first"))
        for part in os.listdir(os.path.join(stage, "first")):
            if part.endswith(".parquet"):
                os.rename(os.path.join(stage, "first", part), os.path.join(folder, f"{name}.parquet"))
        src.where(F.col(order) > F.lit(cut)).coalesce(1).write.parquet(os.path.join(stage, "second"))
        for part in os.listdir(os.path.join(stage, "second")):
            if part.endswith(".parquet"):
                os.rename(os.path.join(stage, "second", part), os.path.join(folder, f"{name}-late.parquet.pending"))
    return folder


def land_rest(folder):
    for name in ("title_feed", "video_stats"):
        os.rename(os.path.join(folder, f"{name}-late.parquet.pending"), os.path.join(folder, f"{name}-late.parquet"))


def table(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_ingest_resumes_exactly_once(spark, sf0001, landing):
    first = streams.title_feed_stream_ingest(spark, landing).count()
    assert streams.title_feed_stream_ingest(spark, landing).count() == first
    land_rest(landing)
    full = spark.read.parquet(os.path.join(sf0001, "title_feed.parquet"))
    assert table(streams.title_feed_stream_ingest(spark, landing)) == table(full)


def test_upserts_and_counts_after_restart(spark, sf0001, landing):
    streams.current_listing_stream(spark, landing)
    streams.video_latest_stream(spark, landing)
    streams.channel_daily_views_stream(spark, landing)
    streams.weekly_listing_counts_stream(spark, landing)
    streams.trending_dedupe_stream(spark, landing)
    land_rest(landing)
    feed = spark.read.parquet(os.path.join(sf0001, "title_feed.parquet"))
    stats = spark.read.parquet(os.path.join(sf0001, "video_stats.parquet"))

    current = streams.current_listing_stream(spark, landing)
    newest = feed.groupBy("source_file", "show_id").agg(F.max(F.struct("extract_date", "ingested_at")).alias("m"))
    assert current.count() == newest.count()
    joined = current.join(newest, ["source_file", "show_id"])
    assert joined.where((F.col("extract_date") != F.col("m.extract_date")) | (F.col("ingested_at") != F.col("m.ingested_at"))).count() == 0

    latest = streams.video_latest_stream(spark, landing)
    assert latest.count() == stats.select("video_id").distinct().count()

    views = streams.channel_daily_views_stream(spark, landing)
    want = (
        stats.groupBy("channel_id", "trending_date", "video_id").agg(F.max("view_count").alias("v"))
        .groupBy("channel_id", "trending_date").agg(F.count(F.lit(1)).alias("videos"), F.sum("v").alias("views"))
    )
    assert table(views) == table(want.select("channel_id", "trending_date", "videos", F.col("views").cast("long")))

    counts = streams.weekly_listing_counts_stream(spark, landing)
    want = feed.groupBy("source_file", "extract_date").agg(F.count_distinct("show_id"), F.count_distinct("title"))
    assert table(counts) == table(want)

    dedup = streams.trending_dedupe_stream(spark, landing)
    assert dedup.count() == stats.distinct().count()
    # A rerun with nothing new changes nothing.
    assert streams.trending_dedupe_stream(spark, landing).count() == dedup.count()


def test_late_row_never_replaces_newer(spark):
    folder = tempfile.mkdtemp(prefix="cinelake-late-")
    cols = "video_id string, trending_date date, channel_id long, view_count long, like_count long, comment_count long, captured_at timestamp"
    newer = [("v1", dt.date(2026, 1, 3), 1, 50, None, 2, dt.datetime(2026, 1, 3, 8))]
    late = [("v1", dt.date(2026, 1, 2), 1, 40, 1, 1, dt.datetime(2026, 1, 9, 8))]
    spark.createDataFrame(newer, cols).coalesce(1).write.parquet(os.path.join(folder, "a"))
    for p in os.listdir(os.path.join(folder, "a")):
        if p.endswith(".parquet"):
            os.rename(os.path.join(folder, "a", p), os.path.join(folder, "video_stats.parquet"))
    streams.video_latest_stream(spark, folder)
    spark.createDataFrame(late, cols).coalesce(1).write.parquet(os.path.join(folder, "b"))
    for p in os.listdir(os.path.join(folder, "b")):
        if p.endswith(".parquet"):
            os.rename(os.path.join(folder, "b", p), os.path.join(folder, "video_stats-2.parquet"))
    out = streams.video_latest_stream(spark, folder).collect()
    assert len(out) == 1 and out[0]["view_count"] == 50 and out[0]["like_count"] is None


def test_upsert_sink_replay_and_compaction(spark):
    root = tempfile.mkdtemp(prefix="cinelake-upsert-")
    sink = UpsertSink(spark, root, keys=["k"], order=["t"], columns=["k", "t", "v"])
    b0 = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 1, "x")], "k string, t int, v string")
    b1 = spark.createDataFrame([("a", 2, "late"), ("c", 1, "x")], "k string, t int, v string")
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)  # a replayed batch overwrites its own changes
    want = [("a", 3, "y"), ("b", 1, "x"), ("c", 1, "x")]
    assert sorted(tuple(r) for r in sink.table().collect()) == want
    assert sink.pending_batches() == 2
    sink.compact()
    assert sink.pending_batches() == 0
    sink(spark.createDataFrame([("b", 5, "new")], "k string, t int, v string"), 2)
    assert sink.pending_batches() == 1
    assert sorted(tuple(r) for r in sink.table().collect()) == [("a", 3, "y"), ("b", 5, "new"), ("c", 1, "x")]
