"""Streaming jobs: each streams a raw table, writes its sink, and returns the sink's table.

Rerunning a job resumes from its checkpoint: rows already processed are
neither lost nor counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.jobs.common import lake_for
from cinelake.streaming.streams import UpsertSink, append_to_table, run_to_end, table_stream, upsert_stream

LISTING_COLUMNS = (
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
    "source_file",
    "extract_date",
    "ingested_at",
)
VIDEO_LATEST_COLUMNS = ("video_id", "trending_date", "channel_id", "view_count", "like_count", "comment_count", "captured_at")


def title_feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append arriving catalog rows to a bronze table, exactly once, values unchanged."""
    lake = lake_for(spark, root)
    out = lake.path("bronze", "title_feed_stream")
    stream = table_stream(spark, root, "title_feed")
    run_to_end(append_to_table(stream, out, lake.path("checkpoints", "title_feed_stream"), "title_feed_ingest"))
    return spark.read.parquet(out).select(*LISTING_COLUMNS)


def current_listing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each provider title's newest listing (latest extract, then latest arrival)."""
    lake = lake_for(spark, root)
    sink = UpsertSink(
        spark,
        lake.path("serving", "current_listing_upserts"),
        keys=["source_file", "show_id"],
        order=["extract_date", "ingested_at"],
        columns=LISTING_COLUMNS,
    )
    stream = table_stream(spark, root, "title_feed")
    run_to_end(upsert_stream(stream, sink, sink.root + "/checkpoint", "current_listing"))
    sink.maybe_compact()
    return sink.table().select(*LISTING_COLUMNS)


def video_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each video's newest statistics (latest trending day, then latest capture)."""
    lake = lake_for(spark, root)
    sink = UpsertSink(
        spark,
        lake.path("serving", "video_latest_upserts"),
        keys=["video_id"],
        order=["trending_date", "captured_at"],
        columns=VIDEO_LATEST_COLUMNS,
    )
    stream = table_stream(spark, root, "video_stats")
    run_to_end(upsert_stream(stream, sink, sink.root + "/checkpoint", "video_latest"))
    sink.maybe_compact()
    return sink.table().select(*VIDEO_LATEST_COLUMNS)


def weekly_listing_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings and titles per provider file and weekly extract, late rows included.

    The stream keeps each distinct (file, extract, show id, title) once in
    an append-only table; repeated rows are dropped by streaming state. The
    counts are a grouped aggregate over that table.
    """
    lake = lake_for(spark, root)
    out = lake.path("silver", "listing_keys_stream")
    keys = ["source_file", "extract_date", "show_id", "title"]
    stream = table_stream(spark, root, "title_feed").select(*keys).dropDuplicates(keys)
    run_to_end(append_to_table(stream, out, lake.path("checkpoints", "listing_keys"), "listing_keys"))
    return (
        spark.read.parquet(out)
        .groupBy("source_file", "extract_date")
        .agg(F.count_distinct("show_id").alias("listings"), F.count_distinct("title").alias("titles"))
    )


def channel_daily_views_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and trending day: distinct trending videos and the sum of their largest views.

    The stream upserts the largest view count per (channel, day, video);
    late captures land on their own trending day.
    """
    lake = lake_for(spark, root)
    sink = UpsertSink(
        spark,
        lake.path("silver", "channel_video_day_upserts"),
        keys=["channel_id", "trending_date", "video_id"],
        order=["view_count"],
        columns=["channel_id", "trending_date", "video_id", "view_count"],
    )
    stream = table_stream(spark, root, "video_stats")
    run_to_end(upsert_stream(stream, sink, sink.root + "/checkpoint", "channel_video_day"))
    sink.maybe_compact()
    return (
        sink.table()
        .groupBy("channel_id", "trending_date")
        .agg(F.count(F.lit(1)).alias("videos"), F.sum("view_count").cast("long").alias("views"))
    )


def trending_dedupe_stream(spark: SparkSession, root: str) -> DataFrame:
    """Append each distinct trending capture once; repeated captures are dropped by streaming state.

    Rows equal in (video_id, captured_at) are copies of one capture, so
    those two columns key the deduplication state. The state keeps every
    key, since nothing bounds how late a copy may arrive.
    """
    lake = lake_for(spark, root)
    out = lake.path("silver", "trending_captures")
    stream = table_stream(spark, root, "video_stats").dropDuplicates(["video_id", "captured_at"])
    run_to_end(append_to_table(stream, out, lake.path("checkpoints", "trending_captures"), "trending_captures"))
    return spark.read.parquet(out)
