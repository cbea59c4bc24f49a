"""Sources and sinks: raw feeds, the layered lake and catalog tables."""

from cinelake.sources.catalog import bulk_load, ensure_table, match_by_name, sql_query
from cinelake.sources.lake import Lake, lake_root, parquet_scan, parquet_sink, table_counts
from cinelake.sources.raw import RawFeeds, VideoFeeds, csv_scan, read_table

__all__ = [
    "Lake",
    "RawFeeds",
    "VideoFeeds",
    "bulk_load",
    "csv_scan",
    "ensure_table",
    "lake_root",
    "match_by_name",
    "parquet_scan",
    "parquet_sink",
    "read_table",
    "sql_query",
    "table_counts",
]
