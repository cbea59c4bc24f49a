"""Structured Streaming building blocks: stream readers, exactly-once sinks and upserts."""

from cinelake.streaming.streams import UpsertSink, append_to_table, read_stream, run_to_end, table_stream, upsert_stream

__all__ = ["UpsertSink", "append_to_table", "read_stream", "run_to_end", "table_stream", "upsert_stream"]
