"""Structured Streaming jobs over arriving catalog rows and trending-video captures.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off. Sinks are exactly-once: the Parquet file sink
commits each micro-batch through its own log, and an upserted table keeps
one folder of changes per micro-batch, which a replay overwrites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinelake.operators.aggregates import best_per_key
from cinelake.sources.lake import VersionedTable, read_if_exists


def read_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` (those matching ``file_glob``, if given)."""
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    schema = schema or reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if file_glob:
        stream = stream.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table of the landing folder ``root``.

    A table stored as a folder ``<name>.parquet/`` is streamed as that
    folder; a table stored as a single file is streamed with every later
    file landed beside it as ``<name>-*.parquet``.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    first = spark.read.parquet(path).select("_metadata.file_path").first()
    if first is None or first[0].endswith(f"/{name}.parquet"):
        return read_stream(spark, root, f"{name}{{,-*}}.parquet", max_files_per_trigger=max_files_per_trigger)
    return read_stream(spark, path, max_files_per_trigger=max_files_per_trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def append_to_table(stream: DataFrame, table_path: str, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once per row."""
    writer = stream.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


class UpsertSink:
    """``foreachBatch`` sink keeping the newest row per key, merged on read.

    Each micro-batch is reduced to its newest row per key and written, on
    its own, to ``<root>/changes/batch=<id>``: a write costs the size of the
    batch, not of the table, and a replayed batch overwrites its own folder,
    so it is never applied twice. Reading reduces the compacted base and the
    later changes by the same rule; a row only wins when it is newer by
    ``order``, so a late row never replaces a newer one. :meth:`compact`
    folds the changes into a new base version.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.columns = list(columns)
        self.base = VersionedTable(spark, f"{self.root}/base")

    def _newest(self, df: DataFrame) -> DataFrame:
        payload = [c for c in self.columns if c not in self.keys]
        best = best_per_key(df, self.keys, self.order, payload, largest=True)
        return best.select(*self.columns)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest = self._newest(batch.select(*self.columns))
        newest.write.mode("overwrite").parquet(f"{self.root}/changes/batch={batch_id}")

    def _changes(self) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.root}/changes")

    def _base_upto(self) -> tuple[DataFrame | None, int | None]:
        log = self.base.log()
        if log is None:
            return None, None
        upto = log.agg(F.max("upto")).first()[0]
        return self.base.current(), upto

    def table(self) -> DataFrame:
        """The upserted table: one row per key, the newest seen."""
        base, upto = self._base_upto()
        changes = self._changes()
        parts = []
        if base is not None:
            parts.append(base.select(*self.columns))
        if changes is not None:
            if upto is not None:
                changes = changes.where(F.col("batch") > F.lit(upto))
            parts.append(changes.select(*self.columns))
        if not parts:
            raise RuntimeError("the upserted table has no rows yet")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return self._newest(rows)

    def pending_batches(self) -> int:
        """Change folders written since the last compaction (read from file names, no job)."""
        changes = self._changes()
        if changes is None:
            return 0
        _, upto = self._base_upto()
        batches = set()
        for f in changes.inputFiles():
            for part in f.split("/"):
                if part.startswith("batch="):
                    batches.add(int(part[len("batch="):]))
        return len([b for b in batches if upto is None or b > upto])

    def maybe_compact(self, max_pending: int = 50) -> None:
        """Compact once more than ``max_pending`` change folders have piled up."""
        if self.pending_batches() > max_pending:
            self.compact()

    def compact(self) -> DataFrame:
        """Write the merged table as a new base version covering every batch so far."""
        changes = self._changes()
        if changes is None:
            return self.table()
        upto = changes.agg(F.max("batch")).first()[0]
        log_rows = self.spark.range(1).select(F.lit(upto).cast("long").alias("upto"))
        return self.base.commit(self.table(), log_rows)


def upsert_stream(stream: DataFrame, sink: UpsertSink, checkpoint: str, name: str) -> StreamingQuery:
    """Run a stream into an upsert sink, processing everything available now."""
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
