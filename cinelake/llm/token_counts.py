"""Count documents and tokens in flat token files that have no index.

A token file is a run of fixed-width ids in which a separator id ends each
document. Files are read in blocks, all at once and in any order; numpy finds
the separators of a block in one comparison. A scan over one small row per
block then tells each block how many documents start before it and where the
last document that starts in it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import staged

BLOCK_IDS = 4 << 20


def _open(path: str):
    """Random access to a file by its url, on any storage that Arrow reaches."""
    url = urlparse(path)
    if url.scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_file(url.path)
    store, inside = fs.FileSystem.from_uri(path)
    return store.open_input_file(inside)


def count_tokens(
    spark: SparkSession, path: str, separator: int, id_type: str = "<u2", header: int = 0, block_ids: int = BLOCK_IDS
) -> DataFrame:
    """One row per document of the token files under ``path``.

    Columns: ``file``, ``document`` (from 0 within the file), ``start`` (its
    first id's place), ``n_tokens`` and ``header``. The first ``header`` ids of
    each document are returned there instead of being counted. A document
    ends at a separator or with the file; two separators in a row enclose an
    empty document, and nothing follows a separator that ends the file. Files
    whose length is no multiple of the id's width end in an error.
    """
    width = np.dtype(id_type).itemsize
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    blocks = (
        files.where("length > 0")
        .select("file", (F.col("length") / width).alias("ids"), F.col("length"))
        .withColumn("block", F.explode(F.expr(f"sequence(0L, (length - 1) div {block_ids * width})")))
        .repartition(F.col("file"), F.col("block"))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, block in zip(*(batch[c].to_pylist() for c in ("file", "length", "block")), strict=True):
                if length % width:
                    raise ValueError(f"{file}: {length} bytes are no whole number of {width}-byte ids")
                first = block * block_ids
                with _open(file) as source:
                    # The headers of documents that start at the block's end reach into the next one.
                    raw = source.read_at(min((block_ids + header) * width, length - first * width), first * width)
                ids = np.frombuffer(raw, id_type)
                ends = np.flatnonzero(ids[:block_ids] == separator)
                starts = np.concatenate([np.zeros(int(block == 0), np.int64), ends + 1])
                starts = starts[starts + first < length // width]
                stops = np.append(ends + first, -1)[np.searchsorted(ends, starts)]  # -1: in a later block
                heads = [ids[s : s + header].tolist() for s in starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([file]),
                        pa.array([block]),
                        pa.array([length // width]),
                        pa.array([int(ends[0]) + first if len(ends) else None], pa.int64()),
                        pa.array([len(starts)]),
                        pa.array([(starts + first).tolist()], pa.list_(pa.int64())),
                        pa.array([stops.tolist()], pa.list_(pa.int64())),
                        pa.array([heads], pa.list_(pa.list_(pa.int64()))),
                    ],
                    names=["file", "block", "ids", "first_end", "n_starts", "starts", "stops", "headers"],
                )

    schema = (
        "file string, block long, ids long, first_end long, n_starts long,"
        " starts array<long>, stops array<long>, headers array<array<long>>"
    )
    scanned = staged(blocks.select("file", "length", "block").mapInArrow(scan, schema), "token_blocks")
    in_file = Window.partitionBy("file").orderBy("block")
    stitched = scanned.select(
        "file",
        "block",
        F.coalesce(F.sum("n_starts").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.min("first_end").over(in_file.rowsBetween(1, Window.unboundedFollowing)).alias("next_end"),
    )
    each = scanned.select(
        "file", "block", "ids", F.posexplode(F.arrays_zip("starts", "stops", "headers")).alias("k", "doc")
    )
    end = F.coalesce(F.when(F.col("doc.stops") >= 0, F.col("doc.stops")), F.col("next_end"), F.col("ids"))
    return each.join(stitched, ["file", "block"]).select(
        "file",
        (F.col("before") + F.col("k")).alias("document"),
        F.col("doc.starts").alias("start"),
        (end - F.col("doc.starts") - header).alias("n_tokens"),
        F.col("doc.headers").alias("header"),
    )
