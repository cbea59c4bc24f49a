"""Readers for the raw feeds.

Raw feeds arrive either as CSV exports (read with every column as text, so
nothing is lost to type inference) or as already landed Parquet tables
named after their feed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.columns import normalize_headers

# Raw tables of the warehouse, by name.
RAW_TABLES = (
    "title_feed",
    "film_metadata",
    "film_locations",
    "theatre_list",
    "video_stats",
    "video_category",
    "feed_manifest",
)

# Catalog files (Netflix, Amazon, Disney exports) all live in title_feed,
# told apart by its source_file column.
CATALOG_TABLE = "title_feed"
CATALOG_FILE_COLUMN = "source_file"


def table_path(root: str, name: str) -> str:
    """Location of a raw table under a root folder: ``<name>.parquet`` and files landed later as ``<name>-*.parquet``."""
    return f"{root.rstrip('/')}/{name}{{,-*}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw Parquet table by name."""
    return spark.read.parquet(table_path(root, name))


def files_state(spark: SparkSession, root: str, names: Iterable[str]) -> str:
    """A short text that changes whenever a file behind one of the raw tables is added, removed or written again.

    It comes from the files' names, sizes and times; their content is not read.
    """
    files = spark.read.format("binaryFile").load([table_path(root, name) for name in names])
    content = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(content)).first()
    return f"{count}_{total}"


def csv_scan(spark: SparkSession, path: str, infer: bool = False, multi_line: bool = True, **options) -> DataFrame:
    """Read a CSV export with a header row.

    Doubled quotes are unescaped and quoted newlines kept. An empty field is
    null without quotes and empty text with them. By default every
    column is read as text; ``infer=True`` adds a type-inference pass.
    Multi-line files cannot be split across tasks, so large single-line
    exports should pass ``multi_line=False``.
    """
    # A null is told apart from empty text by standing for a text that no file holds.
    reader = spark.read.options(header=True, escape='"', multiLine=multi_line, inferSchema=infer, nullValue=uuid.uuid4().hex)
    return reader.options(**options).csv(path)


@dataclass(frozen=True)
class RawFeeds:
    """The raw inputs of one pipeline run."""

    title_feed: DataFrame
    film_metadata: DataFrame
    film_locations: DataFrame
    theatre_list: DataFrame
    manifest: DataFrame

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "RawFeeds":
        return cls(
            title_feed=read_table(spark, root, "title_feed"),
            film_metadata=read_table(spark, root, "film_metadata"),
            film_locations=read_table(spark, root, "film_locations"),
            theatre_list=read_table(spark, root, "theatre_list"),
            manifest=read_table(spark, root, "feed_manifest"),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


@dataclass(frozen=True)
class VideoFeeds:
    """Raw inputs of the trending-video job."""

    video_stats: DataFrame
    video_category: DataFrame

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "VideoFeeds":
        return cls(
            video_stats=read_table(spark, root, "video_stats"),
            video_category=read_table(spark, root, "video_category"),
        )


# Manifest tags of the catalog exports, and the raw table behind every other tag.
CATALOG_FILE_TAGS = ("Netflix", "Amazon", "Disney")
TAG_TABLES = {"Movies": "film_metadata", "location": "film_locations", "theatre": "theatre_list"}


class MissingInputError(ValueError):
    """Files of the manifest, or columns that they need, are missing."""


def one_table(parts: list[DataFrame]) -> DataFrame:
    """The rows of several files in one table; a column that a file lacks is null there."""
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part, allowMissingColumns=True)
    return table


def feeds_from_csv(
    spark: SparkSession, folder: str, manifest: DataFrame, required: dict[str, Iterable[str]] | None = None, **options
) -> RawFeeds:
    """Raw feeds read from the CSV exports a manifest lists, every value as text.

    Catalog exports (one file per provider, columns in any order and header
    case) become one catalog table with each row's ``source_file``; the
    film, location and theatre files become their own tables. The manifest
    is a list of files, read once on the driver. ``required`` names the
    columns that files of each tag need. One error names every missing file,
    column and feed.
    """
    parts: dict[str, list[DataFrame]] = {}
    missing = []
    for r in manifest.select("file_name", "tag").collect():
        name, tag = r["file_name"], r["tag"]
        if tag not in CATALOG_FILE_TAGS and tag not in TAG_TABLES:
            raise ValueError(f"unknown manifest tag {tag!r} for file {name!r}")
        table = TAG_TABLES.get(tag, CATALOG_TABLE)
        try:
            df = normalize_headers(csv_scan(spark, f"{folder.rstrip('/')}/{name}", **options))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(name)
            parts.setdefault(table, [])
            continue
        missing += [f"{name}: {c}" for c in (required or {}).get(tag, ()) if c not in df.columns]
        parts.setdefault(table, []).append(df.withColumn(CATALOG_FILE_COLUMN, F.lit(name)) if table == CATALOG_TABLE else df)
    missing += [f"any file for {t}" for t in (CATALOG_TABLE, *TAG_TABLES.values()) if t not in parts]
    if missing:
        raise MissingInputError(f"missing from the exports: {', '.join(missing)}")
    return RawFeeds(**{name: one_table(files) for name, files in parts.items()}, manifest=manifest)
