"""Bronze layer: land every raw file unchanged, as its own table, with its file name on each row.

Every landing overwrites the previous one of the same file, so reruns never
double rows and one provider's file can be landed again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.sources.lake import Lake
from cinelake.sources.raw import CATALOG_FILE_COLUMN, CATALOG_FILE_TAGS, TAG_TABLES, RawFeeds, one_table

SOURCE_FILE = "landed_file"


def with_source_file(df: DataFrame, file_name: str | None = None, column: str | None = None) -> DataFrame:
    """Record the landed file name on every row, from a literal or an existing column."""
    value = F.lit(file_name) if file_name is not None else F.col(column)
    return df.withColumn(SOURCE_FILE, value)


def bronze_ingest(feeds: dict[str, DataFrame], lake: Lake) -> dict[str, DataFrame]:
    """Land each named file's rows as its own bronze table; values untouched."""
    return {name: lake.write(with_source_file(df, name), "bronze", name) for name, df in feeds.items()}


def raw_files(feeds: RawFeeds) -> dict[str, DataFrame]:
    """The rows of every manifest file, by file name.

    The manifest is a list of files, so it is read on the driver. Catalog rows of a file that it lacks are an error.
    """
    files = feeds.manifest.select("file_name", "tag").collect()
    own_file = F.col(CATALOG_FILE_COLUMN)
    catalog = [r["file_name"] for r in files if r["tag"] in CATALOG_FILE_TAGS]
    unlisted = feeds.title_feed.where(~F.coalesce(own_file.isin(catalog), F.lit(False))).select(own_file).first()
    if unlisted:
        raise ValueError(f"catalog file missing from the manifest: {unlisted[0]}")
    return {
        r["file_name"]: feeds.title_feed.where(own_file == r["file_name"])
        if r["tag"] in CATALOG_FILE_TAGS
        else feeds.table(TAG_TABLES[r["tag"]])
        for r in files
    }


def land_bronze(feeds: RawFeeds, lake: Lake) -> dict[str, DataFrame]:
    """Land every manifest file as its own table; returns them read back, by file name."""
    return bronze_ingest(raw_files(feeds), lake)


def landing_counts(landed: dict[str, DataFrame], manifest: DataFrame) -> DataFrame:
    """Rows landed per manifest file, 0 for a file with no rows."""
    counted = None
    for df in landed.values():
        part = df.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
        counted = part if counted is None else counted.unionByName(part)
    files = manifest.select("file_name").distinct()
    return files.join(counted, "file_name", "left").select(
        "file_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def feeds_from_bronze(lake: Lake, manifest: DataFrame) -> RawFeeds:
    """Raw feeds read back from their bronze landing, without the landing column."""
    parts: dict[str, list[DataFrame]] = {}
    for r in manifest.select("file_name", "tag").collect():
        parts.setdefault(TAG_TABLES.get(r["tag"], "title_feed"), []).append(lake.read("bronze", r["file_name"]).drop(SOURCE_FILE))
    return RawFeeds(**{name: one_table(files) for name, files in parts.items()}, manifest=manifest)
