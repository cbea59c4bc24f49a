"""Keep the gold tables current from newly arrived catalog rows alone.

A batch of new rows can only add titles, platforms and facts, or change which
attributes a known title keeps. The row that a title keeps is the smallest of
its versions, so the smallest of the kept row and the new ones is the row that
a full build over everything would keep. Old facts are never read.

Each batch is first merged into a staging layer, then published. A record of
both steps lets a stopped run be repeated: an unfinished merge starts again
from the untouched tables, an unfinished publication is copied again.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.scalars import quote
from cinelake.jobs.common import resolve_as_of
from cinelake.operators.aggregates import best_per_key_sql
from cinelake.plans import gold, silver
from cinelake.sources.lake import Lake, table_counts

LAYER, STAGING = "current", "current_staging"
FACT = "fact_streaming"
VERSION = ("director", "cast", "genre", "duration", "rating")
# Each batch numbers its facts in a range of its own: 2^38 ids in every one of the fact's id ranges.
BATCH_IDS = 1 << 38
MOST_BATCHES = 1 << 12


@dataclass(frozen=True)
class CurrentWarehouse:
    """The six gold tables of a lake, brought up to date batch by batch."""

    lake: Lake

    def create(self, ott: DataFrame, location: DataFrame, theatre: DataFrame, as_of: _dt.date | str | None = None) -> None:
        """Build all tables anew from silver rows, and forget earlier batches."""
        built = gold.build_gold({"ott": ott, "location": location, "theatre": theatre}, resolve_as_of(as_of))
        for name, df in built.items():
            if name == FACT:
                self.lake.write(df.withColumn("batch", F.lit(0)), LAYER, name, ["batch"])
            else:
                self.lake.write(df, LAYER, name)
        self.lake.write(self._record("", 0, "published"), LAYER, "batches")

    def table(self, name: str) -> DataFrame:
        """One of the gold tables as it is now."""
        return self.lake.read(LAYER, name).select(*gold_columns(name))

    def tables(self) -> dict[str, DataFrame]:
        """All six gold tables as they are now."""
        return {name: self.table(name) for name in gold.GOLD_TABLES}

    def apply(self, batch: str, ott: DataFrame, as_of: _dt.date | str | None = None) -> None:
        """Add the silver rows of a named batch; a batch that is published already changes nothing.

        New and changed titles start on ``as_of``. If an earlier batch was
        stopped while it was published, that is finished first.
        """
        record = {(r["name"], r["number"], r["step"]) for r in self.lake.read(LAYER, "batches").collect()}  # a few rows per batch
        published = {number for _, number, step in record if step == "published"}
        for name, number, step in sorted(record, key=lambda r: r[1]):
            if step == "merged" and number not in published:
                self._publish(name, number)
                published.add(number)
        if batch in {name for name, number, _ in record if number}:
            return
        number = max(published) + 1
        if number >= MOST_BATCHES:
            raise ValueError(f"{MOST_BATCHES} batches applied: create the tables anew")
        self._merge(ott, number, resolve_as_of(as_of))
        self._log(batch, number, "merged")
        self._publish(batch, number)

    def _merge(self, ott: DataFrame, number: int, as_of: _dt.date) -> None:
        known, new = self.table("dim_movies"), gold.dim_movies(ott, as_of)
        order = [gold.unknown_count_sql(*VERSION), *map(quote, VERSION), "start_date"]
        rest = [c for c in gold.DIM_MOVIES_COLUMNS if c != "title"]
        movies = best_per_key_sql(known.unionByName(new), ["title"], order, rest)
        self.lake.write(movies.select(*gold.DIM_MOVIES_COLUMNS), STAGING, "dim_movies")
        platforms = self.table("dim_platform").unionByName(gold.dim_platform(ott)).distinct()
        self.lake.write(platforms, STAGING, "dim_platform")
        facts = gold.fact_streaming(ott)
        self.lake.write(facts.withColumn("fact_id", F.col("fact_id") + F.lit(number * BATCH_IDS)), STAGING, FACT)

    def _publish(self, batch: str, number: int) -> None:
        """Copy the merged tables over the current ones, dimensions before the facts that refer to them."""
        for name in ("dim_platform", "dim_movies"):
            self.lake.write(self.lake.read(STAGING, name), LAYER, name)
        self.lake.write(self.lake.read(STAGING, FACT), LAYER, f"{FACT}/batch={number}")
        self._log(batch, number, "published")

    def _record(self, name: str, number: int, step: str) -> DataFrame:
        return self.lake.spark.createDataFrame([(name, number, step)], "name string, number long, step string")

    def _log(self, name: str, number: int, step: str) -> None:
        self._record(name, number, step).write.mode("append").parquet(self.lake.path(LAYER, "batches"))


def gold_columns(name: str) -> tuple[str, ...]:
    """The columns of a gold table, in order."""
    return getattr(gold, f"{name.upper()}_COLUMNS")


def catalog_rows(title_feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """New rows of the catalog feed as silver rows, tagged with the platform of their file."""
    return silver.clean_catalog(title_feed, platform_sql=silver.catalog_platform_sql(silver.manifest_routes(manifest)))


def apply_catalog_batch(
    warehouse: CurrentWarehouse, batch: str, title_feed: DataFrame, manifest: DataFrame, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Apply new rows of the catalog feed; returns ``rows_before`` and ``rows_after`` for each gold table."""
    before = table_counts(warehouse.tables()).collect()  # a row for each of the six tables
    warehouse.apply(batch, catalog_rows(title_feed, manifest), as_of)
    counted = warehouse.lake.spark.createDataFrame(before, "table_name string, rows_before long")
    return counted.join(F.broadcast(table_counts(warehouse.tables()).withColumnRenamed("rows", "rows_after")), "table_name")
