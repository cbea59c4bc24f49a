"""True versions of each movie over the weekly extracts, with facts linked to the version then current.

Extracts are replayed in date order. A run finds the first extract that is new
or has other rows than when it was applied, because rows arrived late. It takes
the history back to the day before that extract and replays from there. Earlier
extracts are neither read again nor written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.scalars import quote, surrogate_key
from cinelake.operators.aggregates import best_per_key, best_per_key_sql
from cinelake.plans.gold import platform_key, unknown_count_sql
from cinelake.plans.listings import history_from_snapshots, merge_snapshots
from cinelake.sources.lake import VersionedTable, read_if_exists

ATTRS = ("director", "cast", "genre", "duration", "rating")
VERSION_COLUMNS = ("title", *ATTRS, "start_date", "end_date", "is_current")


def movie_snapshots(rows: DataFrame) -> DataFrame:
    """The attributes that each title keeps within each extract: fewest ``Unknown``, then the smallest."""
    return best_per_key_sql(rows, ["title", "extract_date"], [unknown_count_sql(*ATTRS), *map(quote, ATTRS)], list(ATTRS))


def rewind(versions: DataFrame, date: _dt.date) -> DataFrame:
    """The history as it was before the extract of ``date``: later versions gone, those it closed open again."""
    kept = versions.where(F.col("start_date") < F.lit(date))
    end = F.when(F.col("end_date") < F.lit(date), F.col("end_date"))
    return kept.withColumn("end_date", end).withColumn("is_current", F.col("end_date").isNull())


def version_key(title: str = "title", start_date: str = "start_date") -> F.Column:
    """Surrogate key of a movie version, from its title and first day."""
    return surrogate_key(title, start_date, namespace="movie_version")


def linked_facts(rows: DataFrame, snaps: DataFrame, versions: DataFrame) -> DataFrame:
    """One fact per row with the key of the version that its title had in the row's extract.

    Versions are looked up once per title and extract, so that a title with
    very many rows is matched by title and date, not with all its versions.
    """
    spans = versions.select(F.col("title").alias("movie"), "start_date", "end_date")
    valid = (F.col("start_date") <= F.col("extract_date")) & F.expr("end_date IS NULL OR extract_date < end_date")
    then = snaps.select("title", "extract_date").join(spans, (F.col("title") == F.col("movie")) & valid)
    keys = then.select("title", "extract_date", version_key().alias("version_id"))
    return rows.join(keys, ["title", "extract_date"]).select(
        "version_id", platform_key(F.col("platform")).alias("platform_id"), "release_year", "extract_date"
    )


class MovieHistory:
    """Movie versions and facts on storage, with a record of the rows applied for each extract.

    Facts lie in one folder per extract. They are written first, then the
    versions and the record together, so a run that stops in between is
    repeated in full and ends in the same tables.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.facts_path = f"{root}/facts"
        self.table = VersionedTable(spark, f"{root}/versions")

    def versions(self) -> DataFrame | None:
        return self.table.current()

    def facts(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.facts_path)

    def _applied(self) -> dict[_dt.date, tuple]:
        """Row count and content sum of each applied extract, one entry per extract."""
        log = self.table.log()
        if log is None:
            return {}
        newest = best_per_key(log, ["extract_date"], ["seq"], ["rows", "content"], largest=True)
        return {r["extract_date"]: (r["rows"], r["content"]) for r in newest.collect()}

    def apply(self, rows: DataFrame) -> None:
        """Apply the extracts in ``rows``: silver catalog rows with ``genre`` and their ``extract_date``.

        An extract is given with all its rows. Those equal to what was applied
        change nothing. To replay an old extract, all applied since must be given too.
        """
        columns = sorted(set(rows.columns) - {"extract_date"})
        content = F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("content")
        offered = rows.groupBy("extract_date").agg(F.count(F.lit(1)).alias("rows"), content).collect()  # a row per extract
        applied = self._applied()
        changed = [r["extract_date"] for r in offered if applied.get(r["extract_date"]) != (r["rows"], r["content"])]
        if not changed:
            return
        first = min(changed)
        missing = {d for d in applied if d >= first} - {r["extract_date"] for r in offered}
        if missing:
            raise ValueError(f"extract {first} changed, but extracts applied since are not given: {sorted(map(str, missing))}")
        replayed = rows.where(F.col("extract_date") >= F.lit(first))
        snaps = movie_snapshots(replayed)
        before = self.versions()
        if before is None:
            versions = history_from_snapshots(snaps, ("title",), ATTRS)
        else:
            versions = merge_snapshots(rewind(before, first), snaps, ("title",), ATTRS)
        facts = linked_facts(replayed, snaps, versions)
        facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_date").parquet(self.facts_path)
        log = [(r["extract_date"], r["rows"], r["content"]) for r in offered if r["extract_date"] >= first]
        self.table.commit(
            versions.select(*VERSION_COLUMNS), self.spark.createDataFrame(log, "extract_date date, rows long, content decimal(38,0)")
        )


def version_report(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Every movie version with ``streaming_rows``, the number of its facts."""
    counts = facts.groupBy("version_id").agg(F.count(F.lit(1)).alias("streaming_rows"))
    return versions.withColumn("version_id", version_key()).join(counts, "version_id").select(*VERSION_COLUMNS, "streaming_rows")
