"""Type-2 history of catalog listings, point-in-time lookups and a weekly change log.

A listing is keyed by (source_file, show_id). Each weekly extract gives one
snapshot row per key (its latest arrival); snapshots are merged in extract
order, whatever order the rows arrived in. History windows run per key over
that key's extracts only, and snapshots are reduced per key and extract by
a partial aggregate first, so no key gathers raw rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cinelake.operators.aggregates import best_per_key
from cinelake.sources.lake import VersionedTable

KEY = ("source_file", "show_id")
ATTRS = ("title", "director", "cast", "release_year", "rating", "duration", "listed_in")
HISTORY_COLUMNS = (*KEY, *ATTRS, "start_date", "end_date", "is_current")


class ExtractOrderError(ValueError):
    """An extract older than the last merged one was offered for merging."""


def snapshots(title_feed: DataFrame) -> DataFrame:
    """One row per key and extract date: the row that arrived last, or of several the largest by attributes."""
    return best_per_key(title_feed, [*KEY, "extract_date"], [], ["ingested_at", *ATTRS], largest=True)


def later_arrivals(offered: DataFrame, known: DataFrame) -> DataFrame:
    """Offered snapshots that are new, or that arrived after the known one of their key and extract."""
    new, old = offered.alias("new"), known.alias("old")
    same = reduce(lambda x, y: x & y, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in (*KEY, "extract_date")])
    rank = [F.struct(*[F.col(f"{side}.{c}").alias(c) for c in ("ingested_at", *ATTRS)]) for side in ("new", "old")]
    return new.join(old, same & (rank[0] <= rank[1]), "left_anti")


def attrs_differ(w: WindowSpec, attrs=ATTRS) -> Column:
    """True when any attribute differs from the row before in the window (null equals null).

    Attributes are looked up one by one: a struct of them would be a second copy in every row that is shuffled and sorted.
    """
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in attrs])
    return ~same


def _versions(seq: DataFrame, keys=KEY, attrs=ATTRS) -> DataFrame:
    """Versions from a per-key sequence of (extract_date, attributes): open on change."""
    w = Window.partitionBy(*keys).orderBy("extract_date")
    flagged = seq.withColumn("_opens", (F.row_number().over(w) == 1) | attrs_differ(w, attrs))
    return flagged.where("_opens").select(
        *keys,
        *attrs,
        F.col("extract_date").alias("start_date"),
        F.lead("extract_date").over(w).alias("end_date"),
    ).withColumn("is_current", F.col("end_date").isNull())


def history_from_snapshots(snaps: DataFrame, keys=KEY, attrs=ATTRS) -> DataFrame:
    """The full history from empty: every extract merged in date order, in one pass."""
    cols = (*keys, *attrs, "start_date", "end_date", "is_current")
    return _versions(snaps.select(*keys, "extract_date", *attrs), keys, attrs).select(*cols)


def merge_snapshots(history: DataFrame | None, snaps: DataFrame, keys=KEY, attrs=ATTRS) -> DataFrame:
    """Merge later extracts into an existing history.

    Current versions seed each key's sequence at their start date, the new
    snapshots follow in date order; a change closes the open version at the
    extract date and opens a new one. Closed versions are kept as they are.
    Keys absent from an extract stay open.
    """
    if history is None:
        return history_from_snapshots(snaps, keys, attrs)
    cols = (*keys, *attrs, "start_date", "end_date", "is_current")
    seed = history.where(F.col("is_current")).select(*keys, F.col("start_date").alias("extract_date"), *attrs)
    seq = seed.unionByName(snaps.select(*keys, "extract_date", *attrs))
    closed = history.where(~F.col("is_current")).select(*cols)
    return closed.unionByName(_versions(seq, keys, attrs).select(*cols))


def scd2_merge(history: DataFrame | None, snapshot: DataFrame, as_of, keys=KEY, attrs=ATTRS) -> DataFrame:
    """Merge one snapshot (one row per key) dated ``as_of`` into a type-2 history.

    Validity is ``[start_date, end_date)``; a changed key is closed at
    ``as_of`` and gains a new version, a new key is inserted, unchanged and
    absent keys stay. Works for any dimension given its keys and attributes.
    """
    snap = snapshot.select(*keys, *attrs).withColumn("extract_date", F.lit(as_of).cast("date"))
    return merge_snapshots(history, snap, keys, attrs)


def as_of(history: DataFrame, date: Column) -> DataFrame:
    """The version valid on ``date`` per key: start <= date < end (open end counts)."""
    valid = (F.col("start_date") <= date) & (F.col("end_date").isNull() | (date < F.col("end_date")))
    return history.where(valid).select(*KEY, *[c for c in ATTRS], "start_date")


def change_log(snaps: DataFrame) -> DataFrame:
    """Per extract: keys that are new, changed, unchanged, and absent versus the history so far.

    A key's current version always equals its previous snapshot, so each
    snapshot is compared with the key's previous one. Absent keys are those
    first seen earlier minus those present again; the running sum runs over
    one row per extract date.
    """
    w = Window.partitionBy(*KEY).orderBy("extract_date")
    flagged = snaps.withColumns({"_new": F.row_number().over(w) == 1, "_differs": attrs_differ(w)})
    is_new = F.col("_new")
    changed = ~is_new & F.col("_differs")
    per = flagged.groupBy("extract_date").agg(
        F.sum(is_new.cast("long")).alias("new_keys"),
        F.sum(changed.cast("long")).alias("changed_keys"),
        F.sum((~is_new & ~changed).cast("long")).alias("unchanged_keys"),
    )
    seen_before = F.sum("new_keys").over(Window.orderBy("extract_date").rowsBetween(Window.unboundedPreceding, -1))
    return per.select(
        "extract_date",
        "new_keys",
        "changed_keys",
        "unchanged_keys",
        (F.coalesce(seen_before, F.lit(0)) - F.col("changed_keys") - F.col("unchanged_keys")).cast("long").alias("absent_keys"),
    )


class ListingHistory:
    """The listing history on storage; extracts are merged in date order.

    Each commit stores one snapshot per key and extract in
    ``snapshots/seq=<n>`` and the versions they give as the next version of
    the history table, whose commit log records the merged extract dates.
    Rows that arrive late for a merged extract replace or complete its
    snapshots, so a history merged in parts equals one built at once. Offering
    rows already merged changes nothing and writes nothing; an extract never
    merged and older than the last merged one is an error. What an unfinished
    merge leaves is ignored, and a retry overwrites it.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/versions")

    def merged_dates(self) -> list:
        log = self.table.log()
        if log is None:
            return []
        dates = log.select("extract_date").where("extract_date IS NOT NULL").distinct()
        return sorted(r["extract_date"] for r in dates.collect())

    def history(self) -> DataFrame | None:
        """Every committed version."""
        return self.table.current()

    def _snapshots_path(self, seq: int) -> str:
        return f"{self.root}/snapshots/seq={seq}"

    def merge(self, snaps: DataFrame) -> DataFrame:
        """Merge snapshots of new extracts and late rows of merged ones; returns the whole history."""
        done = self.merged_dates()
        offered = sorted(r["extract_date"] for r in snaps.select("extract_date").distinct().collect() if r["extract_date"])
        new = [d for d in offered if d not in set(done)]
        if done and new and new[0] < done[-1]:
            raise ExtractOrderError(f"extract {new[0]} is older than the last merged extract {done[-1]}")
        last = self.table.last_seq()
        if last is None and not new:
            raise ValueError("no extracts to merge and no history yet")
        merged = snaps.where("extract_date IS NOT NULL")
        if last is not None:
            known = self.spark.read.parquet(self._snapshots_path(last))
            if not new and later_arrivals(merged, known).isEmpty():
                return self.history()
            merged = snapshots(known.unionByName(merged))
        path = self._snapshots_path(self.table.next_seq())
        merged.write.mode("overwrite").parquet(path)
        log_rows = self.spark.createDataFrame([(d,) for d in new or [None]], "extract_date date")
        return self.table.commit(history_from_snapshots(self.spark.read.parquet(path)), log_rows)


def listing_churn(title_feed: DataFrame) -> DataFrame:
    """Per provider file and month with an extract: its ``listings``, those ``added`` and those ``dropped``.

    A listing is in the catalog in a month when any extract of that month has
    it. It is compared with the file's previous month that has an extract: a
    listing that returns is added again, and in the first month all are added.
    """
    present = title_feed.select("source_file", "show_id", F.trunc("extract_date", "month").alias("month")).distinct()
    months = present.select("source_file", "month").distinct()
    turn = F.row_number().over(Window.partitionBy("source_file").orderBy("month"))
    months = months.withColumn("turn", turn)
    listing = Window.partitionBy("source_file", "show_id").orderBy("turn")
    runs = present.join(months, ["source_file", "month"]).select(
        "source_file",
        "turn",
        (F.coalesce(F.lag("turn").over(listing), F.lit(0)) < F.col("turn") - 1).alias("returns"),
        F.lag("turn").over(listing).isNull().alias("new"),
        (F.coalesce(F.lead("turn").over(listing), F.lit(0)) != F.col("turn") + 1).alias("leaves"),
    )
    counts = runs.groupBy("source_file", "turn").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.expr("new OR returns")).alias("added"), F.count_if("leaves").alias("left")
    )
    before = F.lag("left", 1, 0).over(Window.partitionBy("source_file").orderBy("turn"))
    return counts.withColumn("dropped", before).join(months, ["source_file", "turn"]).select(
        "source_file", "month", "listings", "added", "dropped"
    )
