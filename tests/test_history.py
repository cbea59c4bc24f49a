"""Type-2 listing history: merging extracts one by one equals the one-pass build."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cinelake.plans import listings

D1, D2, D3 = dt.date(2026, 1, 5), dt.date(2026, 1, 12), dt.date(2026, 1, 19)
COLS = "source_file string, show_id string, title string, director string, cast string, release_year string, rating string, duration string, listed_in string, extract_date date, ingested_at timestamp"


def feed(spark, rows):
    full = []
    for f, s, title, rating, d, hour in rows:
        full.append((f, s, title, "Dir", None, "2020", rating, "90 min", "Drama", d, dt.datetime(2026, 1, 1, hour)))
    return spark.createDataFrame(full, COLS)


@pytest.fixture()
def three_extracts(spark):
    # Day 1: a, b, c. Day 2: a changes rating, b unchanged, d new, c absent (a late copy of a
    # arrives with an earlier ingest time and loses). Day 3: c returns changed.
    return feed(
        spark,
        [
            ("f", "a", "A", "PG", D1, 1), ("f", "b", "B", "PG", D1, 1), ("f", "c", "C", "PG", D1, 1),
            ("f", "a", "A", "R", D2, 5), ("f", "a", "A", "PG", D2, 2), ("f", "b", "B", "PG", D2, 5),
            ("f", "d", "D", "G", D2, 5), ("f", "c", "C", "G", D3, 6), ("f", "b", "B", "PG", D3, 6),
            ("f", "b", "B", "PG", D3, 6),
        ],
    )


def versions(df):
    return sorted((r["show_id"], r["rating"], r["start_date"], r["end_date"], r["is_current"]) for r in df.collect())


def test_history_from_snapshots(three_extracts):
    hist = listings.history_from_snapshots(listings.snapshots(three_extracts))
    assert versions(hist) == [
        ("a", "PG", D1, D2, False), ("a", "R", D2, None, True), ("b", "PG", D1, None, True),
        ("c", "G", D3, None, True), ("c", "PG", D1, D3, False), ("d", "G", D2, None, True),
    ]


def test_incremental_merges_equal_one_pass(spark, three_extracts):
    snaps = listings.snapshots(three_extracts)
    hist = None
    for d in (D1, D2, D3):
        one = snaps.where(F.col("extract_date") == F.lit(d)).drop("extract_date")
        hist = listings.scd2_merge(hist, one, d)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert versions(hist) == versions(listings.history_from_snapshots(snaps))


def test_store_reruns_and_rejects_older_extracts(spark, three_extracts):
    snaps = listings.snapshots(three_extracts)
    store = listings.ListingHistory(spark, tempfile.mkdtemp(prefix="cinelake-hist-"))
    store.merge(snaps.where(F.col("extract_date") <= F.lit(D2)))
    first = versions(store.history())
    assert versions(store.merge(snaps.where(F.col("extract_date") <= F.lit(D2)))) == first
    assert first == versions(listings.history_from_snapshots(snaps.where(F.col("extract_date") <= F.lit(D2))))
    full = versions(store.merge(snaps))
    assert full == versions(listings.history_from_snapshots(snaps))
    older = snaps.where(F.col("extract_date") == F.lit(D3)).withColumn("extract_date", F.lit(dt.date(2026, 1, 8)))
    with pytest.raises(listings.ExtractOrderError):
        store.merge(older)


def test_late_rows_join_their_extract(spark, three_extracts):
    store = listings.ListingHistory(spark, tempfile.mkdtemp(prefix="cinelake-hist-"))
    early = three_extracts.where("show_id <> 'c' AND NOT (show_id = 'a' AND rating = 'R')")
    store.merge(listings.snapshots(early))
    whole = listings.snapshots(three_extracts)
    assert versions(store.merge(whole)) == versions(listings.history_from_snapshots(whole))
    commits = store.table.last_seq()
    store.merge(whole)
    store.merge(listings.snapshots(early))  # older arrivals never replace later ones
    assert store.table.last_seq() == commits
    assert versions(store.history()) == versions(listings.history_from_snapshots(whole))


def test_change_log_and_as_of(three_extracts):
    snaps = listings.snapshots(three_extracts)
    log = sorted(tuple(r) for r in listings.change_log(snaps).collect())
    assert log == [(D1, 3, 0, 0, 0), (D2, 1, 1, 1, 1), (D3, 0, 1, 1, 2)]
    hist = listings.history_from_snapshots(snaps)
    on_d2 = {r["show_id"]: r["rating"] for r in listings.as_of(hist, F.lit(D2)).collect()}
    assert on_d2 == {"a": "R", "b": "PG", "c": "PG", "d": "G"}


def test_generic_dimension_merge(spark):
    # Day 1: (a, x), (b, x), (c, x). Day 2: (a, y), (b, x), (d, x).
    day1 = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "k string, v string")
    day2 = spark.createDataFrame([("a", "y"), ("b", "x"), ("d", "x")], "k string, v string")
    h = listings.scd2_merge(None, day1, D1, keys=("k",), attrs=("v",))
    h = listings.scd2_merge(h, day2, D2, keys=("k",), attrs=("v",))
    got = sorted((r["k"], r["v"], r["start_date"], r["end_date"], r["is_current"]) for r in h.collect())
    assert got == [
        ("a", "x", D1, D2, False), ("a", "y", D2, None, True), ("b", "x", D1, None, True),
        ("c", "x", D1, None, True), ("d", "x", D2, None, True),
    ]


def test_a_listing_without_attributes_opens_once(spark):
    rows = [("f", "a", *[None] * 7, d, dt.datetime(2026, 1, 1)) for d in (D1, D2)]
    rows.append(("f", "a", "A", *[None] * 6, D3, dt.datetime(2026, 1, 1)))
    snaps = listings.snapshots(spark.createDataFrame(rows, COLS))
    hist = listings.history_from_snapshots(snaps)
    assert sorted((r["title"] or "", r["start_date"], r["end_date"]) for r in hist.collect()) == [("", D1, D3), ("A", D3, None)]
    assert sorted(map(tuple, listings.change_log(snaps).collect())) == [(D1, 1, 0, 0, 0), (D2, 0, 0, 1, 0), (D3, 0, 1, 0, 0)]


def test_history_carries_attributes_once(three_extracts):
    hist = listings.history_from_snapshots(three_extracts)
    assert "struct(" not in hist._jdf.queryExecution().optimizedPlan().toString()
