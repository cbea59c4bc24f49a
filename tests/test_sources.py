"""Sinks, scans and catalog loads round-trip exactly."""

import os
import tempfile

from cinelake.sources import bulk_load, ensure_table, match_by_name, parquet_scan, parquet_sink, sql_query


def test_parquet_round_trip_overwrites(spark):
    root = tempfile.mkdtemp(prefix="cinelake-sink-")
    first = spark.createDataFrame([(1, "a"), (2, None)], "id int, s string")
    parquet_sink(first, os.path.join(root, "t"))
    parquet_sink(first.where("id = 1"), os.path.join(root, "t"))
    assert [tuple(r) for r in parquet_scan(spark, root, "t").collect()] == [(1, "a")]


def test_catalog_load_matches_by_name_and_replaces(spark):
    root = tempfile.mkdtemp(prefix="cinelake-cat-")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cinelake_test_db LOCATION '{root}/db'")
    target = spark.createDataFrame([], "movie_id bigint, title string, year int").schema
    ensure_table(spark, "cinelake_test_db.movies", target, os.path.join(root, "movies"))
    ensure_table(spark, "cinelake_test_db.movies", target, os.path.join(root, "movies"))
    rows = spark.createDataFrame([("A", 7, 2001), ("B", 8, None)], "TITLE string, Movie_Id long, YEAR int")
    aligned = match_by_name(rows, target)
    assert aligned.columns == ["movie_id", "title", "year"]
    bulk_load(spark, rows, "cinelake_test_db.movies")
    loaded = bulk_load(spark, rows, "cinelake_test_db.movies")
    assert sorted(tuple(r) for r in loaded.collect()) == [(7, "A", 2001), (8, "B", None)]
    out = sql_query(spark, "SELECT Title AS Name, count(*) AS N FROM cinelake_test_db.movies GROUP BY Title")
    assert out.columns == ["name", "n"]
