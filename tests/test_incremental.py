"""Warehouses kept current batch by batch, refreshed from CSV exports, and queried by SQL; made-up rows."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cinelake.jobs import warehouse
from cinelake.jobs.common import lake_for
from cinelake.jobs.incremental import CurrentWarehouse, apply_catalog_batch, catalog_rows, gold_columns
from cinelake.plans import gold
from cinelake.sources import Lake
from cinelake.sources.raw import MissingInputError

AS_OF = "2026-07-01"
CATALOG = ("show_id", "title", "director", "cast", "release_year", "rating", "duration", "listed_in", "source_file")
FILES = {"n.csv": "Netflix", "d.csv": "Disney", "films.csv": "Movies", "places.csv": "location", "cinemas.csv": "theatre"}
# Text with everything that a CSV field can hold, deliberately awkward.
ODD = ["", None, " ", ' "', '"', '""', "a,b", "two\nlines", "cr\r\nlf", "\\", '\\"', "'", "Ünï", "#x", " padded ", "null", " ", '",\n"']


def catalog(n, seed=3):
    rng = random.Random(seed)
    for i in range(n):
        title = rng.choice(["Ash", "The Long Tide", "Ivy ", None, "Oak", f"New {seed}", *ODD])
        rest = [rng.choice(["x", "y", "Unknown", *ODD]) for _ in range(6)]
        yield (f"s{i}", title, rest[0], rest[1], rng.choice(["2019", "n/a", "2001.0"]), *rest[2:5], rng.choice(["n.csv", "d.csv"]))


@pytest.fixture(scope="module")
def manifest(spark):
    return spark.createDataFrame(list(FILES.items()), "file_name string, tag string")


@pytest.fixture(scope="module")
def tables(spark):
    def made(columns, n):
        rng = random.Random(len(columns))
        return spark.createDataFrame([tuple(rng.choice(["a", "7", *ODD]) for _ in columns) for _ in range(n)], ", ".join(f"{c} string" for c in columns))

    return {
        "title_feed": spark.createDataFrame(list(catalog(120)), ", ".join(f"`{c}` string" for c in CATALOG)),
        "films.csv": made(["movie_title", "director_name", "actor_1_name", "genres"], 30),
        "places.csv": made(["title", "release_year", "locations", "production_company", "director"], 40),
        "cinemas.csv": made(["theatre_name", "city", "type", "theatre_chain", "average_ticket_price", "total_seats", "no_screens"], 40),
    }


def content(df, name):
    columns = [c for c in gold_columns(name) if c != "fact_id"]
    return sorted(map(str, df.select(*columns).collect()))


def silver_rows(spark):
    location = spark.createDataFrame([("Ash", "Pier 7, Some City", "A", "P")], "title string, location string, director string, production_company string")
    theatre = spark.createDataFrame([("Rex", "X", "T", "C", 1, 2, 3)], "theatre_name string, city string, type string, theatre_chain string, average_ticket_price int, total_seats int, no_screens int")
    return location, theatre


def test_batches_end_in_the_tables_of_a_full_build(spark, manifest, monkeypatch):
    feed = [spark.createDataFrame(list(catalog(60, seed)), ", ".join(f"`{c}` string" for c in CATALOG)) for seed in (1, 2, 3)]
    current = CurrentWarehouse(Lake(spark, tempfile.mkdtemp(prefix="cinelake-batches-")))
    places = silver_rows(spark)
    current.create(catalog_rows(feed[0], manifest), *places, AS_OF)

    def check(parts):
        rows = catalog_rows(parts[0], manifest)
        for part in parts[1:]:
            rows = rows.unionByName(catalog_rows(part, manifest))
        full = gold.build_gold({"ott": rows, "location": places[0], "theatre": places[1]}, AS_OF)
        for name, df in full.items():
            assert content(current.table(name), name) == content(df, name), name
        facts = current.table("fact_streaming")
        assert facts.select("fact_id").distinct().count() == facts.count()
        for name, key in (("dim_movies", "movie_id"), ("dim_platform", "platform_id")):
            assert facts.join(current.table(name), key, "left_anti").count() == 0

    counts = {r[0]: r[1:] for r in apply_catalog_batch(current, "second", feed[1], manifest, AS_OF).collect()}
    assert counts["fact_streaming"] == (60, 120) and counts["dim_theatre"] == (1, 1) and len(counts) == 6
    check(feed[:2])
    again = {r[0]: r[1:] for r in apply_catalog_batch(current, "second", feed[1], manifest, AS_OF).collect()}
    assert again["fact_streaming"] == (120, 120)
    check(feed[:2])

    def stop_after(method, step):
        """Let a lake's writes fail from a given table on, as if the run had been stopped there."""
        def write(self, df, layer, name, *rest):
            if (layer, name) == step:
                raise InterruptedError(name)
            return method(self, df, layer, name, *rest)

        return write

    write = Lake.write
    for step in (("current_staging", "fact_streaming"), ("current", "dim_movies"), ("current", "fact_streaming/batch=2")):
        monkeypatch.setattr(Lake, "write", stop_after(write, step))
        with pytest.raises(InterruptedError):
            current.apply("third", catalog_rows(feed[2], manifest), AS_OF)
    monkeypatch.setattr(Lake, "write", write)
    current.apply("third", catalog_rows(feed[2], manifest), AS_OF)
    check(feed)


def write_csv(df, path):
    df.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def test_csv_exports_give_the_same_warehouse(spark, manifest, tables, tmp_path):
    from cinelake.sources.raw import RawFeeds

    for name, tag in FILES.items():
        write_csv(tables.get(name, tables["title_feed"].where(F.col("source_file") == name)), f"{tmp_path}/{name}")
    got = {(r[0], r[1]): r[2] for r in warehouse.csv_refresh_run(spark, str(tmp_path), manifest, AS_OF, lineSep="\n").collect()}
    assert len(got) == 15 and got["catalog", "fact_streaming"] == 150
    feeds = RawFeeds(tables["title_feed"], tables["films.csv"], tables["places.csv"], tables["cinemas.csv"], manifest)
    lake = Lake(spark, tempfile.mkdtemp(prefix="cinelake-direct-"))
    warehouse.refresh(spark, feeds, lake, warehouse.resolve_as_of(AS_OF))
    exported = lake_for(spark, str(tmp_path))
    for layer, names in (("silver", warehouse.SILVER_TABLES), ("gold", warehouse.LOAD_ORDER)):
        for name in names:
            one, other = (x.read(layer, name).drop("fact_id") for x in (exported, lake))
            assert sorted(map(str, one.collect())) == sorted(map(str, other.collect())), name


def test_one_error_names_all_that_the_exports_lack(spark, manifest, tables, tmp_path):
    write_csv(tables["title_feed"].drop("title", "rating"), f"{tmp_path}/n.csv")
    write_csv(tables["title_feed"], f"{tmp_path}/d.csv")
    write_csv(tables["films.csv"], f"{tmp_path}/films.csv")
    with pytest.raises(MissingInputError) as error:
        warehouse.csv_refresh_run(spark, str(tmp_path), manifest, AS_OF)
    for what in ("n.csv: title", "n.csv: rating", "places.csv", "cinemas.csv"):
        assert what in str(error.value)
    assert "d.csv" not in str(error.value)


def test_sql_reads_the_lake_it_was_asked_for(spark, sf0001, sf001):
    before = spark.catalog.currentDatabase()
    question = "SELECT COUNT(*) AS N, p.Platform_Name FROM Fact_Streaming f JOIN DIM_PLATFORM p USING (platform_id) GROUP BY ALL"
    small, large = (warehouse.warehouse_sql(spark, root, question, AS_OF) for root in (sf0001, sf001))
    assert small.columns == ["n", "platform_name"]
    assert small.agg(F.sum("n")).first()[0] < large.agg(F.sum("n")).first()[0]
    assert spark.catalog.currentDatabase() == before
    theatres = warehouse.warehouse_sql(spark, sf0001)
    assert theatres.columns == ["theatre_name", "city"] and theatres.count() > 0
