"""A small set of CSV exports, run from landing to dashboard series.

All names and values below are made up for the test.
"""

import datetime as dt
import os
import tempfile

import pytest

from cinelake.jobs.warehouse import run_gold, run_silver
from cinelake.plans import quality, serving
from cinelake.plans.serving import Filters
from cinelake.sources import Lake, RawFeeds
from cinelake.sources.raw import feeds_from_csv

FILES = {
    "netflix_titles.csv": """show_id,Title,Director,Cast,Release Year,Rating,Duration,Listed In
s1,Alpha,Ann,"A1, A2",2019,PG,90 min,"Drama, Comedy"
s2,Beta,,B1,2020,TV-MA,1 Season,Crime
s3,Gamma,Gus,G1,2020,TV-MA,2 Seasons,Crime
s4,,Nia,N1,2018,,,Docs
""",
    "amazon_prime_titles.csv": """title,director,cast,release_year,rating,duration,listed_in
Alpha,Ann,"A1, A2",2021,PG,90 min,"Drama, Comedy"
Delta,Dee,D1,n/a,R,100 min,Action
Echo,Eve,E1,2019,PG,20 min,Kids
""",
    "disney_plus_titles.csv": """listed_in,title,director,cast,release_year,rating,duration
Kids,Foxtrot,Fay,"F ""One"", F2",2019,PG,90 min
Kids,Golf,Gil,G2,1900,G,60 min
""",
    "movie_metadata.csv": """movie_title,director_name,actor_1_name,genres,duration
Alpha,Ann,A1,Drama|Comedy,90
Hotel,,H1,Horror,101
""",
    "film_locations.csv": """Title,Release Year,Locations,Fun Facts,Production Company,Director,Writer,Actor 1,Actor 2,Actor 3
Alpha,2019,"City Hall, Main St",,Acme,Ann,Wes,A1,A2,
Alpha,2019,Pier 7,,Acme,Ann,Wes,A1,A2,
Gamma,,,,Acme,Gus,,G1,,
""",
    "theatre_list.csv": """theatre_name,city,type,theatre_chain,average_ticket_price,total_seats,no_screens
Roxy,Austin,Multiplex,R Group,149.9,800,4
Roxy,Boston,Multiplex,R Group,200,,3
Star,,Single,,80,300,1
Lux,Boston,Single,,free,250,1
""",
}
MANIFEST = [
    ("netflix_titles.csv", "Netflix", "catalog"),
    ("amazon_prime_titles.csv", "Amazon", "catalog"),
    ("disney_plus_titles.csv", "Disney", "catalog"),
    ("movie_metadata.csv", "Movies", "catalog"),
    ("film_locations.csv", "location", "location"),
    ("theatre_list.csv", "theatre", "theatre"),
]
AS_OF = dt.date(2026, 7, 1)


@pytest.fixture(scope="module")
def built(spark):
    folder = tempfile.mkdtemp(prefix="cinelake-golden-")
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)

    manifest = spark.createDataFrame(MANIFEST, "file_name string, tag string, subject string")
    feeds = feeds_from_csv(spark, folder, manifest)
    lake = Lake(spark, os.path.join(folder, "lake"))
    silver = run_silver(feeds, lake)
    gold = run_gold(silver, lake, AS_OF)
    clean = serving.catalog_clean(serving.catalog_view(gold))
    return feeds, silver, gold, clean


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_layer_sizes(built):
    _, silver, gold, _ = built
    assert {k: v.count() for k, v in silver.items()} == {"ott": 11, "location": 3, "theatre": 4}
    sizes = {k: v.count() for k, v in gold.items()}
    assert sizes == {"dim_platform": 4, "dim_movies": 9, "dim_location": 2, "dim_theatre": 3, "fact_streaming": 11, "fact_theatre": 4}


def test_survivors_and_prices(built):
    _, silver, gold, _ = built
    alpha = gold["dim_movies"].where("title = 'Alpha'").first()
    assert alpha["rating"] == "PG" and alpha["start_date"] == AS_OF and alpha["is_current"]
    assert gold["dim_location"].where("title = 'Alpha'").first()["city"] == "City Hall"
    assert gold["dim_theatre"].where("theatre_name = 'Roxy'").first()["city"] == "Austin"
    assert sorted(r[0] for r in silver["theatre"].select("average_ticket_price").collect()) == [0, 80, 149, 200]
    foxtrot = silver["ott"].where("title = 'Foxtrot'").first()
    assert foxtrot["cast"] == 'F "One", F2'


def test_dashboard_numbers(built):
    _, _, gold, clean = built
    assert rows(clean.select("title", "release_year")) == [
        ("Alpha", 2019), ("Alpha", 2021), ("Foxtrot", 2019), ("Gamma", 2020), ("Unknown", 2018)
    ]
    assert tuple(serving.year_range(clean).first()) == (2018, 2021)
    assert [r["option"] for r in serving.rating_options(clean).collect()] == ["All", "PG", "TV-MA", "Unknown"]
    assert tuple(serving.kpis(clean).first()) == (4, 3, 2, 5)
    assert rows(serving.titles_per_year(clean)) == [(2018, 1), (2019, 2), (2020, 1), (2021, 1)]
    assert rows(serving.top_genres(clean)) == [("Crime", 1), ("Docs", 1), ("Drama, Comedy", 2), ("Kids", 1)]
    assert rows(serving.rating_share(clean)) == [("PG", 3, 75.0), ("TV-MA", 1, 25.0)]
    assert rows(serving.top_durations(clean)) == [(2, 1), (90, 3)]
    assert rows(serving.platform_share(clean)) == [("Amazon", 1, 20.0), ("Disney", 1, 20.0), ("Netflix", 3, 60.0)]
    assert rows(serving.titles_per_platform(clean)) == [("Amazon", 1), ("Disney", 1), ("Netflix", 3)]
    theatres = serving.theatre_view(gold["dim_theatre"])
    assert rows(serving.top_theatres(theatres)) == [("Lux (Boston)", 1), ("Roxy (Austin)", 1)]
    assert rows(quality.audit_theatre_cities(gold["dim_theatre"])) == [("Austin", 1), ("Boston", 1), ("Unknown", 1)]


def test_filters_and_grid(built):
    _, _, _, clean = built
    netflix = serving.catalog_filtered(clean, Filters(platform="Netflix", year_lo=2019, year_hi=2020))
    assert rows(netflix.select("title", "release_year")) == [("Alpha", 2019), ("Gamma", 2020)]
    grid = {(r["platform_choice"], r["rating_choice"]): tuple(r)[2:] for r in serving.kpi_grid(clean).collect()}
    assert len(grid) == 5 * 4
    assert grid[("All", "All")] == (4, 3, 2, 5)
    assert grid[("Movies", "All")] == (0, 0, 0, 0)
    assert grid[("Netflix", "TV-MA")] == (1, 1, 1, 1)


def test_integrity_passes_and_facts_match_dims(built):
    _, silver, gold, _ = built
    report = quality.gold_integrity_checks(gold, silver)
    assert all(r["failures"] == 0 for r in report.collect())
    assert report.count() == 14


def test_missing_required_column_fails_with_all_names(spark, built):
    feeds = built[0]
    broken = RawFeeds(feeds.title_feed.drop("cast", "rating"), feeds.film_metadata, feeds.film_locations, feeds.theatre_list, feeds.manifest)
    with pytest.raises(ValueError) as err:
        quality.require_feed_columns(quality.feed_schema_report(broken))
    assert "cast" in str(err.value) and "rating" in str(err.value)
