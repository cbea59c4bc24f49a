"""Conformed titles, box office, listing churn and category mix against plain Python, on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cinelake.functions import to_int
from cinelake.plans import listings, titles, videos

FILMS = "movie_title string, director_name string, genres string, title_year string, budget string, gross string"


@pytest.fixture(scope="module")
def ott(spark):
    rows = [("Ash ", "Netflix")] * 2 + [("ash", "Netflix"), ("ASH\u00a0", "Amazon"), ("\u00a0 Ash", "Movies"), ("A  sh", "Disney")]
    rows += [("École", "Disney"), ("éCOLE", "Amazon"), ("Ecole", "Netflix"), ("Unknown", "Movies"), ("\tAsh", "Disney")]
    return spark.createDataFrame(rows, "title string, platform string")


def test_spellings_share_the_most_used_one(ott):
    got = dict(titles.title_conform_map(ott).collect())
    rows = Counter(r["title"] for r in ott.collect())
    spellings = defaultdict(list)
    for title in rows:
        spellings[title.strip(" \u00a0").lower()].append(title)
    want = {t: min(same, key=lambda s: (-rows[s], s)) for same in spellings.values() for t in same}
    assert got == want and got["ash"] == "Ash " and got["éCOLE"] == "École" and got["\tAsh"] == "\tAsh"


def test_films_meet_their_platforms_and_genres(spark, ott):
    films = [
        ("\u00a0 Ash", "A", "War|Drama|War", "2009.0", "3000000000", "6000000000"),
        ("\u00a0 Ash", "A", "War|Drama|War", "2009.0", "3000000000", "6000000000"),
        ("\u00a0 Ash", None, "War||", "n/a", "100", None),
        ("Unknown", "B", "", None, "12x", "5\n"),
        ("Ecole", "C", "Short", "1999", "0", "7"),
    ]
    fact = titles.fact_box_office(spark.createDataFrame(films, FILMS), ott, titles.title_conform_map(ott)).cache()
    assert {tuple(r) for r in fact.collect()} == {
        ("Ash ", "A", 2009, "War|Drama|War", 3_000_000_000, 6_000_000_000, 2),
        ("Ash ", "Unknown", 0, "War||", 100, None, 2),
        ("Unknown", "B", 0, "", None, None, 0),
        ("Ecole", "C", 1999, "Short", 0, 7, 1),
    }
    assert fact.count() == 4
    assert {tuple(r) for r in titles.mart_genre_box_office(fact).collect()} == {
        ("War", 2, 1, 3_000_000_000, 6_000_000_000, 2.0),
        ("Drama", 1, 1, 3_000_000_000, 6_000_000_000, 2.0),
        ("Short", 1, 1, 0, 7, None),
    }


def test_text_that_ends_in_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("2019\n",), ("2019 ",), ("2019\r\n",), (" 7.9",)], "year string")
    assert [r[0] for r in rows.select(to_int("year")).collect()] == [0, 2019, 0, 7]


def test_churn_follows_each_file_over_its_own_months(spark):
    rng = random.Random(7)
    months = {"a": [1, 2, 4, 7], "b": [2, 3], "c": [5]}
    rows = [(f, f"s{i}", dt.date(2026, m, day)) for f, ms in months.items() for m in ms for i in range(12) for day in (5, 5, 19) if rng.random() < 0.3]
    feed = spark.createDataFrame(rows, "source_file string, show_id string, extract_date date")
    held = defaultdict(lambda: defaultdict(set))
    for f, show, day in rows:
        held[f][day.replace(day=1)].add(show)
    want = set()
    for f, by_month in held.items():
        before = set()
        for month in sorted(by_month):
            now = by_month[month]
            want.add((f, month, len(now), len(now - before), len(before - now)))
            before = now
    got = [tuple(r) for r in listings.listing_churn(feed).collect()]
    assert set(got) == want and len(got) == len(want)


def test_category_shares_add_up(spark):
    fact = spark.createDataFrame(
        [(1, 10, 30), (1, 10, 10), (2, 10, 60), (2, 11, 0), (3, None, 5), (3, 12, 8)], "channel_id long, category_id long, view_count long"
    )
    channels = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "channel_id long, channel_title string")
    categories = spark.createDataFrame([(10, "Music"), (11, "News"), (12, None)], "category_id long, category_name string")
    assert {tuple(r) for r in videos.channel_category_mix(fact, channels, categories).collect()} == {
        (1, 10, "one", "Music", 2, 40, 0.4),
        (2, 10, "two", "Music", 1, 60, 0.6),
        (2, 11, "two", "News", 1, 0, None),
        (3, 12, "three", None, 1, 8, 1.0),
    }
