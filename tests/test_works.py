"""Works behind listings and titles named by videos, against plain Python; all names are made up."""

import random
import re

import pytest

from cinelake.jobs.common import lake_for
from cinelake.operators.components import connected_components
from cinelake.plans import named_titles, works
from cinelake.plans.titles import title_conform_map

FEED = "source_file string, show_id string, title string, director string, cast string"


@pytest.fixture
def save(spark, tmp_path):
    lake = lake_for(spark, str(tmp_path))
    return lambda df, name: lake.write(df, "staging", name)


def groups(nodes, linked):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark, save):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 180)] + [(300, i) for i in range(200, 260)] + [(7, 7), (None, 4)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), save).collect()
    real = [(a, b) for a, b in links if a is not None and a != b]
    want = groups({n for link in real for n in link}, real)
    assert dict(map(tuple, got)) == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long"), save).count() == 0


def people(row):
    names = {name.strip(" ") for text in row[3:5] if text is not None for name in text.split(",")}
    return names - {"", "Unknown"}


def test_listings_of_one_work_share_its_smallest_listing(spark, save):
    rng = random.Random(5)
    names = [f"P{i}" for i in range(30)] + ["Unknown", ""]
    rows = []
    for _ in range(260):
        title = rng.choice([None, "Ash", "ash ", "ASH ", "Ember", "ember", "Reef"])
        cast = rng.choice([None, " , ".join(rng.sample(names, 2)), rng.choice(names)])
        rows.append((rng.choice("ab"), f"s{rng.randrange(110)}", title, rng.choice([None, None, rng.choice(names)]), cast))
    rows += rows[:20] + [("a", "s3", "Reef", "Unknown", None)]
    linked = [
        (x[:2], y[:2])
        for x in rows
        for y in rows
        if None not in (x[2], y[2]) and x[2].strip("  ").lower() == y[2].strip("  ").lower() and people(x) & people(y)
    ]
    want = groups({r[:2] for r in rows}, linked)
    sizes = {w: list(want.values()).count(w) for w in want.values()}
    got = [tuple(r) for r in works.work_identity_map(spark.createDataFrame(rows, FEED), save).collect()]
    assert set(got) == {(*listing, *work, sizes[work]) for listing, work in want.items()} and len(got) == len(want)
    assert 1 in sizes.values() and max(sizes.values()) > 3


def spoken(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text)]


def test_videos_name_titles_word_by_word(spark):
    titles = ["The Long Tide", "the long-tide", "Long Tide", "Tide", "Übermut am See 2", "See 2", "!!", "", None, "Tide The"]
    ott = spark.createDataFrame([(t,) for t in titles if t is not None], "title string")
    said = [
        ("a", "THE LONG TIDE (official)"),
        ("a", "the long tide"),
        ("a", "See: 2 things"),
        ("b", "The Long, Tide_the end"),
        ("c", "übermut AM see 2"),
        ("d", "tide"),
        ("e", ""),
        ("f", "the longtide"),
        ("g", "long " * 3000 + "tide"),
    ]
    fact = spark.createDataFrame([(v, i) for i, v in enumerate("abcdefg")], "video_id string, view_count long")
    conform = title_conform_map(ott)
    got = [tuple(r) for r in named_titles.video_film_bridge(spark.createDataFrame(said, "video_id string, title string"), fact, conform).collect()]
    canonical = {r["canonical_title"] for r in conform.collect()}
    want = set()
    for i, video in enumerate("abcdefg"):
        texts = [f" {' '.join(spoken(t))} " for v, t in said if v == video]
        named = {t for t in canonical if len(spoken(t)) > 1 and any(f" {' '.join(spoken(t))} " in text for text in texts)}
        want |= {(video, t, i) for t in named or {None}}
    assert set(got) == want and len(got) == len(want)
    assert {t for v, t, _ in got if v == "b"} == {"The Long Tide", "the long-tide", "Long Tide", "Tide The"}
    nothing = named_titles.video_film_bridge(spark.createDataFrame(said, "video_id string, title string"), fact, conform.limit(0))
    assert {r["title"] for r in nothing.collect()} == {None} and nothing.count() == 7
