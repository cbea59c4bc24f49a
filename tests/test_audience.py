"""Viewings linked to platforms, and the audience mart, against plain Python; viewers and titles are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cinelake.plans import audience

HISTORY = "source_file string, show_id string, title string, start_date date, end_date date"
DAY = dt.date(2026, 1, 5)


def spelled(title):
    return None if title is None else title.strip("  ").lower()


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(11)
    titles = ["Ash", "ASH ", " ash", "Reef", "reef", None, "Gone"]
    history = []
    for i in range(40):
        ends = sorted(rng.sample(range(0, 70, 7), 3))
        for start, end in zip(ends, [*ends[1:], None]):
            until = None if end is None else DAY + dt.timedelta(end)
            history.append((rng.choice("ndx"), f"s{i}", rng.choice(titles[:6]), DAY + dt.timedelta(start), until))
    history = [h for h in history if rng.random() < 0.25]
    ratings = []
    for _ in range(500):
        at = dt.datetime(2026, 1, 4, 23, 59, tzinfo=dt.UTC) + dt.timedelta(days=rng.randrange(80), minutes=rng.choice([0, 1, 2]))
        ratings.append((rng.randrange(25), rng.choice(titles), rng.choice([None, 1, 3, 5]), at))
    ratings += ratings[:30]
    tags = {"n": "Netflix", "d": "Disney", "x": "Disney"}
    want = []
    for user, title, rating, at in set(ratings):
        on = {
            tags[f]
            for f, _, t, start, end in history
            if t is not None and spelled(t) == spelled(title) and start <= at.date() and (end is None or at.date() < end)
        }
        later = any(
            u == user and r is not None and a > at and t is not None and spelled(t) == spelled(title) for u, t, r, a in ratings
        )
        current = rating is not None and not later
        want += [(user, at, p, title, rating, len(on), current) for p in on or {None}]
    periods = audience.carried_periods(
        spark.createDataFrame(history, HISTORY), "CASE WHEN source_file = 'n' THEN 'Netflix' ELSE 'Disney' END"
    )
    frame = spark.createDataFrame(ratings, "user_id long, title string, rating int, rated_at timestamp")
    return audience.fact_viewing(frame, periods).cache(), want


def test_viewings_meet_the_platforms_of_their_day(case):
    fact, want = case
    got = [(r[0], r[1].replace(tzinfo=None), *r[2:]) for r in fact.collect()]
    local = [(w[0], w[1].astimezone().replace(tzinfo=None), *w[2:]) for w in want]
    assert Counter(got) == Counter(local)
    assert {r[5] for r in got} == {0, 1, 2}


def test_audience_counts_each_platform_fully(case):
    fact, want = case
    rows = defaultdict(list)
    for row in want:
        if row[2] is not None:
            rows[row[2], row[1].date().replace(day=1)].append(row)
    expected = {}
    for key, group in rows.items():
        rated = [r[4] for r in group if r[6]]
        mean = sum(rated) / len(rated) if rated else None
        expected[key] = (len(group), sum(r[5] == 1 for r in group), len({r[0] for r in group}), mean and pytest.approx(mean))
    got = {(r[0], r[1]): tuple(r)[2:] for r in audience.mart_platform_audience(fact).collect()}
    assert got == expected


def test_viewings_are_dealt_out_once_by_viewer(spark):
    ratings = spark.createDataFrame([(1, "Ash", 5, dt.datetime(2026, 1, 5))] * 2, "user_id long, title string, rating int, rated_at timestamp")
    periods = spark.createDataFrame([], "spelling string, periods array<struct<platform: string, start: date, end: date>>")
    fact = audience.fact_viewing(ratings, periods)
    assert fact.count() == 1
    assert fact._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(user_id") == 1
