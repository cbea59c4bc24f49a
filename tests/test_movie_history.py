"""Movie versions replayed extract by extract, against a plain loop; titles are made up."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from cinelake.plans.movie_history import ATTRS, MovieHistory, version_report

ROWS = "title string, director string, cast string, genre string, duration string, rating string, release_year int, platform string, extract_date date"
WEEKS = [dt.date(2026, 1, 5) + dt.timedelta(7 * i) for i in range(6)]


def some_rows(seed, weeks, n=60):
    rng = random.Random(seed)

    def pick():
        return rng.choice(["A", "A", "B", "Unknown"])

    rows = [(rng.choice("vwxyz"), pick(), "c", "g", pick(), "r", 2000, rng.choice(["Netflix", "Disney"]), rng.choice(weeks)) for _ in range(n)]
    return rows + rows[:5]


def replay(rows):
    """Versions with their fact counts, from one extract after another."""
    versions = []
    for week in sorted({r[8] for r in rows}):
        extract = [r for r in rows if r[8] == week]
        for title in {r[0] for r in extract}:
            kept = min((sum(a == "Unknown" for a in r[1:6]), r[1:6]) for r in extract if r[0] == title)[1]
            current = next((v for v in versions if v["title"] == title and v["end"] is None), None)
            if current is None or current["attrs"] != kept:
                if current:
                    current["end"] = week
                current = {"title": title, "attrs": kept, "start": week, "end": None, "facts": 0}
                versions.append(current)
            current["facts"] += sum(r[0] == title for r in extract)
    return Counter((v["title"], *v["attrs"], v["start"], v["end"], v["end"] is None, v["facts"]) for v in versions)


def state(store):
    return Counter(map(tuple, version_report(store.versions(), store.facts()).collect()))


def files(path):
    return {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_versions_equal_a_plain_replay_whatever_is_applied_when(spark, tmp_path):
    store = MovieHistory(spark, str(tmp_path))
    rows = some_rows(1, WEEKS[:3])
    store.apply(spark.createDataFrame(rows, ROWS))
    assert state(store) == replay(rows)

    rows += some_rows(2, WEEKS[3:5])
    store.apply(spark.createDataFrame(rows, ROWS))
    assert state(store) == replay(rows)

    written = files(tmp_path)
    store.apply(spark.createDataFrame(rows[::-1], ROWS))
    assert files(tmp_path) == written

    first = files(tmp_path / "facts" / f"extract_date={WEEKS[0]}")
    rows += [("v", "0", "0", "g", "d", "r", 1999, "Netflix", WEEKS[2]), ("new", "A", "c", "g", "d", "r", 1, "Disney", WEEKS[2])]
    store.apply(spark.createDataFrame(rows, ROWS))
    assert state(store) == replay(rows)
    assert files(tmp_path / "facts" / f"extract_date={WEEKS[0]}") == first


def test_a_stopped_run_is_repeated(spark, tmp_path, monkeypatch):
    store = MovieHistory(spark, str(tmp_path))
    rows = some_rows(3, WEEKS[:3])
    store.apply(spark.createDataFrame(rows, ROWS))
    rows += some_rows(4, WEEKS[2:])
    with monkeypatch.context() as stopped:
        stopped.setattr(store.table, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.apply(spark.createDataFrame(rows, ROWS))
    store.apply(spark.createDataFrame(rows, ROWS))
    assert state(store) == replay(rows)


def test_an_old_extract_needs_the_later_ones(spark, tmp_path):
    store = MovieHistory(spark, str(tmp_path))
    rows = some_rows(5, WEEKS)
    store.apply(spark.createDataFrame(rows, ROWS))
    late = [r for r in rows if r[8] == WEEKS[1]] + [("late", *rows[0][1:8], WEEKS[1])]
    with pytest.raises(ValueError, match="not given"):
        store.apply(spark.createDataFrame(late, ROWS))
    assert state(store) == replay(rows) and len(ATTRS) == 5
