"""Row operators on small tables built here, odd rows included."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from cinelake.operators import (
    best_per_key,
    broadcast_if_small,
    column_bounds,
    count_distinct_values,
    current_rows,
    dedupe_by_key,
    distinct_rows,
    drop_nulls,
    enrich_left,
    fill_by_column,
    fill_by_type,
    filter_between,
    first_groups,
    group_count,
    group_count_distinct,
    lookup_key,
    lookup_on,
    optional_equals,
    project,
    ranked_top,
    rename_columns,
    row_count,
    select_present,
    star_join,
    top_per_group,
    with_constants,
)


@pytest.fixture()
def people(spark):
    rows = [("a", "x", 1, 2.0), ("b", None, None, None), ("a", "x", 1, 2.0), (None, "y", 3, 1.5), ("c", "", 0, 0.0)]
    return spark.createDataFrame(rows, "k string, s string, n int, d double")


def test_projection_helpers(people):
    assert select_present(people, ["d", "k", "missing"]).columns == ["k", "d"]
    assert project(people, ["n", "k"]).columns == ["n", "k"]
    with pytest.raises(ValueError):
        project(people, ["k", "missing"])
    assert rename_columns(people, {"k": "key", "missing": "x"}).columns == ["key", "s", "n", "d"]
    assert with_constants(people, {"tag": "T", "k": "z"}).select("k", "tag").distinct().collect()[0] == ("z", "T")


def test_fills_keep_empty_strings(people):
    filled = fill_by_column(people, {"k": "Unknown", "n": 0})
    assert sorted(r["k"] for r in filled.collect()) == ["Unknown", "a", "a", "b", "c"]
    with pytest.raises(ValueError):
        fill_by_column(people, {"missing": 1})
    text = fill_by_type(people, "Unknown")
    assert sorted(r["s"] for r in text.collect()) == ["", "Unknown", "x", "x", "y"]
    assert text.where(F.col("n").isNull()).count() == 1
    nums = fill_by_type(people, 0)
    assert nums.where(F.col("n").isNull() | F.col("d").isNull()).count() == 0


def test_nulls_distinct_and_dedupe(people):
    assert drop_nulls(people).count() == 3
    assert drop_nulls(people, ["k"]).count() == 4
    assert distinct_rows(people).count() == 4
    one = dedupe_by_key(people, ["k"], [-F.col("n")])
    assert one.count() == 4
    assert {r["k"]: r["n"] for r in one.collect()}["a"] == 1


def test_best_per_key_breaks_ties_on_payload(spark):
    df = spark.createDataFrame([("k", 1, "b"), ("k", 1, "a"), ("k", 0, "z"), ("j", 5, None)], "k string, o int, p string")
    low = {r["k"]: r["p"] for r in best_per_key(df, ["k"], ["o"], ["p"]).collect()}
    high = {r["k"]: r["p"] for r in best_per_key(df, ["k"], [F.col("o")], ["p"], largest=True).collect()}
    assert low == {"k": "z", "j": None} and high == {"k": "b", "j": None}


def test_counts(people):
    assert [tuple(r) for r in group_count(people, "k").collect()] == [("a", 2), ("b", 1), ("c", 1)]
    assert [tuple(r) for r in group_count_distinct(people, "k", "s", "ss").collect()] == [("a", 1), ("b", 0), ("c", 1)]
    assert tuple(count_distinct_values(people, {"ks": "k", "ss": "s"}).first()) == (3, 3)
    assert row_count(people).first()[0] == 5
    assert tuple(column_bounds(people, "n").first()) == (0, 3)
    assert [tuple(r) for r in first_groups(people, "k", 2).collect()] == [("a", 2), ("b", 1)]
    empty = people.where(F.lit(False))
    assert tuple(count_distinct_values(empty, {"ks": "k"}).first()) == (0,)
    assert tuple(column_bounds(empty, "n").first()) == (None, None)


def test_filters(people):
    assert optional_equals(people, "k", "All").count() == 5
    assert optional_equals(people, "k", "a").count() == 2
    assert filter_between(people, "n", 1, 3).count() == 3
    assert filter_between(people, "n").count() == 5
    dim = people.sparkSession.createDataFrame([(1, True), (2, False)], "id int, is_current boolean")
    assert [r["id"] for r in current_rows(dim).collect()] == [1]


def test_joins_keep_rows_and_drop_orphans(spark):
    fact = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (None, 12), (3, 99)], "m int, p int")
    movies = spark.createDataFrame([(1, "A"), (2, "B")], "m int, title string")
    plats = spark.createDataFrame([(10, "N"), (11, "D")], "p int, name string")
    assert lookup_key(fact, movies, "m", "title").count() == 5
    assert lookup_key(fact, movies, "m", "title", small=True).where(F.col("title").isNull()).count() == 2
    both = lookup_on(fact, movies.withColumnRenamed("m", "mid"), "m", "mid")
    assert set(both.columns) >= {"m", "mid"} and both.count() == 5
    assert star_join(fact, [(movies, "m"), (plats, "p")]).count() == 3
    cities = spark.createDataFrame([("A", "Oslo")], "title string, city string")
    enriched = enrich_left(star_join(fact, [(movies, "m")]), cities, "title", ["city"])
    assert sorted((r["title"], r["city"]) for r in enriched.collect()) == [("A", "Oslo"), ("A", "Oslo"), ("B", None)]


def _extended_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


def test_broadcast_only_when_small(spark):
    small = spark.range(5)
    big = spark.range(50)
    assert "UnresolvedHint broadcast" in _extended_plan(broadcast_if_small(small, 10))
    assert "UnresolvedHint broadcast" not in _extended_plan(broadcast_if_small(big, 10))


def test_ranked_and_grouped_top(spark):
    df = spark.createDataFrame([("g", 3, "b"), ("g", 3, "a"), ("g", 1, "c"), ("h", 2, "d")], "g string, v int, id string")
    top = ranked_top(df, [F.col("v").desc(), F.col("id").asc()], 2)
    assert [(r["rank"], r["id"]) for r in top.orderBy("rank").collect()] == [(1, "a"), (2, "b")]
    per = top_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2)
    assert sorted((r["g"], r["rank"], r["id"]) for r in per.collect()) == [("g", 1, "a"), ("g", 2, "b"), ("h", 1, "d")]
