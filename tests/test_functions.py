"""Edge cases of the scalar functions and row operators, on rows built here."""

from pyspark.sql import functions as F

from cinelake.functions import first_token, half_up_pct, leading_int, platform_label, surrogate_key, to_int, utc_date
from cinelake.operators import (
    exclude_sentinel,
    exclude_values,
    normalize_headers,
    option_list,
    share_of_total,
    top_values,
    union_by_name,
)


def values(df, col="v"):
    return [r[0] for r in df.select(col).collect()]


def test_to_int_truncates_and_defaults(spark):
    texts = [" 12 ", "149.9", "-3.7", "1,200", "3D", "", "3000000000", None, "2019.0", "+5", "2019."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(to_int("t")).collect()]
    assert got == [12, 149, -3, 0, 0, 0, 0, 0, 2019, 5, 0]


def test_leading_int_reads_first_token(spark):
    texts = ["90 min", "2 Seasons", "+4", "90min", "1.5 h", "", None, "Unknown", " 7 days", "99999999999 min"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(leading_int("t")).collect()]
    assert got == [90, 2, 4, None, None, None, None, None, 7, None]


def test_first_token_and_platform_label(spark):
    df = spark.createDataFrame([(0, "a, b"), (1, ",x"), (2, "q"), (3, None)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(first_token("t")).collect()] == ["a", "", "q", None]
    df = spark.createDataFrame(
        [(0, "AMAZON Prime"), (1, "disney on netflix"), (2, "other"), (3, None)], "i int, t string"
    )
    assert [r[0] for r in df.orderBy("i").select(platform_label("t")).collect()] == ["Amazon", "Netflix", "Movies", "Movies"]


def test_half_up_share(spark):
    df = spark.createDataFrame([("a", 1), ("b", 15)], "k string, n long")
    got = {r["k"]: r["pct"] for r in share_of_total(df).collect()}
    assert got == {"a": 6.3, "b": 93.8}
    one = spark.range(1).select(half_up_pct(F.lit(1), F.lit(8)).alias("p")).first()["p"]
    assert one == 12.5


def test_null_rules_of_filters(spark):
    df = spark.createDataFrame([(1,), (20,), (90,), (None,)], "v int")
    assert sorted(values(exclude_values(df, "v", [1, 20])), key=lambda x: (x is None, x)) == [90, None]
    df = spark.createDataFrame([("a",), ("Unknown",), (None,)], "v string")
    assert sorted(values(exclude_sentinel(df, "v")), key=lambda x: (x is None, x)) == ["a", None]


def test_top_values_drops_nulls_and_breaks_ties(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", None, None, None]], "v string")
    assert [tuple(r) for r in top_values(df, "v", 2).collect()] == [("c", 2), ("a", 1)]


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "` Release Year ` int, `A  B` int, `Fun-Facts` int")
    assert normalize_headers(df).columns == ["release_year", "a__b", "fun-facts"]


def test_option_list_puts_all_first(spark):
    df = spark.createDataFrame([("PG",), ("G",), ("PG",), ("Unknown",)], "rating string")
    assert [tuple(r) for r in option_list(df, "rating").collect()] == [(0, "All"), (1, "G"), (2, "PG"), (3, "Unknown")]


def test_surrogate_key_is_stable_and_null_aware(spark):
    df = spark.createDataFrame([("x", None), (None, "x"), ("x", None)], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1] and all(k >= 0 for k in keys)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-01-05T23:30:00+00:00",)], "s string").select(F.to_timestamp("s").alias("ts"))
    assert df.select(utc_date("ts")).first()[0].isoformat() == "2026-01-05"


def test_union_by_name_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("x", 1)], "s string, n int")
    assert union_by_name([a, b, a]).count() == 3


def test_clean_catalog_with_a_fixed_platform(spark):
    from cinelake.plans.silver import clean_catalog

    # A made-up export row with mixed header case and a missing director.
    raw = spark.createDataFrame(
        [("Alpha", None, "A, B", " 2019 ", "90 min", "PG", "Drama")],
        "Title string, Director string, Cast string, `Release Year` string, Duration string, Rating string, `Listed In` string",
    )
    row = clean_catalog(raw, "Netflix").first()
    assert tuple(row) == ("Alpha", "Unknown", "A, B", 2019, "90 min", "PG", "Drama", "Netflix")
