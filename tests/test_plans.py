"""Plan shape and invariants: pushdown, no Python evaluation, keys stable under repartitioning."""

import contextlib
import io
import tempfile

from cinelake.jobs.common import raw_feeds, silver_tables
from cinelake.jobs.warehouse import run_gold, run_silver
from cinelake.plans import gold as gold_plan
from cinelake.plans import quality, serving
from cinelake.sources import Lake


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_year_filter_reaches_fact_scan_and_no_python(spark, sf001):
    lake = Lake(spark, tempfile.mkdtemp(prefix="cinelake-plan-"))
    gold = run_gold(run_silver(raw_feeds(spark, sf001), lake), lake, "2026-07-01")
    view = serving.catalog_filtered(serving.catalog_clean(serving.catalog_view(gold)), serving.Filters(year_lo=2010))
    text = plan_text(serving.kpis(view))
    assert "GreaterThanOrEqual(release_year,2010)" in text
    assert "GreaterThan(release_year,1900)" in text
    assert "EvalPython" not in text


def test_keys_and_dimensions_ignore_partitioning(spark, sf001):
    silver = silver_tables(spark, sf001)
    shuffled = {k: v.repartition(7) for k, v in silver.items()}
    a = gold_plan.build_dimensions(silver, "2026-07-01")
    b = gold_plan.build_dimensions(shuffled, "2026-07-01")
    for name in a:
        assert sorted(map(tuple, a[name].collect()), key=str) == sorted(map(tuple, b[name].collect()), key=str)
    fact = gold_plan.fact_streaming(shuffled["ott"])
    assert fact.select("fact_id").distinct().count() == fact.count() == silver["ott"].count()
    orphans = fact.join(a["dim_movies"], "movie_id", "left_anti").count()
    assert orphans == 0


def test_fact_ids_ignore_partitioning(spark, monkeypatch):
    monkeypatch.setattr(gold_plan, "PIECE", 3)
    rows = [("The Long Tide", "Netflix", 2001)] * 8 + [("The Long Tide", None, None)] * 2 + [("Ash", "Disney", 1999)]
    ott = spark.createDataFrame(rows, "title string, platform string, release_year int")
    one, many = (sorted(map(str, gold_plan.fact_streaming(ott.repartition(n)).collect())) for n in (1, 5))
    assert one == many and len(set(one)) == len(rows)
    ids = gold_plan.fact_streaming(ott).select("fact_id").distinct()
    assert ids.count() == len(rows)
    assert gold_plan.fact_streaming(ott.limit(0)).count() == 0


def test_fact_build_has_no_join(spark, sf001):
    ott = silver_tables(spark, sf001)["ott"]
    assert "Join" not in plan_text(gold_plan.fact_streaming(ott))
    keys = plan_text(gold_plan.streaming_rows(ott))  # only numbering the rows shuffles
    assert "Join" not in keys
    assert "Exchange" not in keys


def test_integrity_checks_scan_a_fact_for_its_ids_and_once_for_its_keys(spark, sf0001):
    lake = Lake(spark, tempfile.mkdtemp(prefix="cinelake-checks-"))
    silver = run_silver(raw_feeds(spark, sf0001), lake)
    text = plan_text(quality.gold_integrity_checks(run_gold(silver, lake, "2026-07-01"), silver))
    assert text.count("gold/fact_streaming]") == 2
    assert text.count("gold/fact_theatre]") == 1


def test_integrity_checks_count_null_repeated_and_unknown_keys(spark):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), columns)

    gold = {
        "dim_platform": table("platform_name string, platform_id long", ("N", 1), (None, 2), (None, 2)),
        "dim_movies": table("title string, movie_id long", ("Ash", 1), ("Ash", 2), ("Ivy", None), ("Oak", None)),
        "dim_location": table("title string, location_id long"),
        "dim_theatre": table("theatre_name string, theatre_id long"),
        "fact_streaming": table(
            "movie_id long, platform_id long, fact_id long", (1, 1, 1), (1, 1, 1), (1, 2, None), (9, 1, None), (9, 9, 2), (None, None, 3)
        ),
        "fact_theatre": table("theatre_id long", (4,), (None,)),
    }
    silver = {"ott": table("title string", ("Ash",)), "theatre": table("theatre_name string")}
    found = {r["check_name"]: r["failures"] for r in quality.gold_integrity_checks(gold, silver).collect()}
    assert len(found) == 14
    assert {name: n for name, n in found.items() if n} == {
        "dup_platform_name": 1,
        "dup_platform_id": 1,
        "dup_movie_title": 1,
        "dup_movie_id": 1,
        "dup_fact_id": 2,
        "orphan_movie_id": 3,
        "orphan_platform_id": 2,
        "orphan_theatre_id": 2,
        "streaming_row_gap": 5,
        "theatre_row_gap": 2,
    }
