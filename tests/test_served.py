"""Reports read written tables, which follow the raw files."""

import os
import shutil

import pytest

from cinelake.jobs import dashboard


@pytest.fixture
def raw(sf0001, tmp_path):
    """A copy of the smallest raw tables that a test may change."""
    for name in ("title_feed", "film_metadata", "film_locations", "theatre_list", "feed_manifest"):
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


REPORTS = (
    "catalog_view",
    "catalog_clean",
    "theatre_view",
    "year_range",
    "rating_options",
    "catalog_filtered",
    "dashboard_kpis",
    "titles_per_year",
    "top_genres",
    "top_ratings",
    "top_durations",
    "rating_share",
    "platform_distribution",
    "titles_per_platform",
    "platform_share",
    "top_theatres",
    "kpi_grid",
    "rating_by_platform",
)


def test_new_and_rewritten_files_are_seen(spark, raw):
    def rows():
        return dashboard.catalog_view(spark, raw).count()

    before, old = rows(), dashboard.catalog_view(spark, raw)
    films = spark.read.parquet(f"{raw}/film_metadata.parquet")
    extra = films.limit(3)
    extra.write.parquet(f"{raw}/film_metadata-more.parquet")
    assert rows() == before + 3
    assert old.count() == before
    extra.limit(1).write.mode("overwrite").parquet(f"{raw}/film_metadata-more.parquet")
    assert rows() == before + 1


def test_a_stopped_build_is_not_used(spark, raw, monkeypatch):
    from cinelake.plans import serving

    with monkeypatch.context() as stopped:
        stopped.setattr(serving, "catalog_view", lambda gold: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            dashboard.dashboard_kpis(spark, raw)
    assert dashboard.dashboard_kpis(spark, raw).first()["movies"] > 0
