"""Raw tables in several files, checks that end a run, and the serving view from hand-made rows."""

import pytest

from cinelake.jobs import warehouse
from cinelake.plans import serving
from cinelake.sources.lake import read_if_exists
from cinelake.sources.raw import read_table
from cinelake.streaming.streams import table_stream


def test_later_files_belong_to_their_table(spark, sf0001, tmp_path):
    one = spark.read.parquet(f"{sf0001}/video_category.parquet").toPandas()
    for name in ("video_category", "video_category-2", "video_category_archive"):
        one.to_parquet(tmp_path / f"{name}.parquet")
    assert read_table(spark, str(tmp_path), "video_category").count() == 2 * len(one)
    stream = table_stream(spark, str(tmp_path), "video_category")
    query = stream.writeStream.format("memory").queryName("later_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("later_files").count() == 2 * len(one)


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken.parquet").write_bytes(b"not a Parquet file, made up for the test")
    with pytest.raises(Exception, match="."):
        read_if_exists(spark, str(tmp_path / "broken.parquet"))


def test_schema_check_names_missing_columns(spark, sf0001, tmp_path):
    for name in ("title_feed", "film_metadata", "film_locations", "theatre_list", "feed_manifest"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.drop("cast", "city").write.parquet(str(tmp_path / f"{name}.parquet"))
    with pytest.raises(Exception, match="cast.*city|city.*cast"):
        warehouse.feed_schema_check(spark, str(tmp_path))


def test_catalog_view_from_gold_rows(spark):
    gold = {
        "fact_streaming": spark.createDataFrame([(1, 10, 20, 2001), (2, 11, 20, 2002), (3, 12, 20, 2003)], "fact_id long, movie_id long, platform_id long, release_year int"),
        "dim_movies": spark.createDataFrame(
            [(10, "Alpha", "Drama", "PG", "90 min", True), (11, "Beta", None, None, None, True), (12, "Old", "Crime", "R", "80 min", False)],
            "movie_id long, title string, genre string, rating string, duration string, is_current boolean",
        ),
        "dim_platform": spark.createDataFrame([(20, "Netflix")], "platform_id long, platform_name string"),
        "dim_location": spark.createDataFrame([("Alpha", "Austin", True)], "title string, city string, is_current boolean"),
    }
    rows = serving.catalog_view(gold).select("title", "genre", "rating", "duration", "release_year", "platform_name", "city").collect()
    assert sorted(map(tuple, rows)) == [
        ("Alpha", "Drama", "PG", "90 min", 2001, "Netflix", "Austin"),
        ("Beta", None, None, None, 2002, "Netflix", None),
    ]
